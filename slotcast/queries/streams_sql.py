"""Batch DuckDB SQL equivalents of the final results of `slotcast.queries.streams`."""

from slotcast.queries.blending_sql import SCORE_CTES
from slotcast.queries.data_sql import (
    IS_VALID_TIME,
    IS_VALID_DEMAND,
    HOUR,
    IS_VALID_KEY,
    SLOT,
    LATEST_MESSAGES,
    AggregateJoinBuilder,
    clip,
    with_reading_ctes,
    r2,
    rmse,
    select,
    with_ctes,
)
from slotcast.queries.encodings_sql import smoothed_means
from slotcast.queries.imputation_sql import TYPICAL_VALUES_CTE, imputed_readings_sql
from slotcast.queries.lags_sql import ROLLING, with_fallback_sql, rolled, yesterday

MESSAGE_STATUS = f"""
    SELECT DISTINCT message_id, row_id,
           CASE WHEN NOT {IS_VALID_KEY} THEN 'key' WHEN NOT {IS_VALID_TIME} THEN 'time'
                WHEN NOT {IS_VALID_DEMAND} THEN 'demand' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN {SLOT} END AS slot,
           floor(epoch(sent_at) - epoch(TIMESTAMP '2025-01-01'))::BIGINT
               - day_no * 86400 - (slot + 1) * 900 AS delay_seconds
    FROM demand_feed
"""

DISTRICT_HOURLY_STATS = f"""
    SELECT left(geohash, 4) AS q4, day_no, {HOUR} AS hour, count(*) AS n_readings,
           avg(demand) AS demand_mean, max(demand) AS demand_max
    FROM ({LATEST_MESSAGES}) GROUP BY ALL
"""

CELL_SLOT_ENCODING = with_reading_ctes("""
    SELECT geohash, slot, count(*) AS n_rows, sum(demand) AS demand_sum,
           (sum(demand) + 15 * (SELECT avg(demand) FROM train)) / (count(*) + 15) AS smoothed_mean
    FROM train GROUP BY geohash, slot
""")

LATEST_ROLLING_STATS = with_reading_ctes(f"""
    SELECT geohash, day_no, slot, row_id AS last_row_id, {", ".join(ROLLING)}
    FROM {rolled("train")}
    QUALIFY row_number() OVER (PARTITION BY geohash ORDER BY (day_no, slot, row_id) DESC) = 1
""")


def _build_serving_columns_sql(rows: AggregateJoinBuilder) -> str:
    lag = with_fallback_sql(rows, yesterday(rows, "train"), "train")
    return f"{smoothed_means(rows, 'train', ['geo', 'geo_slot'])}, {lag} AS lag_0"


SERVED_FEATURES = with_reading_ctes(
    select("row_id, slot, temperature", "filled", _build_serving_columns_sql)
    + " WHERE origin = 'test'",
    typical=TYPICAL_VALUES_CTE,
    filled=imputed_readings_sql(global_defaults=False),
)

BLENDED_SCORES = with_ctes(
    f"""
    SELECT past_id, list_count([a, b, c])::INT AS n_models, a AS pred_a, b AS pred_b, c AS pred_c,
           {clip("0.33 * a + 0.33 * b + 0.34 * c")} AS blend
    FROM by_row
    """,
    **SCORE_CTES,
)

HOURLY_ERRORS = f"""
    SELECT model_name, day_no, {HOUR} AS hour, count(*) AS n_cases,
           avg(prediction - demand) AS bias, {rmse("prediction")} AS rmse, {r2("prediction")} AS r2
    FROM (SELECT DISTINCT *, {clip("exp(log_score) - 1")} AS prediction
          FROM past_scores WHERE isfinite(log_score))
    JOIN past_rows USING (past_id) WHERE demand IS NOT NULL GROUP BY model_name, day_no, hour
"""
