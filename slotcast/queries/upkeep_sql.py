"""DuckDB SQL equivalents of `slotcast.queries.upkeep`, fully recomputed rather than incremental."""

from slotcast.queries.data_sql import (
    LAST_DAY,
    SLOT,
    VALID_MESSAGES,
    LATEST_MESSAGES,
    AggregateJoinBuilder,
    with_reading_ctes,
    select,
    with_ctes,
)
from slotcast.queries.encodings_sql import KEY_STATISTICS, smoothed_means
from slotcast.queries.lags_sql import yesterday

_MERGED = """
    SELECT *, 'kept' AS outcome, NULL::BIGINT AS message_id
    FROM demand_train ANTI JOIN winners USING (row_id)
    UNION ALL
    SELECT * EXCLUDE (message_id, sent_at),
           if(row_id IN (SELECT row_id FROM demand_train), 'updated', 'inserted'), message_id
    FROM winners
"""
MERGED_TRAIN = with_ctes(_MERGED, winners=LATEST_MESSAGES)

READING_VERSIONS = with_ctes(
    """
    SELECT row_id, (count(message_id) OVER in_order)::INT AS version_no, message_id,
           sent_at AS valid_from, lead(sent_at) OVER in_order AS valid_to,
           geohash, day_no, time_text, demand, lag(demand) OVER in_order AS previous_demand
    FROM versions
    WINDOW in_order AS (PARTITION BY row_id ORDER BY sent_at NULLS FIRST, message_id)
    """,
    messages=f"SELECT DISTINCT * FROM ({VALID_MESSAGES})",
    versions="FROM (FROM demand_train UNION ALL BY NAME FROM messages)",
)

RECOMPUTED_STATISTICS = with_ctes(
    """
    SELECT *, (demand_sum + 15 * (SELECT avg(demand) FROM merged)) / (n_rows + 15) AS smoothed_mean
    FROM (SELECT key_set, key_text, key_number, coalesce(old.n_rows, 0) AS old_rows,
                 coalesce(new.n_rows, 0) AS n_rows, coalesce(new.demand_sum, 0) AS demand_sum,
                 coalesce(new.demand_std, 0) AS demand_std
          FROM old FULL JOIN new USING (key_set, key_text, key_number))
    """,
    winners=LATEST_MESSAGES,
    merged=_MERGED,
    old=KEY_STATISTICS,
    new=KEY_STATISTICS.replace("demand_train", "merged"),
)

REFRESHED_ENCODINGS = with_reading_ctes(
    "SELECT fresh.*, stale.geo_mean AS old_geo_mean FROM fresh JOIN stale USING (row_id)",
    history=f"SELECT * FROM train WHERE day_no < {LAST_DAY}",
    stale=select("row_id", "test", smoothed_means, "history", ["geo"]),
    fresh=select(
        "row_id", "test", smoothed_means, "train", ["geo", "slot", "geo_slot"]
    ),
)


def _build_affected_rows_sql() -> str:
    builder = AggregateJoinBuilder("readings")
    old_lag, new_lag = (yesterday(builder, source) for source in ("train", "merged"))
    change_count = yesterday(builder, "touched", aggregate="count(*)")
    lags_sql = builder.select(
        "origin, row_id", f"{old_lag} AS old_lag", f"{new_lag} AS new_lag"
    )
    return f"{lags_sql} WHERE {change_count} > 0"


RECOMPUTED_LAGS = with_reading_ctes(
    _build_affected_rows_sql(),
    winners=LATEST_MESSAGES,
    merged=f"SELECT *, {SLOT} AS slot FROM ({_MERGED})",
    touched=f"""
        SELECT geohash, day_no, {SLOT} AS slot FROM winners
        UNION ALL SELECT geohash, day_no, slot FROM train SEMI JOIN winners USING (row_id)
    """,
)
