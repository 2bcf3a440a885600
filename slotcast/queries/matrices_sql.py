"""DuckDB SQL equivalents of the queries in `slotcast.queries.matrices`."""

from __future__ import annotations

from collections.abc import Callable

from slotcast.queries import lags_sql
from slotcast.queries.data_sql import (
    LAST_DAY,
    AggregateJoinBuilder,
    with_reading_ctes,
    union,
)
from slotcast.queries.encodings_sql import (
    exclude_fold_sql,
    plain_columns,
    smoothed_columns,
)
from slotcast.queries.imputation_sql import TYPICAL_VALUES_CTE, imputed_readings_sql
from slotcast.queries.row_features_sql import ATTRIBUTE_COLUMNS, TIME_COLUMNS
from slotcast.queries.splits_sql import CELL_FOLD_ASSIGNMENTS, DAY_FOLD_ASSIGNMENTS

_TIME_FEATURES = """hour minute slot sin_hour cos_hour sin_slot cos_slot
    is_daytime is_morning_rush is_evening is_night"""
_ATTRIBUTE_FEATURES = """road_type_enc lanes large_vehicles_flag landmarks_flag highway_x_landmark
    lanes_x_road weather_enc temperature"""
_MISSING_FLAG_FEATURES = "missing_temperature missing_weather missing_road_type"
_DEMAND_FEATURES = """geo_mean geo_std slot_mean geo_slot_mean q5_mean q4_mean geo_hour_mean road_lanes_mean
    lag_0 lag_4 lag_8 roll_mean_4 roll_mean_16 roll_std_4 lag_copy"""

_BASELINE_FEATURES = f"{_TIME_FEATURES} day_no {_ATTRIBUTE_FEATURES} {_DEMAND_FEATURES}"
_DAY_FOLD_FEATURES = f"{_TIME_FEATURES} {_ATTRIBUTE_FEATURES} {_MISSING_FLAG_FEATURES} {_DEMAND_FEATURES}"
_TEMPORAL_FEATURES = f"""{_TIME_FEATURES} is_evening_rush is_peak_hour is_midday is_late_night
    {_ATTRIBUTE_FEATURES} weather_x_temp lanes_x_vehicles road_x_weather {_MISSING_FLAG_FEATURES}
    geo_mean slot_mean geo_slot_mean q5_mean q4_mean q3_mean geo_hour_mean road_lanes_mean
    geo_peak_mean weather_slot_mean road_hour_mean geo_std slot_std
    lag_0 lag_2 lag_4 lag_8 lag_12 lag_copy lag_diff_4 lag_diff_8
    roll_mean_4 roll_mean_8 roll_mean_16 roll_std_4 roll_max_8 roll_min_8 roll_range"""


def _build_matrix_sql(
    keys: str, features: str, rows: AggregateJoinBuilder, *columns: str
) -> str:
    float_columns = ", ".join(
        f"coalesce({name}, -1)::FLOAT AS {name}" for name in features.split()
    )
    enriched = rows.select("r.*", TIME_COLUMNS, ATTRIBUTE_COLUMNS, *columns)
    return f"SELECT {keys}, {float_columns}, ln(1 + demand) AS target FROM ({enriched})"


def _build_baseline_matrix_sql() -> str:
    rows = AggregateJoinBuilder("filled")
    columns = plain_columns(rows, "filled_train"), lags_sql.single_day_columns(
        rows, "one_day"
    )
    return _build_matrix_sql("origin, row_id", _BASELINE_FEATURES, rows, *columns)


def _build_fold_matrix_sql(
    fold: int, features: str, build_lag_columns: Callable[..., str], *sources: str
) -> str:
    usage = f"if(own_fold = {fold}, 'valid', 'fit')" if fold else "'test'"
    rows = AggregateJoinBuilder("folded" if fold else "filled_test")
    columns = plain_columns(rows, exclude_fold_sql(fold)), build_lag_columns(
        rows, *sources
    )
    return _build_matrix_sql(
        f"{fold} AS fold_no, row_id, {usage} AS usage", features, rows, *columns
    )


def _build_temporal_matrix_sql(
    usage: str, base_relation: str, encoding_source: str
) -> str:
    rows = AggregateJoinBuilder(base_relation)
    return _build_matrix_sql(
        f"'{usage}' AS usage, row_id",
        _TEMPORAL_FEATURES,
        rows,
        smoothed_columns(
            rows, encoding_source, leave_out=base_relation == encoding_source
        ),
        lags_sql.previous_day_lag_columns(rows),
        lags_sql.previous_day_rolling_columns(rows),
    )


def _with_imputed_readings(
    query: str, global_defaults: bool = False, **steps: str
) -> str:
    return with_reading_ctes(
        query,
        typical=TYPICAL_VALUES_CTE,
        filled=imputed_readings_sql(global_defaults),
        filled_train="SELECT * FROM filled WHERE origin = 'train'",
        filled_test="SELECT * FROM filled WHERE origin = 'test'",
        **steps,
    )


BASELINE_MATRIX = _with_imputed_readings(
    _build_baseline_matrix_sql(), one_day=lags_sql.rolled(lags_sql.DAY_48)
)

CELL_FOLD_MATRIX = _with_imputed_readings(
    union(
        _build_fold_matrix_sql(
            k, _BASELINE_FEATURES, lags_sql.single_day_columns, f"day_{k}"
        )
        for k in range(6)
    ),
    folded=f"SELECT * FROM filled_train JOIN ({CELL_FOLD_ASSIGNMENTS}) USING (geohash)",
    **{
        f"day_{k}": lags_sql.rolled(lags_sql.latest_day_sql(exclude_fold_sql(k)))
        for k in range(6)
    },
)

DAY_FOLD_MATRIX = _with_imputed_readings(
    union(
        _build_fold_matrix_sql(fold, _DAY_FOLD_FEATURES, lags_sql.row_day_columns)
        for fold in range(3)
    ),
    folded=f"SELECT * FROM filled_train JOIN ({DAY_FOLD_ASSIGNMENTS}) USING (day_no)",
    routed=lags_sql.ROUTED_CTE,
)

TEMPORAL_MATRIX = _with_imputed_readings(
    union(
        [
            _build_temporal_matrix_sql("fit", "history", "history"),
            _build_temporal_matrix_sql("valid", "newest", "history"),
            _build_temporal_matrix_sql("refit", "filled_train", "filled_train"),
            _build_temporal_matrix_sql("test", "filled_test", "filled_train"),
        ]
    ),
    global_defaults=True,
    history=f"SELECT * FROM filled_train WHERE day_no < {LAST_DAY}",
    newest=f"SELECT * FROM filled_train WHERE day_no = {LAST_DAY}",
    rolled=lags_sql.rolled("train"),
)

FEATURE_DRIFT = f"""
    SELECT feature,
           avg(x) FILTER (usage = 'refit') AS refit_mean,
           stddev_pop(x) FILTER (usage = 'refit') AS refit_std,
           avg(x) FILTER (usage = 'test') AS test_mean,
           stddev_pop(x) FILTER (usage = 'test') AS test_std,
           (test_mean - refit_mean) / nullif(refit_std, 0) AS shift,
           if(refit_std > 0, abs(shift) > 0.5, count(DISTINCT x) > 1) AS drifted
    FROM ({TEMPORAL_MATRIX}) UNPIVOT (x FOR feature IN ({", ".join(_TEMPORAL_FEATURES.split())}))
    WHERE usage IN ('refit', 'test')
    GROUP BY feature
"""
