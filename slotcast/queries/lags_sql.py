"""DuckDB SQL equivalents of the queries in `slotcast.queries.lags`.

The ``*_columns`` functions return select lists for `AggregateJoinBuilder`.
"""

from __future__ import annotations

from slotcast.queries.data_sql import (
    LAST_DAY,
    AggregateJoinBuilder,
    with_reading_ctes,
    r2,
    rmse,
    select,
    union,
)
from slotcast.queries.encodings_sql import day_aggregate_sql, key_aggregate_sql

# Aggregate function and window size (in rows) for each rolling statistic.
ROLLING = {
    "roll_mean_4": ("avg", 4),
    "roll_mean_8": ("avg", 8),
    "roll_mean_16": ("avg", 16),
    "roll_std_4": ("stddev_samp", 4),
    "roll_max_8": ("max", 8),
    "roll_min_8": ("min", 8),
}
DAY_48 = "(SELECT * FROM train WHERE day_no = 48)"
_IS_PREVIOUS_DAY = "s.day_no = r.day_no - 1"
_IS_DAY_48_SOURCE = "if(47 IN (SELECT day_no FROM demand_train), {0} = 47, {0} <> 48)"


def rolled(source: str, partition_by: str = "geohash, day_no") -> str:
    """Build a subquery that adds the rolling statistics to ``source``."""
    columns = ", ".join(
        f"""coalesce({aggregate}(demand) OVER (PARTITION BY {partition_by} ORDER BY slot, row_id
                                               ROWS {window_size - 1} PRECEDING), 0) AS {name}"""
        for name, (aggregate, window_size) in ROLLING.items()
    )
    return f"(SELECT *, {columns} FROM {source})"


def yesterday(
    rows: AggregateJoinBuilder,
    source: str,
    offset: int = 0,
    aggregate: str = "avg(demand)",
) -> str:
    return key_aggregate_sql(
        rows, aggregate, source, "geo", day_no="r.day_no - 1", slot=f"r.slot - {offset}"
    )


def with_fallback_sql(
    rows: AggregateJoinBuilder, expr: str, source: str, global_source: str | None = None
) -> str:
    geo_mean, slot_mean = (
        key_aggregate_sql(rows, "avg(demand)", source, name) for name in ("geo", "slot")
    )
    global_mean = f"(SELECT avg(s.demand) FROM {global_source or source} s)"
    return f"coalesce({expr}, {geo_mean}, {slot_mean}, {global_mean})"


def single_day_columns(
    rows: AggregateJoinBuilder, source: str, *fallbacks: str, **route: str
) -> str:
    """Build lag columns from the `rolled` relation ``source``, also the default fallback."""

    def mean_with_fallback(column: str, offset: int = 0) -> str:
        matched_mean = key_aggregate_sql(
            rows, f"avg({column})", source, "geo", slot=f"r.slot - {offset}", **route
        )
        return with_fallback_sql(rows, matched_mean, *(fallbacks or [source]))

    lags = [
        f"{mean_with_fallback('demand', offset)} AS lag_{offset}"
        for offset in (0, 4, 8)
    ]
    rolling = [
        f"{mean_with_fallback(name)} AS {name}"
        for name in ("roll_mean_4", "roll_mean_16", "roll_std_4")
    ]
    return ", ".join([*lags, *rolling, f"{mean_with_fallback('demand')} AS lag_copy"])


def row_day_columns(rows: AggregateJoinBuilder) -> str:
    """Build lag columns whose source day depends on the row's day. Requires the ``routed`` CTE."""
    return single_day_columns(
        rows, "routed", DAY_48, "train", for_day_48="(r.day_no = 48)"
    )


def previous_day_lag_columns(rows: AggregateJoinBuilder) -> str:
    lags = {
        k: with_fallback_sql(rows, yesterday(rows, "train", k), "train")
        for k in (0, 2, 4, 8, 12)
    }
    return ", ".join(
        [
            *(f"{expr} AS lag_{offset}" for offset, expr in lags.items()),
            f"{yesterday(rows, 'train')} AS lag_copy",
            *(f"{lags[0]} - {lags[offset]} AS lag_diff_{offset}" for offset in (4, 8)),
        ]
    )


def previous_day_rolling_columns(rows: AggregateJoinBuilder) -> str:
    """Build the previous-day rolling columns. Requires the ``rolled`` CTE."""
    lookups = {
        name: yesterday(rows, "rolled", aggregate=f"avg({name})") for name in ROLLING
    }
    exprs = {name: f"coalesce({expr}, 0)" for name, expr in lookups.items()}
    exprs["roll_range"] = f"{exprs['roll_max_8']} - {exprs['roll_min_8']}"
    return ", ".join(f"{expr} AS {name}" for name, expr in exprs.items())


def latest_day_sql(source: str) -> str:
    return f"(SELECT * FROM {source} WHERE day_no = (SELECT max(day_no) FROM {source}))"


ROUTED_CTE = rolled(
    f"""(SELECT *, day_no <> 48 AS for_day_48 FROM train
         WHERE day_no = 48 OR {_IS_DAY_48_SOURCE.format("day_no")})""",
    "geohash, for_day_48",
)

_ALL_ROWS = ("origin, row_id", "readings")
_SINGLE_DAY_LAGS = select(*_ALL_ROWS, single_day_columns, "one_day")

REFERENCE_DAY_LAGS = with_reading_ctes(_SINGLE_DAY_LAGS, one_day=rolled(DAY_48))
LATEST_DAY_LAGS = with_reading_ctes(
    _SINGLE_DAY_LAGS, one_day=rolled(latest_day_sql("train"))
)
ROW_DAY_LAGS = with_reading_ctes(select(*_ALL_ROWS, row_day_columns), routed=ROUTED_CTE)
PREVIOUS_DAY_LAGS = with_reading_ctes(select(*_ALL_ROWS, previous_day_lag_columns))
PREVIOUS_DAY_ROLLING = with_reading_ctes(
    select(*_ALL_ROWS, previous_day_rolling_columns), rolled=rolled("train")
)
ROLLING_STATISTICS = with_reading_ctes(
    f"SELECT row_id, {', '.join(ROLLING)} FROM {rolled('train')}"
)

OTHER_DAY_MEANS = with_reading_ctes(f"""
    SELECT origin, row_id, {day_aggregate_sql("count(*)", "<>", "geo_slot")} AS n_rows,
           {day_aggregate_sql("count(DISTINCT s.day_no)", "<>", "geo_slot")} AS n_days,
           {day_aggregate_sql("avg(s.demand)", "<>", "geo_slot")} AS other_days_mean
    FROM readings r
""")

PREVIOUS_DAY_MATCHES = with_reading_ctes(f"""
    SELECT r.geohash, r.day_no, r.slot, s.row_id AS source_row_id, s.demand AS source_demand,
           test_rows, count(s.row_id) OVER (PARTITION BY r.geohash, r.day_no, r.slot) AS n_matches
    FROM (SELECT geohash, day_no, slot, count(*) AS test_rows FROM test GROUP BY ALL) r
    LEFT JOIN train s ON s.geohash = r.geohash AND s.slot = r.slot AND {_IS_PREVIOUS_DAY}
""")

LEAKAGE_AUDIT = with_reading_ctes(
    union(
        f"""
        SELECT '{scheme}' AS scheme, origin, day_no, count(*) AS n_rows,
               count(*) FILTER (origin = 'train' AND own_day) AS n_own,
               count(*) FILTER (later_day) AS n_future, count(*) FILTER (n = 0) AS n_unmatched
        FROM (SELECT r.origin, r.row_id, r.day_no, count(s.day_no) AS n,
                     bool_or(s.day_no = r.day_no) AS own_day,
                     bool_or(s.day_no > r.day_no) AS later_day
              FROM readings r
              LEFT JOIN seen s ON s.geohash = r.geohash AND s.slot = r.slot AND {join_condition}
              GROUP BY ALL)
        GROUP BY origin, day_no
        """
        for scheme, join_condition in {
            "reference_day": "s.day_no = 48",
            "latest_day": "s.is_latest",
            "previous_day": _IS_PREVIOUS_DAY,
            "row_day": "if(r.day_no = 48, s.feeds_day_48, s.day_no = 48)",
        }.items()
    ),
    seen=f"""
        SELECT DISTINCT geohash, slot, day_no, day_no = {LAST_DAY} AS is_latest,
               {_IS_DAY_48_SOURCE.format("day_no")} AS feeds_day_48
        FROM train
    """,
)

OFFSET_CORRELATIONS = with_reading_ctes(
    """
    SELECT k::INT AS slot_offset, count(mean) AS n_rows,
           nullif(corr(demand, mean), 'NaN') AS correlation,
           count(mean) / greatest((SELECT count(*) FROM train), 1) AS coverage
    FROM range(17) offsets(k) LEFT JOIN pairs USING (k)
    GROUP BY k
    """,
    pairs=f"""
        SELECT r.slot - s.slot AS k, r.demand, s.mean
        FROM train r
        JOIN (SELECT geohash, day_no, slot, avg(demand) AS mean FROM train GROUP BY ALL) s
          ON s.geohash = r.geohash AND {_IS_PREVIOUS_DAY}
    """,
)

_UNIQUE_MATCH_LAGS = ", ".join(
    f"if(max(n) > 1, NULL, max(lag) FILTER (k = {k})) AS lag_{k}"
    for k in (0, 2, 4, 8, 12)
)
STRICT_LAGS = with_reading_ctes(
    f"""
    SELECT origin, row_id, if(max(n) > 1, 'refused', 'ok') AS status,
           count_if(n > 1)::INT AS n_repeated, max(n) AS max_matches, {_UNIQUE_MATCH_LAGS}
    FROM matches GROUP BY origin, row_id
    """,
    asked="SELECT *, unnest([0, 2, 4, 8, 12]) AS k FROM readings",
    matches=f"""
        SELECT r.origin, r.row_id, r.k, count(s.row_id) AS n, max(s.demand) AS lag
        FROM asked r
        LEFT JOIN train s ON s.geohash = r.geohash AND {_IS_PREVIOUS_DAY} AND s.slot = r.slot - r.k
        GROUP BY ALL
    """,
)

NAIVE_FORECAST_ERRORS = with_reading_ctes(
    union(
        f"""
        SELECT '{method}' AS method, day_no, count(*) AS n_rows,
               count(*) - count(own) AS n_fallback,
               {rmse("coalesce(own, overall)")} AS rmse, {r2("coalesce(own, overall)")} AS r2
        FROM (SELECT day_no, demand, {day_aggregate_sql("avg(s.demand)", day_comparison, key_set)} AS own,
                     {day_aggregate_sql("avg(s.demand)", "<")} AS overall
              FROM train r WHERE day_no > (SELECT min(day_no) FROM train))
        GROUP BY day_no
        """
        for method, key_set, day_comparison in [
            ("previous_day", "geo_slot", "+ 1 ="),
            *((name, name, "<") for name in ("geo_slot", "geo", "slot")),
        ]
    )
)
