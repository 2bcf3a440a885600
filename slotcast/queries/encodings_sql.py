"""DuckDB reference queries for `slotcast.queries.encodings`.

The helpers build select lists for `AggregateJoinBuilder`, with statistics from the ``source``
relation.
"""

from __future__ import annotations

from collections.abc import Iterable

from slotcast.queries.data_sql import (
    LAST_DAY,
    AggregateJoinBuilder,
    with_reading_ctes,
    r2,
    rmse,
    select,
    union,
)
from slotcast.queries.splits_sql import CELL_FOLD_ASSIGNMENTS, DAY_FOLD_ASSIGNMENTS

# The (text column, numeric column) pair of each key set.
KEY_COMPONENTS = {
    "geo": ("geohash", None),
    "slot": (None, "slot"),
    "geo_slot": ("geohash", "slot"),
    "q5": ("q5", None),
    "q4": ("q4", None),
    "q3": ("q3", None),
    "geo_hour": ("geohash", "hour"),
    "road_lanes": ("road_type", "lanes"),
    "geo_peak": ("geohash", "peak"),
    "weather_slot": ("weather", "slot"),
    "road_hour": ("road_type", "hour"),
}
_PLAIN_KEYS = ("geo", "slot", "geo_slot", "q5", "q4", "geo_hour", "road_lanes")
_PAST_DAY_KEYS = ("geo", "slot", "geo_slot", "geo_hour", "q5", "q4", "q3")


def key_aggregate_sql(
    rows: AggregateJoinBuilder,
    aggregate: str,
    source: str,
    key_set: str,
    **key_overrides: str,
) -> str:
    """Return SQL for ``aggregate`` over ``source`` rows with the row's key; null if none match."""
    join_keys = {column: f"r.{column}" for column in KEY_COMPONENTS[key_set] if column}
    return rows.of_group(aggregate, source, join_keys | key_overrides)


def day_aggregate_sql(
    aggregate: str, comparison: str, key_set: str | None = None
) -> str:
    """Return a correlated subquery for ``aggregate`` over train rows with the current row's key.

    ``comparison`` is the operator applied between a train row's day and the current row's day.
    """
    key_columns = filter(None, KEY_COMPONENTS.get(key_set, ()))
    key_conditions = "".join(f" AND s.{column} = r.{column}" for column in key_columns)
    return f"(SELECT {aggregate} FROM train s WHERE s.day_no {comparison} r.day_no{key_conditions})"


def key_not_null_sql(key_set: str) -> str:
    return " AND ".join(
        f"{column} IS NOT NULL" for column in KEY_COMPONENTS[key_set] if column
    )


def plain_columns(rows: AggregateJoinBuilder, source: str) -> str:
    means = [
        f"{key_aggregate_sql(rows, 'avg(demand)', source, name)} AS {name}_mean"
        for name in _PLAIN_KEYS
    ]
    stddev = key_aggregate_sql(rows, "coalesce(stddev_samp(demand), 0)", source, "geo")
    return ", ".join([means[0], f"{stddev} AS geo_std", *means[1:]])


def smoothed_means(
    rows: AggregateJoinBuilder,
    source: str,
    key_sets: Iterable[str],
    leave_out: bool = False,
) -> str:
    global_mean = f"(SELECT avg(s.demand) FROM {source} s)"
    excluded_demand, excluded_count = ("r.demand", 1) if leave_out else (0, 0)
    return ", ".join(
        f"""coalesce(({key_aggregate_sql(rows, "sum(demand)", source, name)} - {excluded_demand} + 15 * {global_mean})
                     / ({key_aggregate_sql(rows, "count(*)", source, name)} - {excluded_count} + 15), {global_mean})
            AS {name}_mean"""
        for name in key_sets
    )


def smoothed_columns(
    rows: AggregateJoinBuilder, source: str, leave_out: bool = False
) -> str:
    stddevs = (
        f"coalesce({key_aggregate_sql(rows, 'stddev_samp(demand)', source, name)}, 0) AS {name}_std"
        for name in ("geo", "slot")
    )
    return ", ".join(
        [smoothed_means(rows, source, KEY_COMPONENTS, leave_out), *stddevs]
    )


def _count_and_total_sql(rows: AggregateJoinBuilder, source: str, key_set: str) -> str:
    count, total = (
        key_aggregate_sql(rows, aggregate, source, key_set)
        for aggregate in ("count(*)", "sum(demand)")
    )
    return f"{count} AS n, {total} AS total"


def exclude_fold_sql(fold: int) -> str:
    return f"(SELECT * FROM folded WHERE own_fold <> {fold})"


KEY_STATISTICS = with_reading_ctes(union(f"""
        SELECT '{name}' AS key_set, {text_col or "''"} AS key_text, {numeric_col or 0}::DOUBLE AS key_number,
               count(*) AS n_rows, sum(demand) AS demand_sum, avg(demand) AS demand_mean,
               coalesce(stddev_samp(demand), 0) AS demand_std
        FROM train WHERE {key_not_null_sql(name)} GROUP BY key_text, key_number
        """ for name, (text_col, numeric_col) in KEY_COMPONENTS.items()))

PLAIN_ENCODING = with_reading_ctes(
    select("origin, row_id", "readings", plain_columns, "train")
)
SMOOTHED_ENCODING = with_reading_ctes(
    select("row_id", "test", smoothed_columns, "train")
)
LEAVE_ONE_OUT_ENCODING = with_reading_ctes(
    select("row_id", "train", smoothed_columns, "train", True)
)

OUT_OF_FOLD_ENCODING = with_reading_ctes(
    union(
        select(
            "row_id, own_fold AS fold_no",
            "folded",
            plain_columns,
            exclude_fold_sql(fold),
        )
        + f" WHERE own_fold = {fold}"
        for fold in (1, 2)
    ),
    folded=f"SELECT * FROM train JOIN ({DAY_FOLD_ASSIGNMENTS}) USING (day_no)",
)

IN_FOLD_ENCODING = with_reading_ctes(
    union(
        select(
            f"{fold} AS held_out_fold, row_id",
            "folded",
            plain_columns,
            exclude_fold_sql(fold),
        )
        + f" WHERE own_fold <> {fold}"
        for fold in range(1, 6)
    ),
    folded=f"SELECT * FROM train JOIN ({CELL_FOLD_ASSIGNMENTS}) USING (geohash)",
)

_PAST_DAY_SMOOTHED_MEANS = ", ".join(
    f"""(coalesce({day_aggregate_sql("sum(s.demand)", "<", name)}, 0) + 15 * overall_mean)
        / ({day_aggregate_sql("count(*)", "<", name)} + 15) AS {name}_mean"""
    for name in _PAST_DAY_KEYS
)
PAST_DAY_ENCODING = with_reading_ctes(
    f"SELECT origin, row_id, overall_mean, {_PAST_DAY_SMOOTHED_MEANS} FROM with_overall r",
    with_overall=f"SELECT *, {day_aggregate_sql('avg(s.demand)', '<')} AS overall_mean FROM readings r",
)

_SCHEMES = {
    "plain": (f"FROM ({PLAIN_ENCODING}) WHERE origin = 'train'", _PLAIN_KEYS),
    "leave_one_out": (LEAVE_ONE_OUT_ENCODING, KEY_COMPONENTS),
    "out_of_fold": (OUT_OF_FOLD_ENCODING, _PLAIN_KEYS),
    "past_days": (f"FROM ({PAST_DAY_ENCODING}) WHERE origin = 'train'", _PAST_DAY_KEYS),
}
DEMAND_CORRELATIONS = with_reading_ctes(
    union(f"""
        SELECT '{scheme}' AS scheme, '{name}' AS key_set, count(*) AS n_cases,
               if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS overall_corr,
               if(bool_or(x > low_x) AND bool_or(y > low_y), corr(x - mean_x, y - mean_y), NULL)
                   AS within_corr
        FROM (SELECT {name}_mean AS x, min(x) OVER key AS low_x, avg(x) OVER key AS mean_x,
                     demand AS y, min(y) OVER key AS low_y, avg(y) OVER key AS mean_y
              FROM train JOIN {scheme} USING (row_id)
              WHERE {name}_mean IS NOT NULL AND {key_not_null_sql(name)}
              WINDOW key AS (PARTITION BY {", ".join(filter(None, KEY_COMPONENTS[name]))}))
        """ for scheme, (_, key_sets) in _SCHEMES.items() for name in key_sets),
    **{scheme: sql for scheme, (sql, _) in _SCHEMES.items()},
)

AREA_BACKOFF = with_reading_ctes(
    """
    SELECT row_id, grain, n AS n_rows, total / n AS demand_mean
    FROM candidates WHERE n IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY width) = 1
    """,
    candidates=union(
        [
            select(
                f"row_id, {level} AS width, '{name}' AS grain",
                "test",
                _count_and_total_sql,
                "train",
                name,
            )
            for level, name in enumerate(("geo", "q5", "q4", "q3"))
        ]
        + ["""SELECT row_id, 4, 'global', (SELECT count(*) FROM train),
                      (SELECT sum(demand) FROM train)
               FROM test"""]
    ),
)

SMOOTHING_ERRORS = with_reading_ctes(
    union(f"""
        SELECT '{name}' AS key_set, {strength} AS strength,
               {rmse("prediction")} AS rmse, {r2("prediction")} AS r2
        FROM (SELECT demand, coalesce((total + {strength} * g) / (n + {strength}), g) AS prediction
              FROM cases WHERE key_set = '{name}')
        """ for name in KEY_COMPONENTS for strength in (0, 1, 5, 15, 50, 150)),
    history=f"SELECT * FROM train WHERE day_no < {LAST_DAY}",
    newest=f"SELECT *, (SELECT avg(demand) FROM history) AS g FROM train WHERE day_no = {LAST_DAY}",
    cases=union(
        select(
            f"'{name}' AS key_set, demand, g",
            "newest",
            _count_and_total_sql,
            "history",
            name,
        )
        for name in KEY_COMPONENTS
    ),
)

UNSEEN_KEYS = with_reading_ctes(union(f"""
        SELECT '{name}' AS key_set, count(*) AS test_rows,
               count(*) FILTER (NOT complete) AS null_key_rows,
               count(*) FILTER (complete AND n IS NULL) AS unseen_rows,
               count(DISTINCT ({text_col or 0}, {numeric_col or 0})) FILTER (complete AND n IS NULL)
                   AS unseen_keys
        FROM ({select(f"r.*, {key_not_null_sql(name)} AS complete", "test", _count_and_total_sql, "train", name)})
        """ for name, (text_col, numeric_col) in KEY_COMPONENTS.items()))
