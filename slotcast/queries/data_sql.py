"""DuckDB SQL helpers shared by the ``*_sql`` modules.

The reference queries define each job's expected output, favouring clarity over scalability, and
share no code with the Spark implementation. The tests compare the two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

IS_VALID_TIME = (
    "coalesce(regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]'), false)"
)
IS_VALID_DEMAND = "coalesce(demand BETWEEN 0 AND 1, false)"
IS_VALID_KEY = "(row_id IS NOT NULL AND geohash IS NOT NULL AND day_no IS NOT NULL)"

HOUR = "split_part(time_text, ':', 1)::INT"
MINUTE = "split_part(time_text, ':', 2)::INT"
SLOT = f"({HOUR} * 4 + {MINUTE} // 15)"
LAST_DAY = "(SELECT max(day_no) FROM demand_train)"

VALID_MESSAGES = f"SELECT * FROM demand_feed WHERE {IS_VALID_KEY} AND {IS_VALID_TIME} AND {IS_VALID_DEMAND}"
LATEST_MESSAGES = f"""
    {VALID_MESSAGES}
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY sent_at DESC, message_id DESC) = 1
"""

_READINGS = f"""
    SELECT * REPLACE (nullif(lanes, 'NaN') AS lanes, nullif(temperature, 'NaN') AS temperature),
           {HOUR} AS hour, {MINUTE} AS minute, {SLOT} AS slot,
           (hour BETWEEN 7 AND 10 OR hour BETWEEN 17 AND 20)::INT AS peak,
           left(geohash, 5) AS q5, left(geohash, 4) AS q4, left(geohash, 3) AS q3
    FROM (SELECT 'train' AS origin, * FROM demand_train
          UNION ALL BY NAME SELECT 'test' AS origin, * FROM demand_test)
"""


def with_ctes(query: str, **steps: str) -> str:
    """Prepend ``steps`` to ``query`` as named, materialized CTEs."""
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED ({sql})" for name, sql in steps.items()
    )
    return f"WITH RECURSIVE {cte_sql}\nSELECT * FROM ({query})"


def with_reading_ctes(query: str, **steps: str) -> str:
    """Like `with_ctes`, adding ``readings``, ``train`` and ``test`` with slots and geohash prefixes."""
    train_sql, test_sql = (
        f"SELECT * FROM readings WHERE origin = '{origin}'"
        for origin in ("train", "test")
    )
    return with_ctes(query, readings=_READINGS, train=train_sql, test=test_sql, **steps)


class AggregateJoinBuilder:
    """Builds a query that left-joins grouped aggregates onto a relation aliased as ``r``."""

    def __init__(self, relation: str) -> None:
        self._relation = relation
        self._joins: dict[tuple, str] = {}

    def of_group(self, aggregate: str, source: str, join_keys: dict[str, str]) -> str:
        """Register a join to ``aggregate`` over ``source`` and return its column reference.

        ``join_keys`` maps each grouping column of ``source`` to the expression it must equal.
        """
        alias = self._joins.setdefault(
            (aggregate, source, *join_keys.items()), f"j{len(self._joins)}"
        )
        return f"{alias}.v"

    def select(self, *columns: str) -> str:
        joins = (
            f"""LEFT JOIN (SELECT {", ".join(f"{key} AS k_{key}" for key, _ in join_keys)},
                                  {aggregate} AS v FROM {source} GROUP BY ALL) {alias}
                ON {" AND ".join(f"{alias}.k_{key} = {value}" for key, value in join_keys)}"""
            for (aggregate, source, *join_keys), alias in self._joins.items()
        )
        return f"SELECT {', '.join(columns)} FROM {self._relation} r {' '.join(joins)}"


def select(
    base_columns: str, relation: str, build_columns: Callable[..., str], *args: object
) -> str:
    """Select ``base_columns`` from ``relation``, plus those from ``build_columns(builder, *args)``."""
    builder = AggregateJoinBuilder(relation)
    return builder.select(base_columns, build_columns(builder, *args))


def union(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def clip(value: str) -> str:
    return f"CASE WHEN {value} < 0 THEN 0 WHEN {value} > 1 THEN 1 ELSE {value} END"


def r2(prediction: str) -> str:
    return f"""CASE WHEN min(demand) < max(demand)
               THEN 1 - sum(pow({prediction} - demand, 2)) / (count(*) * var_pop(demand)) END"""


def rmse(prediction: str) -> str:
    return f"sqrt(avg(pow({prediction} - demand, 2)))"
