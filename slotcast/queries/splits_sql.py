"""DuckDB SQL equivalents of the queries in `slotcast.queries.splits`."""

from __future__ import annotations

from slotcast.queries.data_sql import LAST_DAY


def _build_greedy_folds_sql(key: str, n_folds: int) -> str:
    """Build SQL that assigns ``key`` groups, largest first, to the smallest fold (``own_fold``)."""
    return f"""
        WITH RECURSIVE sized AS MATERIALIZED (
            SELECT {key}, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, {key}) AS turn
            FROM demand_train GROUP BY {key}
        ), placed(turn, own_fold, loads) AS (
            SELECT 0::BIGINT, 0, {[0] * n_folds}::BIGINT[]
            UNION ALL
            SELECT s.turn, list_position(loads, list_min(loads)),
                   [loads[f] + if(f = list_position(loads, list_min(loads)), s.n, 0)
                    FOR f IN range(1, {n_folds + 1})]
            FROM placed p JOIN sized s ON s.turn = p.turn + 1
        )
        SELECT {key}, own_fold FROM sized JOIN placed USING (turn)
    """


CELL_FOLD_ASSIGNMENTS = _build_greedy_folds_sql("geohash", 5)
DAY_FOLD_ASSIGNMENTS = _build_greedy_folds_sql("day_no", 2)

CELL_FOLDS = f"""
    SELECT row_id, geohash, own_fold AS fold_no
    FROM demand_train JOIN ({CELL_FOLD_ASSIGNMENTS}) USING (geohash)
"""
DAY_FOLDS = f"""
    SELECT row_id, day_no, own_fold AS fold_no FROM demand_train JOIN ({DAY_FOLD_ASSIGNMENTS}) USING (day_no)
"""
HOLDOUT = f"""
    SELECT row_id, if(day_no = {LAST_DAY}, 'valid', 'fit') AS usage,
           geohash, day_no, time_text, demand
    FROM demand_train
"""
