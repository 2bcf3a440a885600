"""Pack lookup table rows into one entry per key, so that a single join retrieves many values.

A group has at most one row per position, a small integer such as a slot, which bounds the entry
size. Map access in Spark is a linear scan, so an entry instead stores its ``items`` in an array,
with an ``index`` that maps each position to its array offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each item's array offset, preceded by a -1 for each missing position since the previous item.
_INDEX_SQL = """
    flatten(transform(items, (item, place) -> array_append(
        array_repeat(-1S, item.position - coalesce(get(items, place - 1).position + 1, 0)),
        smallint(place))))
"""


def pack(
    df: DataFrame, keys: Sequence[str], position: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per key, with an ``entry`` struct holding the ``fields`` at each position."""
    item_sql = f"struct({position} AS position, {', '.join(fields)})"
    grouped_df = df.groupBy(*keys).agg(
        F.expr(f"sort_array(collect_list({item_sql})) AS items")
    )
    return grouped_df.selectExpr(
        "* EXCEPT (items)", f"struct({_INDEX_SQL} AS index, items) AS entry"
    )


def unpack_sql(position: str, field: str) -> str:
    """Return SQL that reads ``field`` at ``position`` in ``entry``, or null if it is missing."""
    return f"get(entry.items, get(entry.index, {position})).{field}"
