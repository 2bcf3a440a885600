"""Ordered window functions that stay exact and parallel on skewed data.

Non-hot groups use a plain Spark window. Hot groups are split into consecutive chunks that are
windowed independently, and the results are then corrected across chunk boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotcast.operators.skew import SALT_COUNT_COLUMN, find_hot_keys, spread
from slotcast.sources.scratch import materialize

# Chunk boundaries are pseudo-random, so target chunks well below the salt bucket size to keep the
# largest chunk close to that size.
CHUNKS_PER_SALT = 4


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    weight: Column,
    small_groups: bool = False,
) -> DataFrame:
    """Add each group's inclusive cumulative weight as ``running_total``, and its ``group_total``.

    ``order_by`` must be unique within a group, and keys must be non-null. Set ``small_groups`` when
    no group can be large, to skip materialization and hot key detection.
    """

    def add_totals(subset_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(order_by)
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        return subset_df.withColumns(
            {
                "running_total": F.sum(weight).over(
                    window.rowsBetween(start, Window.currentRow)
                ),
                "group_total": F.sum(weight).over(window.rowsBetween(start, end)),
            }
        )

    if small_groups:
        return add_totals(df, keys)
    non_hot_df, chunked_df = _chunk_hot_groups(
        materialize(df, "unranked"), keys, [order_by]
    )
    result_df = add_totals(non_hot_df, keys)
    if chunked_df is None:
        return result_df

    chunk_keys = [*keys, "_chunk"]
    group_window = Window.partitionBy(*keys)
    chunk_totals_df = chunked_df.groupBy(*chunk_keys).agg(
        F.sum(weight).alias("_weight")
    )
    offsets_df = chunk_totals_df.select(
        *chunk_keys,
        (
            F.sum("_weight").over(group_window.orderBy("_chunk")) - F.col("_weight")
        ).alias("_before"),
        F.sum("_weight").over(group_window).alias("_total"),
    )
    cross_chunk_columns = {
        "running_total": F.col("_before") + F.col("running_total"),
        "group_total": F.col("_total"),
    }
    hot_df = (
        add_totals(chunked_df, chunk_keys)
        .join(offsets_df, chunk_keys)
        .withColumns(cross_chunk_columns)
    )
    return result_df.unionByName(hot_df.select(*result_df.columns))


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``preceding`` and ``following`` (lag and lead of ``value_columns``) and ``running_total``.

    ``order_by`` must be unique within a group. The two structs are null on the group's first and
    last row, respectively.
    """
    value_struct = F.struct(*value_columns)

    def add_window_columns(
        subset_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(*order_by)
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return subset_df.withColumns(
            {
                "preceding": F.lag(value_struct).over(window),
                "following": F.lead(value_struct).over(window),
                "running_total": F.sum(weight).over(cumulative_window),
            }
        )

    non_hot_df, chunked_df = _chunk_hot_groups(df, keys, order_by)
    result_df = add_window_columns(non_hot_df, keys)
    if chunked_df is None:
        return result_df

    chunk_keys = [*keys, "_chunk"]
    cross_chunk_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_summary_df = chunked_df.groupBy(*chunk_keys).agg(
        F.min_by(value_struct, F.struct(*order_by)).alias("_first"),
        F.max_by(value_struct, F.struct(*order_by)).alias("_last"),
        F.sum(weight).alias("_weight"),
    )
    boundary_df = chunk_summary_df.select(
        *chunk_keys,
        F.lag("_last").over(cross_chunk_window).alias("_preceding"),
        F.lead("_first").over(cross_chunk_window).alias("_following"),
        (F.sum("_weight").over(cross_chunk_window) - F.col("_weight")).alias("_before"),
    )
    cross_chunk_columns = {
        "preceding": F.coalesce("preceding", "_preceding"),
        "following": F.coalesce("following", "_following"),
        "running_total": F.col("_before") + F.col("running_total"),
    }
    hot_df = (
        add_window_columns(chunked_df, chunk_keys)
        .join(boundary_df, chunk_keys)
        .withColumns(cross_chunk_columns)
    )
    return result_df.unionByName(hot_df.select(*result_df.columns))


def apply_trailing_windows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reach: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
) -> list[DataFrame]:
    """Add window ``columns`` that look back at most ``reach`` rows within a group.

    Returns one or two DataFrames, each containing only complete groups. The first is still
    partitioned by ``keys``, so aggregating them before the union saves a shuffle.

    Only the first ``reach`` rows of a chunk look back across its boundary, and they depend only on
    the last ``reach`` rows of earlier chunks. They are computed by a second window over just these
    boundary rows.
    """
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    non_hot_df, chunked_df = _chunk_hot_groups(df, keys, order_by)
    window_columns = columns(group_window)
    result_df = non_hot_df.withColumns(window_columns)
    if chunked_df is None:
        return [result_df]

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    boundary_flags = {
        "_head": F.row_number().over(chunk_window) <= reach,
        "_tail": F.lead("_chunk", reach).over(chunk_window).isNull(),
    }
    interior_df = chunked_df.withColumns(boundary_flags | columns(chunk_window)).filter(
        "NOT _head"
    )
    head_df = (
        chunked_df.withColumns(boundary_flags)
        .filter("_head OR _tail")
        .withColumns(window_columns)
        .filter("_head")
    )
    return [result_df, interior_df.unionByName(head_df).select(*result_df.columns)]


def _chunk_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into non-hot and hot groups, adding an order-preserving ``_chunk`` to hot rows.

    A chunk starts at every row whose hash is a multiple of a stride. This samples about
    `CHUNKS_PER_SALT` boundaries per salt bucket, so their number is bounded by the task count
    regardless of how the sort values are distributed. It is also deterministic across task retries.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return spread(df, hot_keys.n_rows, keys), None
    marked_df = hot_keys.mark(df, keys)
    non_hot_df = spread(
        marked_df.filter(F.isnull(SALT_COUNT_COLUMN)).drop(SALT_COUNT_COLUMN),
        hot_keys.n_rows,
        keys,
    )
    hot_df = materialize(
        marked_df.filter(F.isnotnull(SALT_COUNT_COLUMN)).drop(SALT_COUNT_COLUMN),
        "hot_rows",
    )

    sort_keyed_df = hot_df.withColumn("_place", F.struct(F.xxhash64(*keys), *order_by))
    stride = hot_keys.piece_rows // CHUNKS_PER_SALT
    chunk_starts_df = sort_keyed_df.filter(f"pmod(xxhash64(_place), {stride}) = 0")
    boundaries = chunk_starts_df.agg(F.sort_array(F.collect_list("_place"))).scalar()

    # Binary search for the number of boundaries at or before each row, unrolled to allow codegen.
    chunked_df = sort_keyed_df.withColumns({"_cuts": boundaries, "_chunk": F.lit(0)})
    max_boundaries = 2 * CHUNKS_PER_SALT * sum(hot_keys.pieces.values())
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_sql = f"_chunk + {2**bit}"
        step_sql = f"if(try_element_at(_cuts, {candidate_sql}) <= _place, {candidate_sql}, _chunk)"
        chunked_df = chunked_df.withColumn("_chunk", F.expr(step_sql))
    # The explode blocks predicate pushdown: a pushed filter would triple in size at each step.
    return non_hot_df, chunked_df.select(
        *df.columns, F.explode(F.array("_chunk")).alias("_chunk")
    )
