"""Helpers for passing input columns through an operator, and for sorting and ranking rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def wrap(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unwrap_rows(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, overwriting any with the same name."""
    row = F.col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return df.select(row.alias("row")).select("row.*")


def sort_balanced(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, allowing ties to span partitions so that a hot key does not cause skew."""
    salted_df = df.withColumn("_source", F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
    )


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a gapless, zero-based ``rank`` following ``order_by``. Ties get consecutive ranks.

    Rows are numbered within each partition and then materialized, so ranks are stable across
    actions. Only one count per partition is collected and broadcast.
    """
    indexed_df = sort_balanced(df, order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    materialized_df = materialize(indexed_df, "ranked").withColumn(
        "_part", F.shiftright("_place", _ROW_BITS)
    )
    partition_sizes = sorted(materialized_df.groupBy("_part").count().collect())
    start_ranks = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (partition_id, start - (partition_id << _ROW_BITS))
        for (partition_id, _), start in zip(partition_sizes, start_ranks)
    ]
    offsets_df = create_small_df(
        df.sparkSession, offsets, "_part bigint, _shift bigint"
    )
    ranked_df = materialized_df.join(F.broadcast(offsets_df), "_part").withColumn(
        "rank", F.expr("_place + _shift")
    )
    return ranked_df.drop("_part", "_place", "_shift")


def top_k_per_key(
    df: DataFrame, key: str, order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key following ``order_by``, with a one-based ``rank``.

    Spark also applies the limit in each task before the shuffle, so a hot key does not send all
    of its rows to one partition.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)
