"""Small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.session import broadcast_limit

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 100 * 2**10
_PARTITION_COUNT_UPPER_BOUND = 10**8


def to_select_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Convert a mapping of aliases to SQL expressions into ``selectExpr`` arguments."""
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Return an aggregate for an order-independent checksum string. Assumes distinct rows."""
    return F.concat_ws(":", F.count("*"), F.hex(F.bit_xor(F.xxhash64(*columns))))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df``. Sources of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough that key skew cannot overload a task."""
    return estimate_input_bytes(df) <= broadcast_limit(df.sparkSession)


def repartition_to_cores(df: DataFrame, unique_key: str = "row_id") -> DataFrame:
    """Repartition an input that would leave cores idle. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    n_partitions = min(n_cores, input_bytes // _MIN_BYTES_PER_TASK)
    if (
        input_bytes < n_cores * _MIN_SPLIT_BYTES / 2
        and 0 < len(df.inputFiles()) <= n_partitions / 2
    ):
        return df.repartition(n_partitions, unique_key)
    return df


def add_codegen_barrier(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without shuffling or changing the partitioning.

    Spark fuses a chain of joins and projections into one Java method, and the JVM does not
    JIT-compile methods over 8000 bytes. Coalescing to more partitions than exist breaks the chain.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
