"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.session import get_shuffle_partitions
from slotcast.sources.shipping import distribute_library

# Spark's default allows 64 MB text batches, and the JVM and Python each hold two copies.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
# Maximum bytes passed to an operator per call, regardless of the session's batch size.
SLICE_BYTES = 6 * 2**20

# Equal-length Arrow arrays, NumPy arrays or lists, one per schema field.
Columns = Sequence[Sequence]


def to_utf8_bytes(text_column: str) -> Column:
    """Cast a text column to binary. Null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_column), F.lit("")).cast("binary")


def with_computed_columns(
    df: DataFrame,
    input_column: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``compute`` receives a slice of ``input_column`` and returns one output row per input row. No
    other column is serialized to Python.
    """
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _get_slices(batch):
                yield _to_record_batch(
                    compute(batch[row_slice]), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = F.arrow_udf(compute_slices, spark_schema).asNondeterministic()
    temp_column = f"computed_{uuid.uuid4().hex}"
    columns = {name: F.col(temp_column)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_column, compute_udf(input_column))
        .withColumns(columns)
        .drop(temp_column)
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's non-empty Arrow batches to any number of rows matching ``schema``."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batch for batch in batches if batch.num_rows):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(transform_batches, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to any number of rows matching ``schema``. Groups must be of bounded size."""
    _prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(transform(rows), arrow_schema)])

    return spread(df, keys).groupBy(*keys).applyInArrow(transform_group, spark_schema)


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, but cogroup two DataFrames and skip keys missing from either side."""
    _prepare_session(left_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_cogroup(left_rows: pa.Table, right_rows: pa.Table) -> pa.Table:
        if not (left_rows.num_rows and right_rows.num_rows):
            return arrow_schema.empty_table()
        columns = transform(left_rows, right_rows)
        return pa.Table.from_batches([_to_record_batch(columns, arrow_schema)])

    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left_grouped, right_grouped = (
        spread(df.toDF(*df.columns), keys).groupBy(*keys) for df in (left_df, right_df)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        transform_cogroup, spark_schema
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` so Spark does not coalesce small but compute-heavy partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `SLICE_BYTES` of ``text``, or a single row."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _get_slices(batch["text"])
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_in_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index in its group, for contiguous groups of ``sizes``."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def flatten(values: pa.Array, dtype: str = "u1") -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of binary values and the offset of each value in it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    content = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return content, (offsets - offsets[0]) // content.itemsize


def unflatten(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``content`` at ``offsets`` into binary values, zero-copy. Inverse of `flatten`."""
    byte_offsets = offsets.astype(np.int64) * content.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _prepare_session(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, and ship the library to executors."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    distribute_library(spark)


def _get_slices(values: pa.Array) -> Iterable[slice]:
    if pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type):
        return slice_by_size(np.diff(flatten(values)[1]), SLICE_BYTES)
    return [slice(0, len(values))]


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
