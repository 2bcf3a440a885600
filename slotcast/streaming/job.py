"""Shared streaming utilities: the file source, the job base class and idempotent batch writes."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import ClassVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotcast.session import with_defaults
from slotcast.sources.batches import KeyedTable
from slotcast.sources.folders import Folder
from slotcast.sources.tables import TABLE_COLUMNS, build_schema_ddl

# Late data is never dropped, so state is never evicted and must be stored off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCH_BYTES_PER_CORE = 128 * 2**20


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or directory as a stream, using the schema of ``table``.

    A backlog is processed in micro-batches of bounded size.
    """
    reader = spark.readStream.schema(build_schema_ddl(TABLE_COLUMNS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = re.sub(r".\Z", r"[\g<0>]", path)
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how late the duplicates arrive.

    Streaming deduplication has no map-side combine. A first pass salted by input partition
    spreads a hot key over many tasks, so only a few duplicates reach the final pass.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id()).dropDuplicates(
        [*keys, "_salt"]
    )
    return salted.drop("_salt").dropDuplicates(list(keys))


def preaggregate_in_partitions(
    stream: DataFrame, keys: Sequence[str], value_col: str | None = None
) -> DataFrame:
    """Aggregate rows by ``keys`` within each Arrow batch, without a shuffle or any state.

    If ``value_col`` is given, the output includes its count (``n_rows``), ``mean`` and population
    ``variance``. This reduces hot-key skew before a streaming join or deduplication, neither of
    which has a map-side combine.
    """
    fields = [" ".join(name_and_type) for name_and_type in stream.select(*keys).dtypes]
    agg_fields = {
        "count": "n_rows bigint",
        "mean": "mean double",
        "variance": "variance double",
    }
    aggregates = [(value_col, function) for function in agg_fields] if value_col else []
    fields += [agg_fields[function] for _, function in aggregates]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch).group_by(keys, use_threads=False).aggregate(aggregates)
            )
            yield from aggregated.rename_columns(
                [field.split()[0] for field in fields]
            ).to_batches()

    return stream.select(*keys, *filter(None, [value_col])).mapInArrow(
        aggregate_batches, ", ".join(fields)
    )


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Execute a replayed batch whose output is already stored, so that Spark commits its state."""
    batch_df.write.format("noop").mode("append").save()


def commit_batch(batch_df: DataFrame, batch_no: int, table: KeyedTable) -> DataFrame:
    """Upsert a stateful micro-batch, executing it exactly once, and return the stored batch."""
    if table.changes.has(batch_no):
        write_to_noop_sink(batch_df)
    return table.upsert(batch_df, batch_no)


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables in ``folder``.

    On restart, Spark replays the unfinished batch with the same number and rows. Table writes are
    idempotent per batch number, so the replay completes missing writes without adding duplicates.
    """

    folder: Folder
    output_mode: ClassVar[str] = "append"

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from the input streams."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Write one micro-batch of `plan`'s output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or availableNow if unset."""
        stream_df = self.plan(*streams)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
        )
        # State partitions are never coalesced, so scale their number with the cluster size.
        spark = stream_df.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with with_defaults(spark, STATE_SETTINGS | shuffle_conf):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
