"""Hot key detection and repartitioning to limit data skew and task size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.frames import fits_one_task, estimate_input_bytes, create_small_df
from slotcast.session import get_shuffle_partitions

# A key is hot once it would fill a quarter of an average shuffle partition on its own.
SALTS_PER_PARTITION = 4
MIN_ROWS_PER_SALT = 64
SALT_COUNT_COLUMN = "_pieces"
# Approximate maximum number of rows for one task to sort or group.
TASK_ROWS = 250_000
# Target input size per task for wide rows. The resulting task count is capped at the session's
# shuffle partition count.
_TASK_INPUT_BYTES = 4 * 2**20

_MIN_FINGERPRINTS = 2**16
_BYTES_PER_FINGERPRINT = 16 * 2**10
_FINGERPRINTS_PER_SALT = 16


@dataclass(frozen=True)
class HotKeys:
    """Hot key fingerprints and the number of salt buckets to split each key's rows into.

    A fingerprint collision only causes both keys to be treated as hot; results are unaffected.
    ``n_rows`` is the total row count, or 0 if the input was small enough to skip counting.
    """

    pieces: dict[int, int]
    piece_rows: int
    n_rows: int = 0
    n_fingerprints: int = _MIN_FINGERPRINTS

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def mark(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add `SALT_COUNT_COLUMN`: the number of salt buckets for hot keys, null otherwise."""
        salt_counts_df = create_small_df(
            df.sparkSession,
            self.pieces.items(),
            f"_fingerprint bigint, {SALT_COUNT_COLUMN} int",
        )
        join_condition = _fingerprint(key, self.n_fingerprints) == F.col("_fingerprint")
        return df.join(F.broadcast(salt_counts_df), join_condition, "left").drop(
            "_fingerprint"
        )


def find_hot_keys(df: DataFrame, *keys: Sequence[str]) -> HotKeys:
    """Detect hot values of one or more keys, each a list of SQL expressions, in a single pass.

    Fewer than n values of a key can each hold more than 1/n of the rows, so the data collected and
    later broadcast is bounded by the number of tasks. There are far fewer fingerprints than rows,
    which keeps the shuffle small even for a nearly unique key.
    """
    if fits_one_task(df):
        return HotKeys({}, MIN_ROWS_PER_SALT)
    n_salts = len(keys) * SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fingerprints_by_size = min(
        estimate_input_bytes(df) // _BYTES_PER_FINGERPRINT, 2**62
    )
    n_fingerprints = max(
        _MIN_FINGERPRINTS, _FINGERPRINTS_PER_SALT * n_salts, fingerprints_by_size
    )
    row_fingerprints = F.array(*(_fingerprint(key, n_fingerprints) for key in keys))
    fingerprints_df = df.select(F.explode(row_fingerprints).alias("fingerprint"))
    counts_df = fingerprints_df.groupBy("fingerprint").agg(F.count("*").alias("n_rows"))
    # Taking the total from the counts lets Spark reuse their shuffle instead of scanning again.
    target_rows_sql = f"least(ceil(sum(n_rows) / {n_salts}), {TASK_ROWS // 2})"
    rows_per_salt = counts_df.selectExpr(
        f"greatest({target_rows_sql}, {MIN_ROWS_PER_SALT})"
    ).scalar()
    summary_df = counts_df.withColumn("piece_rows", rows_per_salt).selectExpr(
        "collect_list(struct(fingerprint, n_rows)) FILTER (WHERE n_rows > piece_rows) AS hot",
        f"coalesce(max(piece_rows), {MIN_ROWS_PER_SALT}) AS piece_rows",
        f"zeroifnull(sum(n_rows)) div {len(keys)} AS n_rows",
    )
    ((hot_key_counts, rows_per_salt, n_rows),) = summary_df.collect()
    salt_counts = {
        row.fingerprint: math.ceil(row.n_rows / rows_per_salt) for row in hot_key_counts
    }
    return HotKeys(salt_counts, rows_per_salt, n_rows, n_fingerprints)


def spread(df: DataFrame, n_rows: int, key: Sequence[str]) -> DataFrame:
    """Repartition by the SQL expressions in ``key`` if ``n_rows`` is too many for a single task.

    By default, Spark sizes tasks by compressed bytes and caps their number at the session's shuffle
    partition count. Rows that are later sorted, stacked or packed need many times that size in
    memory.
    """
    if n_rows <= TASK_ROWS:
        return df
    spark = df.sparkSession
    tasks_by_size = min(
        estimate_input_bytes(df) / _TASK_INPUT_BYTES, get_shuffle_partitions(spark)
    )
    n_tasks = max(n_rows / TASK_ROWS, tasks_by_size)
    n_cores = spark.sparkContext.defaultParallelism
    return df.repartition(n_cores * math.ceil(n_tasks / n_cores), *map(F.expr, key))


def aggregate_within_key(
    df: DataFrame,
    key: Sequence[str],
    subkeys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by ``key`` and low-cardinality ``subkeys``, with the result partitioned by ``key``.

    There are nearly as many groups as rows, so rows are repartitioned with `spread` before
    grouping. Only hot keys are aggregated first, since their rows reduce well and would otherwise
    overload a task.
    """

    def aggregate(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(*key, *subkeys).agg(*aggregates)

    hot_keys = find_hot_keys(df, key)
    if hot_keys.n_rows <= TASK_ROWS:
        return aggregate(df).repartition(*key)
    if not hot_keys:
        return aggregate(spread(df, hot_keys.n_rows, key))
    marked_df = hot_keys.mark(df, key)
    non_hot_df = aggregate(
        spread(marked_df.filter(F.isnull(SALT_COUNT_COLUMN)), hot_keys.n_rows, key)
    )
    # A union of co-partitioned DataFrames preserves their partitioning.
    return non_hot_df.union(
        spread(
            aggregate(marked_df.filter(F.isnotnull(SALT_COUNT_COLUMN))),
            hot_keys.n_rows,
            key,
        )
    )


def _fingerprint(key: Sequence[str], n_fingerprints: int) -> Column:
    return F.expr(f"pmod(xxhash64({', '.join(key)}), {n_fingerprints})")
