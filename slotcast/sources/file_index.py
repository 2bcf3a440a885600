"""A file-level min/max index for looking up a few rows without a full table scan.

Rows are range-partitioned by an integer key, and each file's minimum and maximum key is recorded.
The index has one entry per file, like the file listing that Spark keeps for any table.

A file of scattered corrections spans nearly the whole key range, so each file also has a Parquet
Bloom filter on its key. This lets a scan for a few ids skip the file without reading any rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import estimate_input_bytes, create_small_df
from slotcast.sources.folders import Folder

# By default Spark coalesces shuffle partitions up to this size, so output files are about as large.
_TARGET_FILE_BYTES = 64 * 2**20
_SIGN_BIT = 63
# Maximum ids pushed down to the scan. With far more, false positives would defeat the Bloom filters.
MAX_PUSHDOWN_IDS = 256
_FALSE_POSITIVE_RATE = 0.001


class KeyRange(NamedTuple):
    """The minimum key, maximum key and row count of a file."""

    low: int
    high: int
    n_rows: int


def write_indexed(
    df: DataFrame,
    folder: Folder,
    key: str,
    partition_by: Sequence[str] = (),
    min_files: int = 1,
) -> dict[str, KeyRange]:
    """Write a table range-partitioned by the non-null ``key``, and return each file's key range.

    Paths are relative to ``folder``. The rows of a hot key may be split across several files. Rows
    are sorted within each file so that Parquet can also skip row groups.
    """
    is_small = (
        min_files > 1 and estimate_input_bytes(df) < min_files * _TARGET_FILE_BYTES
    )
    range_args = [*([min_files] if is_small else []), key, F.xxhash64(*df.columns)]
    sorted_df = df.repartitionByRange(*range_args).sortWithinPartitions(
        *partition_by, key
    )
    stored_df = folder.write_table(
        sorted_df, partition_by, **_build_bloom_filter_options(key)
    ).read_table()
    relative_path = F.substring_index(
        "_metadata.file_path", "/", -1 - len(partition_by)
    )
    file_stats = (
        stored_df.groupBy(relative_path)
        .agg(F.min(key), F.max(key), F.count("*"))
        .collect()
    )
    return {unquote(name): KeyRange(*stats) for name, *stats in sorted(file_stats)}


def files_holding(ids: DataFrame, files: Mapping[str, Sequence[int]]) -> list[str]:
    """Return the paths of ``files`` whose `KeyRange` covers a value in the single-column ``ids``.

    Uses a binned range join to avoid comparing every id with every range. A range shorter than 2**n
    overlaps at most two aligned bins of that size, so each id is joined only to the ranges in its
    own bin, once per bin size.
    """
    bins = []
    for path, (low, high, _) in files.items():
        shift = min((high - low).bit_length(), _SIGN_BIT)
        bins += [
            (shift, bin_id, low, high, path) for bin_id in {low >> shift, high >> shift}
        ]
    if not bins:
        return []
    schema = "shift int, block bigint, low bigint, high bigint, path string"
    shift_col = F.explode(F.lit(sorted({shift for shift, *_ in bins}))).alias("shift")
    probe_df = ids.toDF("id").select(F.col("id").cast("bigint"), shift_col)
    matches_df = (
        probe_df.withColumn("block", F.expr("shiftright(id, shift)"))
        .join(create_small_df(ids.sparkSession, bins, schema), ["shift", "block"])
        .filter("id BETWEEN low AND high")
    )
    return sorted(row.path for row in matches_df.select("path").distinct().collect())


def filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose key appears in ``ids``, which has only the key column.

    Small id sets use predicate pushdown to skip row groups and pages. Larger ones use a semi join.
    """
    (key,) = ids.columns
    id_literals = [str(row[key]) for row in ids.dropna().take(MAX_PUSHDOWN_IDS + 1)]
    if len(id_literals) > MAX_PUSHDOWN_IDS:
        return df.join(ids, key, "left_semi").select(*df.columns)
    return df.filter(
        f"`{key}` IN ({', '.join(id_literals)})" if id_literals else "false"
    )


def _build_bloom_filter_options(key: str) -> dict[str, object]:
    """Return writer options for an adaptive Bloom filter, halved from 4 MB to fit the key count."""
    return {
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": _FALSE_POSITIVE_RATE,
        f"parquet.bloom.filter.candidates.number#{key}": 13,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 4 * 2**20,
    }
