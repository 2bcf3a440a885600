"""Near-duplicate text detection with SimHash and an exact, pigeonhole-based block search.

If two fingerprints differ in at most d bits and are split into b blocks, at least b - d blocks are
equal. Fingerprints are joined on every combination of b - d blocks, and the candidate pairs are
verified by Hamming distance (Manku, Jain and Das Sarma, 2007). The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.buckets import TileBatch, compare_in_buckets
from slotcast.llm.components import STAR_SCHEMA, connected_components, stars
from slotcast.llm.rows import unwrap_rows, wrap
from slotcast.llm.tasks import Columns, to_utf8_bytes, with_computed_columns
from slotcast.operators.lookups import look_up
from slotcast.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Use more blocks once random collisions would put more than this many fingerprints in a bucket.
_MAX_RANDOM_BUCKET_ROWS = 64
_SHINGLE_BATCH_SIZE = 2**16
_ROW_KEY = ["id", "content"]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a UTF-8 text as a signed 64-bit integer.

    The text is lowercased (A-Z only) and split on ASCII whitespace. A bit is set if it is set in
    the XXH64 of more than half the shingles, counting duplicates; a tie gives 0. A text with fewer
    than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each (``doc_id``, ``text``) row.

    Two fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest ``doc_id`` in the row's connected component, including the row itself. Text is
    never shuffled, and fingerprints are deduplicated before the search.

    Null and empty texts have fingerprint 0 and match like any other. Texts are never truncated.
    Duplicate rows are preserved, and sharing a ``doc_id`` does not make rows match. A null
    ``doc_id`` is never the minimum, so ``component_id`` is null only if every id in the group is
    null. Other columns are ignored, and empty input returns no rows.
    """
    groups_df = _assign_groups(documents, shingle_words, max_distance)
    return groups_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group, with its columns unchanged.

    The row with the smallest ``doc_id`` is kept. If several rows have that id, or all ids are null,
    a hash of the text breaks the tie. Any remaining tie is broken arbitrarily.
    """
    groups_df = _assign_groups(documents, shingle_words, max_distance)
    min_id_rows = groups_df.filter("doc_id <=> component_id").groupBy("root")
    keys_df = min_id_rows.agg(
        F.expr("min(zeroifnull(doc_id)) AS id"), F.min("content").alias("content")
    )
    # Non-null join keys let the join reuse the deduplication shuffle.
    keyed_df = wrap(documents, id=F.zeroifnull("doc_id"), content=_content_hash())
    return unwrap_rows(
        keyed_df.dropDuplicates(_ROW_KEY).join(keys_df, _ROW_KEY, "semi"), {}
    )


def block_masks(n_fingerprints: int, max_distance: int) -> np.ndarray:
    """Return one bitmask per block combination. Near duplicates are equal under at least one."""
    if not 0 <= max_distance <= FINGERPRINT_BITS // 4:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 4}")
    for n_equal in range(2, 6):
        n_blocks = n_equal + max_distance
        if n_fingerprints <= _MAX_RANDOM_BUCKET_ROWS * 2 ** (
            FINGERPRINT_BITS // n_blocks * n_equal
        ):
            break
    bits = np.int64(1) << np.arange(FINGERPRINT_BITS)
    blocks = [np.bitwise_or.reduce(block) for block in np.array_split(bits, n_blocks)]
    return np.bitwise_or.reduce(list(combinations(blocks, n_equal)), axis=1)


def _content_hash() -> Column:
    """Return the hash that forms the row key together with ``doc_id`` (0 if null)."""
    return F.xxhash64(F.isnull("doc_id"), "text")


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def hash_texts(texts: pa.Array) -> Columns:
        return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    texts_df = documents.select("doc_id", "text")
    hashed_df = with_computed_columns(
        texts_df, to_utf8_bytes("text"), hash_texts, "fingerprint bigint"
    ).select(
        "doc_id",
        "fingerprint",
        _content_hash().alias("content"),
        F.monotonically_increasing_id().alias("row_id"),
    )
    fingerprints_df = materialize(hashed_df, "fingerprints")
    by_fingerprint = fingerprints_df.groupBy(F.col("fingerprint").alias("node"))
    counts_df = by_fingerprint.agg(
        F.min("doc_id").alias("label"), F.count("*").alias("n_rows")
    )
    distinct_df = materialize(counts_df, "distinct")

    components_df = connected_components(_link_fingerprints(distinct_df, max_distance))
    duplicates_df = distinct_df.join(components_df, "node", "left").filter(
        "n_rows > 1 OR root IS NOT NULL"
    )
    lookup_df = duplicates_df.select(
        "node", "root", F.coalesce("smallest", "label").alias("smallest")
    )
    return (
        look_up(fingerprints_df, lookup_df, {"node": "fingerprint"})
        .withColumn("root", F.coalesce("root", "fingerprint"))
        .withColumn("component_id", F.coalesce("smallest", "doc_id"))
    )


def _link_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return star-graph edges connecting the fingerprints that are within ``max_distance``."""
    masks = block_masks(distinct_df.count(), max_distance)

    def verify_candidates(tiles: TileBatch) -> Iterator[Columns]:
        nodes = tiles.rows["node"].to_numpy()
        mask_ids = tiles.rows["choice"].to_numpy()
        for left, right in tiles.pairs():
            diff_bits = nodes[left] ^ nodes[right]
            matches = np.flatnonzero(
                np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
            )
            # Deduplicate pairs: keep each only under the first block mask on which it matches.
            for mask_id, mask in enumerate(masks):
                matches = matches[
                    (mask_ids[left[matches]] <= mask_id)
                    | (diff_bits[matches] & mask != 0)
                ]
            members, roots = stars(nodes, left[matches], right[matches])
            yield [nodes[members], roots, tiles.rows["label"].take(members)]

    exploded_masks = F.posexplode(F.lit(masks)).alias("choice", "mask")
    bucket = F.xxhash64("choice", F.col("node").bitwiseAND(F.col("mask"))).alias(
        "bucket"
    )
    bucketed_df = distinct_df.select("node", "label", exploded_masks).select(
        bucket, "choice", "node", "label"
    )
    return compare_in_buckets(
        bucketed_df, verify_candidates, f"{STAR_SCHEMA}, label bigint"
    )
