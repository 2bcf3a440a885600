"""Batch BM25 search over all documents, using exact integer arithmetic.

The index is partitioned by document: each block of documents has its own dictionary and posting
lists, so frequent terms and duplicate documents cause no skew, and building the index needs no
shuffle. Query items are searched in groups. Each group's `query_sharing` graph is mined once and
joined to every block, which emits only its local top-k documents.

A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.integers import pack_arrays, unpack_arrays
from slotcast.llm.query_sharing import SharingGraph
from slotcast.llm.rows import top_k_per_key
from slotcast.llm.segments import publish_segment, read_blocks, require_no_index
from slotcast.llm.tasks import (
    Columns,
    flatten,
    map_batches,
    map_groups,
    sizes_to_offsets,
    positions_in_groups,
    split_text_batches,
    unflatten,
    to_utf8_bytes,
)
from slotcast.operators.lookups import look_up, identity_key_map
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import materialize, create_scratch_folder

DOCUMENTS_PER_BLOCK = 2048
GROUP_BYTES = 2**17

# Minimum size counted for each item when sizing query groups.
_MIN_ITEM_BYTES = 128
_BLOCKS_PER_FILE = 16
_BLOCK_SCHEMA = "n_documents bigint, n_terms bigint, dictionary binary, list_sizes binary, postings binary"
# Maps each byte to its normalised form in a term, or to 0 if it is a separator.
_TERM_BYTE_TABLE = np.frombuffer(
    re.sub(rb"[^0-9a-z\x80-\xff]", b"\0", bytes(range(256)).lower()), "u1"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: saturation k1 in tenths, and length normalisation b in percent.

    For N documents with L terms in total, a term with document frequency df has weight
    w = floor(1000 ln((2N + 2) / (2df + 1))). A document of n terms has m = 100 - b + (b n N) div L,
    and a term with frequency tf in that document scores w ((10^9 tf) div (1000 tf + k1 m)).
    """

    k1_tenths: int = 12
    b_percent: int = 25

    def damping(
        self, doc_lengths: np.ndarray, n_documents: int, n_terms: int
    ) -> np.ndarray:
        """Return k1 m for each document length, using Python integers so b n N cannot overflow."""
        relative_lengths = [
            self.b_percent * n * n_documents // n_terms for n in doc_lengths.tolist()
        ]
        return self.k1_tenths * (100 - self.b_percent + np.array(relative_lengths))


@dataclass(frozen=True)
class LexicalIndex:
    """A persisted inverted index of all terms in a corpus, reusable across searches."""

    folder: Folder

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: Folder | None = None,
        block_documents: int = DOCUMENTS_PER_BLOCK,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LexicalIndex:
        """Build an index of every term in every text, without truncation.

        Rows with a null id, a null text or no terms are excluded from search results and corpus
        statistics. Duplicate rows are indexed as separate documents, and other columns are ignored.
        An empty DataFrame produces an index that returns no results.
        """
        folder = folder or create_scratch_folder(
            documents.sparkSession, "lexical_index"
        )
        require_no_index(folder)
        return cls(folder).add(documents, 0, block_documents, id_column, text_column)

    def add(
        self,
        documents: DataFrame,
        segment: int,
        block_documents: int = DOCUMENTS_PER_BLOCK,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> LexicalIndex:
        """Append a segment without rereading indexed documents. `build` writes segment 0.

        Each ``segment`` number is accepted only once, so retries create no duplicates. Corpus
        statistics are aggregated at search time, so scores match those of a full rebuild.
        """

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in split_text_batches(batches):
                for start in range(0, len(batch), block_documents):
                    yield from _build_inverted_block(
                        batch.slice(start, block_documents)
                    )

        blocks = map_batches(
            _select_texts(documents, id_column, text_column),
            build_blocks,
            _BLOCK_SCHEMA,
        )
        publish_segment(self.folder, segment, blocks, _BLOCKS_PER_FILE)
        return self

    def search(
        self,
        items: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        group_bytes: int = GROUP_BYTES,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each item's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        Scores are summed over the item's terms, including repeats. Only positive scores are
        returned, and ties go to the smaller ``doc_id``. Items with a null id or no terms return no
        results. Duplicate rows are dropped, and different texts with the same id form one query.
        There is no limit on the number or length of items. They are processed in groups of about
        ``group_bytes``, which does not affect the results.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        queries = _select_texts(items, id_column, text_column).distinct()
        blocks = read_blocks(self.folder)
        total_bytes = queries.agg(
            F.sum(F.greatest(F.length("text"), F.lit(_MIN_ITEM_BYTES)))
        ).first()[0]
        n_groups = math.ceil((total_bytes or 1) / group_bytes)
        grouped = queries.withColumn("group", F.pmod(F.xxhash64("id"), n_groups))
        schema = "group bigint, terms binary, graph binary"
        groups = materialize(
            map_groups(grouped, ["group"], _plan_query_group, schema), "item_groups"
        )
        n_documents, n_terms = blocks.agg(
            F.sum("n_documents"), F.sum("n_terms")
        ).first()

        def cross_join_blocks(
            block_columns: list[str], groups_df: DataFrame
        ) -> DataFrame:
            """Pair every block with every query group, broadcasting the groups only if small."""
            group_column = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias(
                "group"
            )
            tiles = blocks.select(
                "block_id", "dictionary", *block_columns, group_column
            )
            return look_up(
                tiles, groups_df, identity_key_map("group"), "block_id"
            ).dropna(subset="terms")

        tiles = cross_join_blocks(["list_sizes"], groups.drop("graph"))
        doc_freqs = map_batches(
            tiles, _count_document_frequencies, "group bigint, term bigint, df bigint"
        )
        idf = F.floor(1000 * F.ln((2 * (n_documents or 0) + 2) / (2 * F.sum("df") + 1)))
        weights = (
            doc_freqs.groupBy("group", "term")
            .agg(idf.alias("weight"))
            .groupBy("group")
            .agg(F.collect_list(F.struct("term", "weight")).alias("weights"))
        )
        damping = partial(scoring.damping, n_documents=n_documents, n_terms=n_terms)

        def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return (_top_k_in_block(tile, damping, k) for tile in _iter_rows(batches))

        tiles = cross_join_blocks(
            ["list_sizes", "postings"], groups.join(weights, "group")
        )
        candidates = map_batches(
            tiles, score_tiles, "item_id bigint, doc_id bigint, score bigint"
        )
        ranked = top_k_per_key(candidates, "item_id", [F.desc("score"), "doc_id"], k)
        return ranked.select("item_id", "rank", "doc_id", "score")


def _select_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    id_ = F.col(id_column).cast("bigint")
    return df.filter(id_.isNotNull()).select(
        id_.alias("id"), to_utf8_bytes(text_column).alias("text")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _extract_terms(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the space-separated distinct terms, and each occurrence's term id and text index."""
    content, offsets = flatten(texts)
    content = _TERM_BYTE_TABLE[content]
    in_term = content != 0
    prev_in_term = np.concatenate([[False], in_term])
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    term_offsets = np.append(
        np.flatnonzero(is_term_start[in_term]), np.count_nonzero(in_term)
    )
    terms = unflatten(content[in_term], term_offsets).dictionary_encode()
    terms_per_text = np.diff(np.searchsorted(np.flatnonzero(is_term_start), offsets))
    distinct_terms = pa.ListArray.from_arrays(
        [0, len(terms.dictionary)], terms.dictionary
    )
    dictionary = pc.binary_join(distinct_terms, pa.scalar(b" ", pa.large_binary()))[
        0
    ].as_py()
    text_idx = np.repeat(np.arange(len(texts)), terms_per_text)
    return dictionary, terms.indices.to_numpy().astype(np.int64), text_idx


def _build_inverted_block(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield one inverted index block, or nothing if the batch contains no terms."""
    dictionary, term_ids, doc_idx = _extract_terms(batch["text"])
    if len(term_ids):
        doc_lengths = np.bincount(doc_idx, minlength=len(batch))
        pairs, tf = np.unique(term_ids * len(batch) + doc_idx, return_counts=True)
        posting_terms, posting_docs = np.divmod(pairs, len(batch))
        packed = pack_arrays(np.bincount(posting_terms)), pack_arrays(
            batch["id"].to_numpy(), doc_lengths, posting_docs, tf
        )
        yield [
            [value]
            for value in (
                np.count_nonzero(doc_lengths),
                len(term_ids),
                dictionary,
                *packed,
            )
        ]


def _plan_query_group(items: pa.Table) -> Columns:
    dictionary, term_ids, row_idx = _extract_terms(items["text"].combine_chunks())
    item_ids, row_to_item = np.unique(items["id"].to_numpy(), return_inverse=True)
    term_counts = [Counter() for _ in item_ids]
    for item_idx, term_id in zip(row_to_item[row_idx].tolist(), term_ids.tolist()):
        term_counts[item_idx][term_id] += 1
    return [
        items["group"][:1],
        [dictionary],
        [pack_arrays(item_ids, *SharingGraph.mine(term_counts))],
    ]


def _locate_posting_lists(tile: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and size of each query term's posting list in a block (0 if absent)."""
    block_terms, query_terms = (
        pc.split_pattern(tile[name], b" ").values for name in ("dictionary", "terms")
    )
    term_ids = pc.index_in(block_terms, query_terms).fill_null(-1).to_numpy()
    (sizes,), spans = unpack_arrays(tile["list_sizes"].as_py()), np.zeros(
        (2, len(query_terms)), np.int64
    )
    spans[:, term_ids[term_ids >= 0]] = (
        sizes_to_offsets(sizes)[:-1][term_ids >= 0],
        sizes[term_ids >= 0],
    )
    return spans[0], spans[1]


def _count_document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for tile in _iter_rows(batches):
        _, sizes = _locate_posting_lists(tile)
        (term_ids,) = sizes.nonzero()
        yield [np.full(len(term_ids), tile["group"].as_py()), term_ids, sizes[term_ids]]


def _top_k_in_block(tile: pa.StructScalar, damping: partial, k: int) -> Columns:
    """Return each item's top ``k`` documents in a block.

    Each posting's impact score is computed once and shared by all items that contain its term.
    """
    doc_ids, doc_lengths, posting_docs, posting_tfs = unpack_arrays(
        tile["postings"].as_py()
    )
    (item_ids, *graph), (starts, sizes) = unpack_arrays(
        tile["graph"].as_py()
    ), _locate_posting_lists(tile)
    weight_term_ids, weight_values = map(np.asarray, tile["weights"].values.flatten())
    weights = np.zeros_like(sizes)
    weights[weight_term_ids] = weight_values

    term_ids, positions = positions_in_groups(sizes)
    matched_docs = posting_docs[starts[term_ids] + positions]
    tf = posting_tfs[starts[term_ids] + positions]
    impacts = weights[term_ids] * (
        10**9 * tf // (1000 * tf + damping(doc_lengths)[matched_docs])
    )
    scores = SharingGraph(*graph).evaluate(sizes, matched_docs, impacts, len(doc_ids))

    kth = max(len(doc_ids) - k, 0)
    thresholds = np.maximum(np.partition(scores, kth, axis=1)[:, kth], 1)
    item_idx, doc_idx = np.nonzero(scores >= thresholds[:, None])
    doc_idx = doc_idx[
        np.lexsort((doc_ids[doc_idx], -scores[item_idx, doc_idx], item_idx))
    ]
    in_top_k = np.arange(len(item_idx)) - np.searchsorted(item_idx, item_idx) < k
    item_idx = item_idx[in_top_k]
    doc_idx = doc_idx[in_top_k]
    return [item_ids[item_idx], doc_ids[doc_idx], scores[item_idx, doc_idx]]
