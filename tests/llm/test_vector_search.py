"""Compare approximation-based top-k search with brute-force search on synthetic vectors."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from slotcast.llm import queries, queries_sql, vector_search
from slotcast.llm.approximations import (
    NO_SCORE,
    VectorApproximations,
    QueryBatch,
    approximate,
)
from slotcast.llm.vector_search import TilingConfig, VectorIndex
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    quantize_vectors,
    embeddings,
    make_edge_case_vectors,
    run_corpus_sql,
    with_conflicting_columns,
)

TINY_TILES = TilingConfig(block_values=64 * 12, shard_blocks=10, group_values=64 * 8)


def brute_force_search(rows, query_rows, k: int, skip_own: bool = True) -> list[tuple]:
    def quantize_valid_rows(raw_rows):
        return [
            (id_, v) for id_, v in quantize_vectors(raw_rows, 256) if id_ is not None
        ]

    results = []
    candidates = quantize_valid_rows(rows)
    for query_id, query in dict(
        sorted(quantize_valid_rows(query_rows), reverse=True)
    ).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id or not skip_own
        )
        results += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        ]
    return sorted(results)


@settings(deadline=None)
@given(
    arrays(int, (24, 3), elements=st.integers(-40, 40)),
    st.integers(1, 8),
    st.integers(1, 30),
)
def test_block_bounds_contain_exact_scores_and_search_returns_top_k(vectors, bits, k):
    ids = np.arange(len(vectors))
    block = VectorApproximations.read(approximate(ids, vectors, bits))
    query_batch = QueryBatch(ids, vectors, skip_own=False)
    (upper, gap), exact = block.bounds(query_batch), vectors @ vectors.T
    assert ((upper - gap[:, None] <= exact) & (exact <= upper)).all()
    scores, neighbor_ids = block.search(
        query_batch, np.full(len(ids), NO_SCORE), vectors, k
    )
    assert (
        neighbor_ids[:, : len(ids)] == np.argsort(-exact, kind="stable")[:, :k]
    ).all()
    assert (scores[:, len(ids) :] == NO_SCORE).all()


@pytest.mark.parametrize("reach", [100, 2**11, 2**12, 2**28])
def test_best_bound_is_exact_at_any_magnitude_and_excludes_self_matches(reach):
    vectors = reach - np.random.default_rng(0).integers(1, 50, (40, 4))
    ids = np.arange(len(vectors)) // 3
    block = VectorApproximations.read(approximate(ids, vectors, bits=6))
    exact = np.where(ids[:, None] == ids, NO_SCORE, vectors @ vectors.T)
    expected = [exact.max(axis=1), exact.max(axis=1), ids[exact.argmax(axis=1)]]
    assert (
        block.most_promising(QueryBatch(ids, vectors, skip_own=True)) == expected
    ).all()


def test_search_reads_few_exact_vectors():
    class ReadTracker(list):
        def __getitem__(self, indices):
            self.extend(indices)
            return vectors[indices]

    vectors = np.random.default_rng(0).integers(-120, 120, (2000, 64))
    ids = np.arange(len(vectors))
    reads = ReadTracker()
    block = VectorApproximations.read(approximate(ids, vectors, bits=6))
    block.search(
        QueryBatch(ids[:50], vectors[:50], True), np.full(50, NO_SCORE), reads, 5
    )
    assert 50 * 5 <= len(reads) < 50 * 20


def test_tiled_search_with_ties_and_duplicates_matches_brute_force(
    large_scale, monkeypatch
):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-4, 5, (900, 6)) / rng.choice([8, 256], (900, 1))
    vectors[::3] = 1
    vectors[1:300:3] = -0.5 + rng.integers(0, 3, (100, 6)) / 256
    rows = list(enumerate(vectors.tolist()))
    materialized = {}

    def spy_materialize(df, label, materialize=vector_search.materialize):
        return materialized.setdefault(label, materialize(df, label))

    monkeypatch.setattr(vector_search, "materialize", spy_materialize)
    index = VectorIndex.build(embeddings(large_scale, rows), bits=3, tiling=TINY_TILES)
    result_df = index.search(embeddings(large_scale, rows[::20]), 3)
    assert sorted(result_df.collect()) == brute_force_search(rows, rows[::20], 3)
    # The 300 duplicates fill 25 blocks, which all tie for the top score when the query is a duplicate.
    assert materialized["visits"].filter("query_id = 0").count() <= 6


def test_edge_case_vectors_match_brute_force(spark, folder):
    rows = make_edge_case_vectors()
    df = with_conflicting_columns(embeddings(spark, rows))
    VectorIndex.build(df, folder)
    for k, skip_own in [(3, True), (100, False)]:
        result_df = VectorIndex(folder).search(df, k, skip_own)
        assert sorted(result_df.collect()) == brute_force_search(
            rows, rows, k, skip_own
        )


def test_adding_segments_is_idempotent_and_search_covers_all_segments(spark, folder):
    rng = np.random.default_rng(2)
    rows = list(
        enumerate(
            (rng.normal(size=(90, 4)) * np.repeat([1, 1.5], 45)[:, None]).tolist()
        )
    )
    VectorIndex.build(embeddings(spark, rows[:45]), folder, bits=3, tiling=TINY_TILES)
    index = VectorIndex(folder, TINY_TILES)
    for segment, new_rows in [(1, rows[45:]), (1, rows[45:]), (7, [])]:
        index.add(embeddings(spark, new_rows), segment)
    result_df = index.search(embeddings(spark, rows[::9]), 8)
    assert sorted(result_df.collect()) == brute_force_search(rows, rows[::9], 8)
    pytest.raises(FileExistsError, VectorIndex.build, embeddings(spark, rows), folder)
    pytest.raises(ValueError, index.add, embeddings(spark, rows), -1)


def test_search_returns_no_rows_without_queries_or_candidates(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    single_row_index = VectorIndex.build(single_row_df)
    for index, query_df in [
        (VectorIndex.build(empty_df), single_row_df),
        (single_row_index, empty_df),
        (single_row_index, single_row_df),
    ]:
        assert index.search(query_df, 5).collect() == []


def test_build_rejects_vectors_whose_scores_would_overflow(spark):
    with pytest.raises(Exception, match="choose a smaller scale"):
        VectorIndex.build(embeddings(spark, [(1, [1e30])]))


def test_nearest_vectors_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(queries_sql.TOP_INNER_PRODUCTS_SQL, corpus_dir)
    assert_same_rows(queries.nearest_vectors(spark, corpus_dir), expected)
