"""Tests for embedding deduplication, validated against all-pairs cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from slotcast.frames import create_small_df
from slotcast.llm import buckets, embedding_dedup, queries, sign_sketch
from slotcast.llm.embedding_dedup import PStableLsh, find_near_duplicate_vectors
from slotcast.sources.tables import get_table_path
from tests.llm.brute_force import compute_component_min_ids
from tests.llm.made_up import counted, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sample_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly this cosine similarity."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vec_ids: list[int], vectors: np.ndarray) -> Counter:
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    rows = zip(
        vec_ids,
        (adjacency.sum(axis=1) - 1).tolist(),
        compute_component_min_ids(vec_ids, adjacency),
    )
    return Counter(
        (vec_id, n_links, min_id, vec_id == min_id) for vec_id, n_links, min_id in rows
    )


@pytest.mark.parametrize("n_vectors", [100, 10**5, 10**8])
def test_lsh_achieves_target_recall_at_threshold(n_vectors):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(3000, 64)))
    lsh = PStableLsh.for_recall(n_vectors, 0.9, recall=0.95)
    collisions = lsh.buckets(vectors) == lsh.buckets(
        sample_vectors_at_cosine(vectors, 0.9, rng)
    )
    assert collisions.any(axis=1).mean() > 0.93


def make_correlated_vectors(n_vectors: int, mean_cosine: float, rng) -> np.ndarray:
    return sample_vectors_at_cosine(
        np.tile(normalize_rows(np.ones((1, 64))), (n_vectors, 1)),
        math.sqrt(mean_cosine),
        rng,
    )


def test_candidate_pairs_grow_subquadratically_for_correlated_vectors():
    left, right = np.split(
        make_correlated_vectors(4000, 0.7, np.random.default_rng(0)), 2
    )

    def compute_candidate_ratio(n_vectors: int) -> float:
        lsh = PStableLsh.for_recall(n_vectors, 0.9, 0.999, (left * right).sum(axis=1))
        return (lsh.buckets(left) == lsh.buckets(right)).sum(axis=1).mean()

    small, medium, large = map(compute_candidate_ratio, (8_000, 80_000, 800_000))
    assert medium < 0.6 and medium < 0.5 * small and large < 0.5 * medium


def test_finds_pairs_just_above_threshold_in_clustered_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    originals = make_correlated_vectors(1500, 0.7, rng)
    vectors = np.vstack([originals, sample_vectors_at_cosine(originals, 0.902, rng)])
    create_small_df(spark, enumerate(vectors), SCHEMA).write.parquet(
        get_table_path(tmp_path, "embeddings")
    )
    actual = (
        queries.embedding_groups(spark, str(tmp_path))
        .toPandas()
        .sort_values("vec_id")
        .n_links
    )
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum() > 2900


@pytest.mark.parametrize("n_dimensions", [8, 64, 768])
def test_sketch_filter_keeps_pairs_at_threshold_and_rejects_orthogonal_pairs(
    n_dimensions,
):
    rng = np.random.default_rng(0)
    vectors = normalize_rows(rng.normal(size=(3000, n_dimensions)))
    left = np.arange(3000)

    def compute_pass_rate(cosine: float) -> float:
        sketch_words = sign_sketch.compute_sketches(
            np.vstack([vectors, sample_vectors_at_cosine(vectors, cosine, rng)])
        ).T
        distances = sign_sketch.hamming_distances(sketch_words, left, left + len(left))
        return (distances <= sign_sketch.hamming_threshold(0.9, miss=1e-5)).mean()

    assert (compute_pass_rate(0.9), compute_pass_rate(0.0)) == (1, 0)


def test_shuffles_vectors_only_for_new_candidate_pairs(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(300, 128)))
    vectors = np.vstack(
        [base_vectors, sample_vectors_at_cosine(base_vectors[:20], 0.99, rng)]
    )
    shuffled_ids = []

    def spy_compare_in_buckets(entries, *args):
        if "vector" in entries.columns:
            shuffled_ids.extend(row.label for row in entries.select("label").collect())
        return buckets.compare_in_buckets(entries, *args)

    monkeypatch.setattr(embedding_dedup, "compare_in_buckets", spy_compare_in_buckets)
    actual = find_near_duplicate_vectors(
        create_small_df(spark, enumerate(vectors), SCHEMA)
    )
    assert counted(actual, "n_links") == {(0,): 280, (1,): 40}
    assert sorted(shuffled_ids) == [*range(20), *range(300, 320)]


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_matches_brute_force_on_chains_clusters_and_duplicates(
    session, request, monkeypatch
):
    monkeypatch.setattr(buckets, "CHUNK_ROWS", 64)
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(100, 32)))
    chain = [base_vectors[:1]]
    for _ in range(30):
        chain.append(sample_vectors_at_cosine(chain[-1], 0.94, rng))
    # A tight, fully connected cluster inside a looser, partially connected one.
    clusters = [
        sample_vectors_at_cosine(base_vectors[[1] * 150], cosine, rng)
        for cosine in (0.995, 0.95)
    ]
    duplicates = np.concatenate([base_vectors[[2] * 200], clusters[0][:9]])
    near_misses = sample_vectors_at_cosine(base_vectors[50:], 0.899, rng)
    vectors = np.concatenate(
        [base_vectors, *chain, *clusters, duplicates, 3 * duplicates[:5], near_misses]
    )
    vec_ids = rng.permutation(len(vectors)).tolist()
    df = create_small_df(
        request.getfixturevalue(session), zip(vec_ids, vectors), SCHEMA
    )
    actual = find_near_duplicate_vectors(df, recall=1 - 1e-7)
    assert counted(actual, "*") == brute_force_dedup(vec_ids, vectors)


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[(20, [1.0, 1.0])] * 2,
        (21, [1e300, 1e300]),
        (None, [1e-300, 1e-300]),
        (20, [-1.0, -1.0]),
        (None, [1.0, -1.0]),
        # These two have a cosine similarity of exactly 9/10.
        (31, [3.0, 1.0, 0.0]),
        (30, [3.0, 0.0, 1.0]),
        (40, [1.0] * 20_000),
    ]
    df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 40, None]),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, None)),
        *((vec_id, 1, 30, vec_id == 30) for vec_id in (30, 31)),
    ]
    assert counted(find_near_duplicate_vectors(df), "*") == Counter(expected)
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []


def test_matches_brute_force_on_sample_data(spark, corpus_dir):
    embeddings_pdf = pd.read_parquet(get_table_path(corpus_dir, "embeddings"))
    expected = brute_force_dedup(
        embeddings_pdf.vec_id.tolist(), np.stack(embeddings_pdf.embedding).astype(float)
    )
    assert counted(queries.embedding_groups(spark, corpus_dir), "*") == expected
