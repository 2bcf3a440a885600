"""Tests for ball trees and product quantization against reference k-means on synthetic vectors."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.llm import queries, queries_sql
from slotcast.llm.anchor_trees import BallTree
from slotcast.llm.vector_codes import Codebooks, QuantizerConfig, compress
from slotcast.sources.tables import get_table_path
from tests.compare import assert_same_rows
from tests.llm.made_up import (
    quantize_vectors,
    counted,
    embeddings,
    make_edge_case_vectors,
    run_corpus_sql,
    with_conflicting_columns,
)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def reference_k_means(rows, config: QuantizerConfig) -> tuple[list, Counter]:
    valid_rows = quantize_vectors(rows, config.scale)
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    padded_dim = (
        -(-max(len(vector) for _, vector in valid_rows) // config.n_parts)
        * config.n_parts
    )
    matrix = np.array(
        [vector + [0] * (padded_dim - len(vector)) for _, vector in valid_rows]
    )
    codebooks, codes, errors = [], [], 0
    for points in np.hsplit(matrix, config.n_parts):
        centroids = points[: config.n_entries].copy()
        for _ in range(config.rounds):
            labels, _ = find_nearest_centroids(points, centroids)
            for cluster in set(labels):
                centroids[cluster] = (
                    points[labels == cluster].sum(axis=0) // (labels == cluster).sum()
                )
        labels, distances = find_nearest_centroids(points, centroids)
        codebooks.append(centroids.tolist())
        codes.append(labels.tolist())
        errors += distances
    ids = [id_ for id_, _ in valid_rows]
    return codebooks, Counter(zip(ids, map(bytes, zip(*codes)), errors.tolist()))


def make_clustered_points(
    n_points: int, n_clusters: int, spread: int, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = rng.integers(-500, 500, (n_clusters, 4))
    return rng.choice(centres, n_points) + rng.integers(0, spread, (n_points, 4))


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 600),
    st.integers(1, 20),
    st.sampled_from([1, 2, 30, 999]),
    st.integers(0),
)
def test_tree_assignments_and_totals_match_brute_force(
    n_points, n_clusters, spread, seed
):
    points = make_clustered_points(n_points, n_clusters, spread, seed)
    centroids = np.random.default_rng(seed).choice(points, 24)
    tree = BallTree.build(points)
    labels, distances = find_nearest_centroids(points, centroids)
    assert tree.assign(centroids).tolist() == [labels.tolist(), distances.tolist()]
    expected = [
        [*points[labels == cluster].sum(axis=0), sum(labels == cluster)]
        for cluster in range(24)
    ]
    assert tree.totals(centroids).tolist() == expected


@pytest.mark.parametrize("reach", [1000, 1100, 2**12, 2**28])
def test_assignment_is_exact_at_any_magnitude(reach):
    rng = np.random.default_rng(reach)
    points = rng.choice([-reach, reach], (300, 1)) + rng.integers(-3, 4, (300, 4))
    assert np.array_equal(
        BallTree.build(points).assign(points[:24]),
        find_nearest_centroids(points, points[:24]),
    )


def test_separated_clusters_are_assigned_without_visiting_points():
    points = make_clustered_points(4000, 12, 20, seed=0)
    tree = BallTree.build(points)
    assignment = tree.ownership(
        np.unique(make_clustered_points(4000, 12, 1, seed=0), axis=0)
    )
    assert len(assignment.points) == 0 and len(assignment.balls) <= 24
    assert (
        tree.sums[assignment.balls].sum(axis=0).tolist() == points.sum(axis=0).tolist()
    )


def test_compression_across_blocks_with_duplicates_matches_reference_k_means(
    spark, folder
):
    vectors = (
        np.hstack([make_clustered_points(900, 9, 60, seed) for seed in (1, 2)]) / 1024
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    config = QuantizerConfig(2, 16, rounds=3, block_rows=100)
    df = embeddings(spark, rows)
    codebooks, encoded_df = compress(df.repartition(3), config)
    expected_codebooks, expected_rows = reference_k_means(rows, config)
    assert codebooks.entries.tolist() == expected_codebooks
    assert counted(encoded_df, "vec_id", "code", "error") == expected_rows

    loaded_codebooks = Codebooks.load(folder.publish(codebooks.save))
    assert (
        counted(loaded_codebooks.encode(df), "vec_id", "code", "error") == expected_rows
    )
    for row in loaded_codebooks.decode(encoded_df).collect():
        assert (
            np.sum((1024 * (row.embedding - vectors[row.vec_id]) - 0.5) ** 2)
            == row.error
        )


@pytest.mark.parametrize("n_entries", [3, 256])
def test_edge_case_vectors_match_reference_k_means(spark, n_entries):
    rows = make_edge_case_vectors()
    config = QuantizerConfig(n_entries=n_entries, scale=256)
    df = with_conflicting_columns(embeddings(spark, rows)).withColumn(
        "code", F.lit("mine")
    )
    codebooks, encoded_df = compress(df, config)
    expected_codebooks, expected_rows = reference_k_means(rows, config)
    assert codebooks.entries.tolist() == expected_codebooks
    assert counted(encoded_df, "vec_id", "code", "error") == expected_rows
    assert set(counted(encoded_df, "vector", "row", "`dotted.name`")) == {("mine",) * 3}


def test_empty_input_produces_no_codes(spark):
    codebooks, encoded_df = compress(embeddings(spark, []))
    assert codebooks.entries.size == 0 and encoded_df.collect() == []
    pytest.raises(DataCheckError, codebooks.encode, embeddings(spark, [(1, [1.0])]))


def test_sample_corpus_with_null_labels_matches_reference_sql(
    spark, corpus_dir, tmp_path
):
    sample_df = spark.read.parquet(get_table_path(corpus_dir, "embeddings"))
    null_labels_df = sample_df.withColumn("label", F.expr("nullif(label, 3)"))
    null_labels_df.write.parquet(get_table_path(tmp_path, "embeddings"))
    expected = run_corpus_sql(queries_sql.PRODUCT_QUANTIZATION_SQL, str(tmp_path))
    assert_same_rows(queries.compressed_vectors(spark, str(tmp_path)), expected)
