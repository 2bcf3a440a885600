"""Tests for pair generation within buckets and for distributed connected components."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotcast.frames import create_small_df
from slotcast.llm import buckets, components
from tests.llm.brute_force import compute_component_min_ids
from tests.llm.made_up import counted


@given(st.lists(st.tuples(st.integers(0, 15), st.integers(0, 15)), max_size=20))
def test_stars_match_connected_components(edges):
    left, right = np.array(edges, int).reshape(-1, 2).T
    adjacency = np.zeros((16, 16), bool)
    adjacency[left, right] = adjacency[right, left] = True
    component_ids = np.array(compute_component_min_ids(range(16), adjacency))
    members, roots = components.stars(np.arange(16), left, right)
    assert sorted(members) == np.flatnonzero(adjacency.any(axis=0)).tolist()
    assert np.array_equal(component_ids[members], component_ids[roots])
    assert len(set(roots)) == len(set(component_ids[members]))


def test_merges_long_chains_when_bridges_exceed_per_task_limit(spark, monkeypatch):
    monkeypatch.setattr(components, "BRIDGES_PER_TASK", 100)
    chains = np.random.default_rng(0).permutation(300).reshape(2, 150).tolist()
    star_rows = [
        (node, root, node + 1000)
        for chain in chains
        for root, leaf in zip(chain, chain[1:])
        for node in (root, leaf)
    ]
    members = create_small_df(
        spark, star_rows, "node bigint, root bigint, label bigint"
    )
    actual = components.connected_components(members)
    expected = Counter((node, min(chain) + 1000) for chain in chains for node in chain)
    assert counted(actual, "node", "smallest") == expected


@pytest.mark.parametrize("clique", [range(0), range(20, 70)])
def test_tiles_yield_each_non_clique_pair_once(large_scale, monkeypatch, clique):
    monkeypatch.setattr(buckets, "CHUNK_ROWS", 8)
    session = large_scale.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    nodes_by_bucket = {1: range(70), 2: range(5), 3: [9], 4: range(60, 69)}
    entries = [
        (bucket, node) for bucket, nodes in nodes_by_bucket.items() for node in nodes
    ]

    def list_pairs(tiles):
        bucket, node = (tiles.rows[name].to_numpy() for name in ("bucket", "node"))
        assert (tiles.stop - tiles.start).max(initial=0) < 35
        for left, right in tiles.pairs():
            yield [bucket[left], *np.sort([node[left], node[right]], axis=0)]

    df = create_small_df(session, entries, "bucket bigint, node bigint")
    schema = "bucket bigint, low bigint, high bigint"
    clique_id = F.when(F.col("node").isin(*clique), 1) if clique else None
    actual = buckets.compare_in_buckets(df, list_pairs, schema, clique_id)
    pairs = [
        (key, *pair)
        for key, nodes in nodes_by_bucket.items()
        for pair in combinations(nodes, 2)
    ]
    expected = [(key, low, high) for key, low, high in pairs if low not in clique]
    assert counted(actual, "*") == Counter(expected)
