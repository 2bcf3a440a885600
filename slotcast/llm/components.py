"""Distributed connected components for graphs whose edges do not fit on one machine.

Tasks never emit raw edges. Each task contracts its edges into stars, stored as rows of a ``node``
and its local ``root``, so a clique of n nodes takes only n rows. A node that belongs to several
stars defines bridge edges between their roots. These edges form a smaller graph over the roots,
which is solved recursively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.tasks import Columns, map_batches
from slotcast.operators.lookups import look_up
from slotcast.sources.scratch import materialize

BRIDGES_PER_TASK = 2**19
STAR_SCHEMA = "node bigint, root bigint"


def stars(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Contract the edges between ``nodes[left]`` and ``nodes[right]`` into stars.

    Return an index into ``nodes`` and a root for each distinct node that has an edge. The root is
    the member with the smallest hash. With a new ``seed`` at every level, even a chain spread
    across all tasks shrinks by a constant fraction per level.
    """
    has_edge = np.zeros(len(nodes), bool)
    has_edge[left] = has_edge[right] = True
    linked_indices = np.flatnonzero(has_edge)
    # The hash is one-to-one on 64-bit integers, so it can also be used to deduplicate nodes.
    hashes = pd.util.hash_array(
        pd.util.hash_array(nodes[linked_indices]) + np.uint64(seed)
    )
    _, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    dense_ids = np.zeros(len(nodes), np.intp)
    dense_ids[linked_indices] = inverse
    member_indices = linked_indices[first_indices]
    return (
        member_indices,
        nodes[
            member_indices[
                _union_find(len(member_indices), dense_ids[left], dense_ids[right])
            ]
        ],
    )


def connected_components(members: DataFrame, *node_aggs: Column) -> DataFrame:
    """Merge stars (``node``, ``root`` and the node's ``label``) into components, one row per node.

    In the output, ``root`` identifies the whole component and ``smallest`` is its minimum non-null
    label. ``node_aggs`` are additional aggregations over each node's rows.
    """
    nodes = materialize(
        _merge_components(members, 1, F.min("label").alias("label"), *node_aggs),
        "components",
    )
    min_labels = nodes.groupBy("root").agg(F.min("label").alias("smallest"))
    return look_up(nodes.drop("label"), min_labels, {"root": "root"}, "node")


def _merge_components(members: DataFrame, level: int, *node_aggs: Column) -> DataFrame:
    # A node has at most one root per batch in which it had an edge.
    roots = F.sort_array(F.collect_set("root")).alias("roots")
    roots_by_node = materialize(members.groupBy("node").agg(roots, *node_aggs), "stars")
    nodes = roots_by_node.withColumn("root", F.col("roots")[0])
    bridges = nodes.select("root", F.explode("roots").alias("other")).where(
        "other != root"
    )
    n_tasks = math.ceil(bridges.count() / BRIDGES_PER_TASK)
    if not n_tasks:
        return nodes.drop("roots")

    contract = partial(_contract_edges, seed=level)
    if n_tasks == 1:
        # A single task produces disjoint stars, so the recursion ends here.
        next_level = map_batches(
            bridges.distinct().repartition(1), contract, STAR_SCHEMA
        )
    else:
        partitioned_bridges = bridges.distinct().repartitionByRange(
            n_tasks, "root", "other"
        )
        next_level = _merge_components(
            map_batches(partitioned_bridges, contract, STAR_SCHEMA), level + 1
        )
    root_mapping = next_level.select("node", F.col("root").alias("top"))
    joined = look_up(nodes.drop("roots"), root_mapping, {"node": "root"}, "node")
    return joined.withColumn("root", F.coalesce("top", "root")).drop("top")


def _contract_edges(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[Columns]:
    """Contract a partition's bridge edges into stars.

    The result does not depend on row order, so task retries are deterministic.
    """
    edges = [np.column_stack([batch["root"], batch["other"]]) for batch in batches]
    if edges:
        endpoints = np.concatenate(edges).ravel()
        left = np.arange(0, len(endpoints), 2)
        member_indices, roots = stars(endpoints, left, left + 1, seed)
        yield [endpoints[member_indices], roots]


def _union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: hook each root to its lowest neighbour, then compress paths."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return parent
