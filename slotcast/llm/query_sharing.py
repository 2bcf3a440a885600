"""Common subexpression elimination for a batch of queries, each scored as a sum over its terms.

A set of terms shared by several queries becomes a node whose partial scores are computed once for
all documents. Nodes can be nested in larger shared sets, so they form a directed acyclic graph
from the terms up to the queries.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np

from slotcast.llm.tasks import sizes_to_offsets, positions_in_groups, slice_by_size

_POSTING_BATCH_SIZE = 2**19


class SharingGraph(NamedTuple):
    """A DAG of shared nodes in topological order, followed by one node per query.

    Each row of ``term_edges`` is (node, term, term count). Each row of ``node_edges`` is
    (node, child), where the child is an earlier node included in the sum.
    """

    query_nodes: np.ndarray
    term_edges: np.ndarray
    node_edges: np.ndarray

    @classmethod
    def mine(cls, queries: Sequence[Mapping[int, int]]) -> SharingGraph:
        """Build the graph for one or more queries, each a mapping from term id to count."""
        leaves = sorted({leaf for query in queries for leaf in query.items()})
        leaf_to_id = {leaf: leaf_id for leaf_id, leaf in enumerate(leaves)}
        query_operands = [set(map(leaf_to_id.get, query.items())) for query in queries]
        nodes = [*_extract_shared_sets(query_operands, len(leaves)), *query_operands]
        edges = [
            (node, operand)
            for node, operands in enumerate(nodes)
            for operand in operands
        ]
        term_edges = [
            (node, *leaves[operand]) for node, operand in edges if operand < len(leaves)
        ]
        node_edges = [
            (node, operand - len(leaves))
            for node, operand in edges
            if operand >= len(leaves)
        ]
        return cls(
            np.arange(len(nodes) - len(query_operands), len(nodes)),
            np.array(term_edges, np.int64).reshape(-1, 3),
            np.array(node_edges, np.int64).reshape(-1, 2),
        )

    def evaluate(
        self,
        list_sizes: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Compute the (query, document) score matrix from all terms' concatenated posting lists."""
        accumulators = np.zeros((self.query_nodes[-1] + 1, n_documents), np.int64)
        list_offsets = sizes_to_offsets(list_sizes)
        for batch in slice_by_size(
            list_sizes[self.term_edges[:, 1]], _POSTING_BATCH_SIZE
        ):
            node, term, count = self.term_edges[batch].T
            edge, position = positions_in_groups(list_sizes[term])
            posting = list_offsets[term][edge] + position
            flat_indices = node[edge] * n_documents + documents[posting]
            np.add.at(
                accumulators.reshape(-1), flat_indices, count[edge] * impacts[posting]
            )
        for node, child in self.node_edges.tolist():
            accumulators[node] += accumulators[child]
        return accumulators[self.query_nodes]


def _extract_shared_sets(
    query_operands: list[set[int]], n_leaves: int
) -> list[set[int]]:
    """Replace common subsets of ``query_operands`` in place with new operands; return the subsets.

    Greedily pairs the most frequent operand with the one it co-occurs with most. The intersection
    of all queries containing both becomes a new operand, which can itself be shared.
    """
    queries_by_operand = defaultdict(set)
    shared_sets = []
    for query_id, operands in enumerate(query_operands):
        for operand in operands:
            queries_by_operand[operand].add(query_id)
    heap = sorted(
        (-len(query_ids), operand) for operand, query_ids in queries_by_operand.items()
    )
    while heap:
        _, operand = heapq.heappop(heap)
        if len(queries_by_operand[operand]) < 2:
            continue
        cooccurrences = Counter(
            chain.from_iterable(
                query_operands[query_id] for query_id in queries_by_operand[operand]
            )
        )
        del cooccurrences[operand]
        paired_operand = max(cooccurrences, key=cooccurrences.get, default=None)
        if cooccurrences[paired_operand] < 2:
            continue
        matching_queries, new_operand = queries_by_operand[
            operand
        ] & queries_by_operand[paired_operand], n_leaves + len(shared_sets)
        shared_sets.append(
            set.intersection(
                *(query_operands[query_id] for query_id in matching_queries)
            )
        )
        for member in shared_sets[-1]:
            queries_by_operand[member] -= matching_queries
        for query_id in matching_queries:
            query_operands[query_id] -= shared_sets[-1]
            query_operands[query_id].add(new_operand)
        queries_by_operand[new_operand] = matching_queries
        for candidate in (operand, new_operand):
            heapq.heappush(heap, (-len(queries_by_operand[candidate]), candidate))
    return shared_sets
