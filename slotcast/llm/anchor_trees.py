"""Ball tree built from an anchors hierarchy, for nearest-centroid assignment (Moore, 2000).

Construction is middle-out. About sqrt(n) anchors are chosen by farthest-first traversal and merged
bottom-up, smallest enclosing ball first; each anchor's points are then subdivided recursively.
Every ball caches the sum and count of its points, so a ball assigned entirely to one centroid is
never expanded.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from slotcast.llm.integers import squared_distances, squared_norms
from slotcast.llm.tasks import positions_in_groups

MAX_LEAF_POINTS = 32
_NO_CHILD = -1
# Tolerance for square-root rounding: prune a centroid only if it exceeds the bound by this factor.
_MARGIN = 1 + 1e-12


class CentroidAssignment(NamedTuple):
    """Nearest centroids for ``balls`` assigned as a whole and for the remaining ``points``."""

    balls: np.ndarray
    ball_owners: np.ndarray
    points: np.ndarray
    point_owners: np.ndarray


class BallTree(NamedTuple):
    """Ball tree over integer ``points``; each ball is ``counts[ball]`` rows from ``starts[ball]``.

    ``order`` holds each point's input index. Balls are numbered in preorder, so a ball's left child
    is ``ball + 1``. A ball's pivot is the mean of its points, rounded down.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    right_children: np.ndarray
    sums: np.ndarray
    squared_radii: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        root = _build_subtree(points.astype(float), np.arange(len(points)))
        leaves, balls, stack = [], [], [(root, 0, None)]
        while stack:
            node, start, parent_to_link = stack.pop()
            if parent_to_link is not None:
                balls[parent_to_link][2] = len(balls)
            if node.halves:
                left, right = node.halves
                stack += [(right, start + left.count, len(balls)), (left, start, None)]
            else:
                leaves.append(node.members)
            balls.append([start, node.count, _NO_CHILD])

        order, (starts, counts, right_children) = (
            np.concatenate(leaves),
            np.array(balls).T,
        )
        points = points[order]
        prefix_sums = np.pad(points.cumsum(axis=0), [(1, 0), (0, 0)])
        sums = prefix_sums[starts + counts] - prefix_sums[starts]
        spans = zip(starts, counts, sums // counts[:, None])
        sq_radii = [
            squared_norms(points[offset : offset + n] - pivot).max()
            for offset, n, pivot in spans
        ]
        return cls(
            points, order, starts, counts, right_children, sums, np.array(sq_radii)
        )

    def ownership(self, centroids: np.ndarray) -> CentroidAssignment:
        """Assign balls and points to their nearest centroids by breadth-first traversal.

        Each ball inherits its parent's candidates. A candidate is pruned if it is more than two
        radii farther from the pivot than the nearest one, since it then cannot be nearest to any
        point in the ball. Ties are broken by the lower index.
        """
        balls = np.zeros(1, int)
        candidates = np.zeros((1, len(centroids)), bool)
        candidates[0, np.unique(centroids, axis=0, return_index=True)[1]] = True
        pivots = self.sums // self.counts[:, None]
        diameters = 2 * np.sqrt(self.squared_radii)
        active_ids = np.arange(len(centroids))
        assignments = []
        while len(balls):
            is_active = candidates.any(axis=0)
            active_ids = active_ids[is_active]
            candidates = candidates.compress(is_active, axis=1)
            pivot_dists = np.where(
                candidates,
                squared_distances(pivots[balls], centroids[active_ids]),
                np.inf,
            )
            prune_bound = (
                np.sqrt(pivot_dists.min(axis=1), dtype=float) + diameters[balls]
            )
            candidates = pivot_dists <= (_MARGIN * prune_bound[:, None]) ** 2

            is_assigned = candidates.sum(axis=1) == 1
            is_leaf = self.right_children[balls] == _NO_CHILD
            to_scan = ~is_assigned & is_leaf
            to_expand = ~is_assigned & ~is_leaf
            points = self._points_of(balls[to_scan])
            candidate_ids = active_ids[candidates[to_scan].any(0)]
            distances = squared_distances(self.points[points], centroids[candidate_ids])
            nearest = candidate_ids[distances.argmin(axis=1) if len(points) else []]
            assignments.append(
                (
                    balls[is_assigned],
                    active_ids[pivot_dists[is_assigned].argmin(axis=1)],
                    points,
                    nearest,
                )
            )

            balls = np.concatenate(
                [balls[to_expand] + 1, self.right_children[balls[to_expand]]]
            )
            candidates = np.tile(candidates[to_expand], (2, 1))
        return CentroidAssignment(*map(np.concatenate, zip(*assignments)))

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return a row per centroid: the componentwise sum of its points, then their count."""
        balls, ball_labels, points, point_labels = self.ownership(centroids)
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        np.add.at(
            totals, ball_labels, np.column_stack([self.sums[balls], self.counts[balls]])
        )
        point_totals = np.column_stack([self.points[points], np.ones_like(points)])
        np.add.at(totals, point_labels, point_totals)
        return totals

    def assign(self, centroids: np.ndarray) -> np.ndarray:
        """Return each point's nearest centroid and the squared distance to it, in input order."""
        balls, ball_labels, points, point_labels = self.ownership(centroids)
        labels = np.empty_like(self.order)
        labels[self._points_of(balls)] = np.repeat(ball_labels, self.counts[balls])
        labels[points] = point_labels
        distances = squared_norms(self.points - centroids[labels])
        return np.stack([labels, distances])[:, np.argsort(self.order)]

    def _points_of(self, balls: np.ndarray) -> np.ndarray:
        ball_idx, offset = positions_in_groups(self.counts[balls])
        return self.starts[balls][ball_idx] + offset


class _Node(NamedTuple):
    count: int
    members: np.ndarray | None = None
    halves: tuple[_Node, _Node] | None = None


def _build_subtree(points: np.ndarray, members: np.ndarray) -> _Node:
    """Build the subtree for ``members``. Identical points share one leaf, regardless of size."""
    if len(members) > MAX_LEAF_POINTS:
        n_anchors = math.ceil(
            min(len(members) ** 0.5, 2 * len(members) / MAX_LEAF_POINTS)
        )
        anchors, labels, distances = _select_anchors(points[members], n_anchors)
        if len(anchors) > 1:
            masks = [labels == label for label in range(len(anchors))]
            radii = np.sqrt([distances[mask].max() for mask in masks])
            return _merge_nodes(
                [_build_subtree(points, members[mask]) for mask in masks],
                anchors,
                radii,
            )
    return _Node(len(members), members)


def _select_anchors(points: np.ndarray, n_anchors: int) -> tuple[np.ndarray, ...]:
    """Return the anchors, each point's nearest anchor, and the squared distance to it."""
    anchor_ids = [0]
    labels = np.zeros(len(points), int)
    distances = squared_norms(points - points[0])
    while len(anchor_ids) < n_anchors and distances[farthest := distances.argmax()] > 0:
        # Triangle inequality: a point within half the distance from its anchor to the new one
        # cannot be reassigned, so skip its distance computation.
        anchor_dists = squared_norms(points[anchor_ids] - points[farthest])
        candidates = np.flatnonzero(4 * distances > anchor_dists[labels])
        new_dists = squared_norms(points[candidates] - points[farthest])
        is_closer = new_dists < distances[candidates]
        labels[candidates[is_closer]], distances[candidates[is_closer]] = (
            len(anchor_ids),
            new_dists[is_closer],
        )
        anchor_ids.append(farthest)
    return points[anchor_ids], labels, distances


def _merge_nodes(nodes: list[_Node], centers: np.ndarray, radii: np.ndarray) -> _Node:
    """Repeatedly merge the pair with the smallest enclosing ball until one node remains."""
    is_merged = np.zeros(len(nodes), bool)

    def compute_enclosing_radii(ball: int) -> np.ndarray:
        half_spans = (
            np.sqrt(squared_norms(centers - centers[ball])) + radii + radii[ball]
        ) / 2
        enclosing = np.maximum(half_spans, np.maximum(radii, radii[ball]))
        enclosing[is_merged] = enclosing[ball] = np.inf
        return enclosing

    costs = np.array([compute_enclosing_radii(ball) for ball in range(len(nodes))])
    for _ in nodes[1:]:
        dst, src = divmod(int(costs.argmin()), len(nodes))
        direction = centers[src] - centers[dst]
        centers[dst] += (
            direction * (costs[dst, src] - radii[dst]) / (math.hypot(*direction) or 1)
        )
        radii[dst], is_merged[src] = costs[dst, src], True
        nodes[dst] = _Node(
            nodes[dst].count + nodes[src].count, None, (nodes[dst], nodes[src])
        )
        costs[src] = costs[:, src] = np.inf
        costs[dst] = costs[:, dst] = compute_enclosing_radii(dst)
    return nodes[dst]
