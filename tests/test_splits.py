"""Tests that the fold plan matches sequential greedy assignment of groups to folds."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.operators.lookups import enrich
from slotcast.operators.splits import (
    SMALL_GROUP_COUNT,
    cell_folds,
    plan_fold_assignments,
)


def reference_assign_folds(sizes: list[int], n_folds: int) -> list[int]:
    fold_sizes, folds = [0] * n_folds, []
    for size in sizes:
        smallest_fold = fold_sizes.index(min(fold_sizes))
        fold_sizes[smallest_fold] += size
        folds.append(smallest_fold + 1)
    return folds


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 12) | st.integers(1, 2000), st.integers(1, 80), max_size=8
    ),
    st.integers(1, 7),
)
def test_fold_plan_matches_greedy_assignment(histogram, n_folds):
    planned = [
        assignment.folds[(rank - assignment.first) % len(assignment.folds)]
        for assignment in plan_fold_assignments(histogram.items(), n_folds)
        for rank in range(assignment.first, assignment.last + 1)
    ]
    assert planned == reference_assign_folds(
        sorted(Counter(histogram).elements(), reverse=True), n_folds
    )


def test_fold_plan_size_does_not_grow_with_group_count():
    histogram = {10**11: 1, 10**9: 2, 500: 10**9, 3: 10**10, 1: 10**11}
    assert len(list(plan_fold_assignments(histogram.items(), 5))) <= 2 * 5 * len(
        histogram
    )


def test_cell_folds_match_reference_when_most_cells_have_equal_size(large_scale):
    n_rows = 2 * SMALL_GROUP_COUNT
    geohash_expr = f"if(id < {n_rows // 3}, 'hot', hex(hash(id) % 40000)) AS geohash"
    readings = large_scale.range(n_rows).selectExpr("id AS row_id", geohash_expr)
    assigned_rows = enrich(readings, cell_folds(readings)).collect()

    sizes = Counter(row.geohash for row in assigned_rows)
    assert Counter(sizes.values())[1] > SMALL_GROUP_COUNT
    cells = sorted(sizes, key=lambda geohash: (-sizes[geohash], geohash))
    expected = dict(
        zip(cells, reference_assign_folds([sizes[geohash] for geohash in cells], 5))
    )
    assert len(assigned_rows) == n_rows
    assert all(row.fold_no == expected[row.geohash] for row in assigned_rows)
