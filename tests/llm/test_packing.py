"""Tests that packing preserves all tokens, respects capacity and beats best-fit decreasing."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.frames import create_small_df
from slotcast.llm import packing, queries
from slotcast.llm.genetic import UNPLACED, Island
from tests.llm.brute_force import packed
from tests.llm.made_up import counted, make_edge_case_rows, with_conflicting_columns


def make_island(lengths, capacity: int) -> Island:
    return Island(np.sort(lengths)[::-1], capacity, np.random.default_rng(0))


def brute_force_min_bins(
    lengths: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate([*bin_loads, 0])
    }
    return min(
        brute_force_min_bins(rest, capacity, loads)
        for loads in candidates
        if max(loads) <= capacity
    )


def reference_split_pieces(
    ids: list[int], capacity: int
) -> list[tuple[int, int, int, bytes]]:
    ends = range(len(ids), 0, -capacity)[::-1]
    spans = enumerate(zip([0, *ends], ends))
    return [
        (piece, start, end - start, packed(ids[start:end]))
        for piece, (start, end) in spans
    ]


def assert_contiguous_within_capacity(placements: pd.DataFrame, capacity: int) -> None:
    by_offset = placements.sort_values("offset")
    ends = by_offset.groupby("sequence_id").length.cumsum()
    assert (
        ends == by_offset.offset + by_offset.length
    ).all() and ends.max() <= capacity


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_packings_are_valid_and_bounded_by_optimum_and_best_fit(lengths):
    island = make_island(lengths, 12)
    initial = island.founders(3)
    evolved = island.evolve(initial, 3, 10)
    for assignment in [
        *initial,
        *evolved,
        island.crossover(*initial[:2]),
        island.mutate(initial[0]),
    ]:
        bin_loads = np.bincount(assignment, island.lengths)
        assert 0 < bin_loads.min() and bin_loads.max() <= 12
    optimum = brute_force_min_bins(lengths, 12)
    assert (
        island.fewest_bins() <= optimum <= evolved[0].max() + 1 <= initial[0].max() + 1
    )


def test_best_fit_selects_fullest_bin_with_capacity():
    island = make_island([7, 5, 4, 3, 1], 10)
    assert island.best_fit(np.full(5, UNPLACED)).tolist() == [0, 1, 1, 0, 1]


def test_crossover_injects_full_bin_and_reinserts_displaced_pieces():
    island = make_island([4, 4, 3, 3, 3, 3], 10)
    receiver = np.array([0, 0, 1, 1, 1, 2])
    donor = np.array([0, 1, 2, 3, 0, 0])
    assert island.crossover(receiver, donor).tolist() == [0, 1, 1, 1, 0, 0]


def test_evolution_improves_on_initial_population():
    island = make_island(np.random.default_rng(0).integers(200, 600, 1000), 1024)
    initial = island.founders(4)
    assert island.evolve(initial, 4, 100)[0].max() < min(
        assignment.max() for assignment in initial
    )


def test_multi_pool_packing_beats_global_best_fit(large_scale):
    lengths = np.random.default_rng(0).integers(20, 60, 3000)
    lengths[:1000] = 33
    pieces_df = create_small_df(
        large_scale, enumerate(lengths), "doc_id bigint, length bigint"
    )
    placements = packing.pack_pieces(
        pieces_df, 100, packing.SearchConfig(pool_pieces=500)
    ).toPandas()
    assert sorted(placements.doc_id) == list(range(3000))
    assert_contiguous_within_capacity(placements, 100)
    assert (
        placements.sequence_id.nunique()
        <= make_island(lengths, 100).founders(1)[0].max()
    )


def test_migration_propagates_better_packing_without_offspring(spark):
    lengths = [6, 6, 4, 4]
    wasteful = [0, 1, 2, 3]
    optimal = [0, 1, 0, 1]
    packings = enumerate([optimal, wasteful, wasteful])
    rows = [
        (0, island, False, [7, 8, 9, 10], lengths, assignment, 0, 0.0)
        for island, assignment in packings
    ]
    islands_df = create_small_df(spark, rows, packing._ISLAND_SCHEMA)
    config = packing.SearchConfig(births=0)
    for epoch, expected in enumerate([[2, 4, 4], [2, 2, 4], [2, 2, 2]], start=1):
        islands_df = packing._evolve_islands(islands_df, 10, config, epoch)
        non_migrants = sorted(
            islands_df.where("NOT migrant").select("island", "n_bins").collect()
        )
        assert [n_bins for _, n_bins in non_migrants] == expected


def test_edge_case_rows_are_split_packed_and_assembled(
    odd_documents, tokenizer, plain_ids
):
    pieces_df = with_conflicting_columns(
        packing.split_into_pieces(odd_documents, tokenizer, 64)
    )
    placements_df = packing.pack_pieces(pieces_df, 64).persist()
    expected = [
        (i, *piece)
        for i, text in make_edge_case_rows()
        for piece in reference_split_pieces(plain_ids(text), 64)
    ]
    assert counted(
        placements_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(expected)
    assert_contiguous_within_capacity(
        placements_df.select("sequence_id", "offset", "length").toPandas(), 64
    )
    ids_by_sequence = dict(
        packing.sequences(placements_df).select("sequence_id", "ids").collect()
    )
    for row in placements_df.collect():
        assert (
            ids_by_sequence[row.sequence_id][4 * row.offset :].startswith(row.ids)
            and row.item == "mine"
        )
    placements_df.unpersist()


def test_handles_empty_input_and_full_or_oversized_pieces(spark, no_documents):
    def make_pieces_df(*lengths):
        return create_small_df(
            spark, enumerate(lengths), "doc_id bigint, length bigint"
        )

    assert queries.build_packing_plan(no_documents).collect() == []
    assert (
        len(counted(packing.pack_pieces(make_pieces_df(8, 8), 8), "sequence_id")) == 2
    )
    with pytest.raises(Exception, match="from 1 to 8"):
        packing.pack_pieces(make_pieces_df(9), 8)


def test_sample_corpus_packing_is_near_optimal(spark, corpus_dir, corpus, plain_ids):
    placements = queries.packed_pieces(spark, corpus_dir).toPandas()
    expected = [
        (doc_id, *span, zlib.crc32(ids))
        for doc_id, text in corpus.text.items()
        for *span, ids in reference_split_pieces(plain_ids(text), 1024)
    ]
    assert sorted(map(tuple, placements.iloc[:, :5].values)) == expected
    assert_contiguous_within_capacity(placements, 1024)
    assert placements.sequence_id.nunique() <= 1.005 * math.ceil(
        placements.length.sum() / 1024
    )
