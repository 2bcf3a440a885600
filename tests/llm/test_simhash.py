"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from slotcast.llm import buckets, queries, simhash
from tests.compare import get_executed_plan
from tests.llm.brute_force import compute_component_min_ids
from tests.llm.made_up import counted, documents, make_edge_case_rows, generate_text


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    bit_counts = [np.count_nonzero(hashes & np.uint64(1 << bit)) for bit in range(64)]
    return sum(
        1 << bit for bit in range(64) if words and 2 * bit_counts[bit] > len(hashes)
    )


def reference_simhash_groups(doc_ids, texts) -> list[tuple]:
    fingerprints = np.array(list(map(plain_fingerprint, texts)), np.uint64)
    group_ids = compute_component_min_ids(
        doc_ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    )
    return list(zip(doc_ids, fingerprints.view(np.int64).tolist(), group_ids))


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**9, 10**11, 10**15])
)
def test_pairs_within_hamming_distance_match_under_some_block_mask(
    flipped_bits, n_fingerprints
):
    masks = simhash.block_masks(n_fingerprints, 4).view(np.uint64)
    assert (masks & np.uint64(sum(1 << bit for bit in flipped_bits)) == 0).any()


def test_fingerprint_handles_short_texts_and_tied_bits():
    def unsigned_fingerprint(text: bytes) -> int:
        return simhash.fingerprint(text) % 2**64

    first_hash, second_hash = (
        xxhash.xxh64_intdigest(shingle, 42) for shingle in (b"a b c d", b"b c d e")
    )
    assert unsigned_fingerprint(b" \n") == 0
    assert unsigned_fingerprint(b"A\tb ") == xxhash.xxh64_intdigest(b"a b", 42)
    assert unsigned_fingerprint(b"a b c d e") == first_hash & second_hash


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_chained_and_clustered_duplicates_match_all_pairs_grouping(
    session, request, monkeypatch
):
    monkeypatch.setattr(buckets, "CHUNK_ROWS", 16)
    words = generate_text(300, 0).split()
    chained_texts = []
    for i in range(0, 300, 2):
        words[i] = "changed"
        chained_texts.append(" ".join(words))
    clustered_texts = [f"{generate_text(200, 1)} {number}" for number in range(150)]
    texts = [*chained_texts, *clustered_texts, *[generate_text(100, 2)] * 200]
    doc_ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    df = documents(request.getfixturevalue(session), texts, doc_ids)
    expected = reference_simhash_groups(doc_ids, texts)
    assert 3 < len({group_id for _, _, group_id in expected}) < 100
    assert counted(simhash.find_near_duplicate_groups(df), "*") == Counter(expected)


def test_handles_edge_case_and_empty_inputs(odd_documents, no_documents):
    expected = reference_simhash_groups(*zip(*make_edge_case_rows()))
    assert counted(simhash.find_near_duplicate_groups(odd_documents), "*") == Counter(
        expected
    )
    assert simhash.drop_near_duplicates(no_documents).collect() == []


def test_deduplication_keeps_one_row_per_group_regardless_of_id(odd_documents):
    deduplicated_df = simhash.drop_near_duplicates(odd_documents)
    # Rows 1 and 2 are duplicates of row 0 because none of the three contains any words.
    expected = Counter({row for row in make_edge_case_rows() if row[0] not in (1, 2)})
    assert (
        counted(deduplicated_df, "doc_id", "text") == expected
        and deduplicated_df.dtypes == odd_documents.dtypes
    )


def test_deduplication_shuffles_texts_once(large_scale):
    plan = get_executed_plan(
        simhash.drop_near_duplicates(documents(large_scale, ["a", "b", "a"]))
    )
    # Expect two shuffles by row key: one for the texts and one for the keys of the rows to keep.
    assert len(re.findall(r"Exchange hashpartitioning\(id#", plan)) == 2


def test_sample_corpus_matches_reference(spark, corpus_dir, corpus):
    expected = reference_simhash_groups(corpus.index.tolist(), corpus.text)
    expected_hex = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in expected
    ]
    assert counted(queries.simhash_groups(spark, corpus_dir), "*") == Counter(
        expected_hex
    )
