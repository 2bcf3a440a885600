"""Tests that the SentencePiece model matches tiktoken's encoding and round-trips losslessly."""

from __future__ import annotations

import base64
import random
from hashlib import sha256

import pytest
import tiktoken

from slotcast.errors import DataCheckError
from slotcast.frames import create_small_df
from slotcast.llm import queries
from slotcast.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from slotcast.llm.tokens import read_vocabulary
from tests.llm.brute_force import packed
from tests.llm.made_up import documents

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def make_reference_encoder(rank_lines: str):
    pairs = map(str.split, rank_lines.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: packed(encoding.encode_ordinary(text or ""))


def format_rank_lines(tokens: list[bytes]) -> str:
    return "".join(
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(tokens)
    )


def assert_round_trip(rank_lines: str, df) -> None:
    bpe = ByteBpe.from_ranks(rank_lines)
    reference_encode = make_reference_encoder(rank_lines)
    rows = bpe.decode(bpe.encode(df)).collect()
    assert len(rows) == df.count()
    for row in rows:
        assert (row.ids, 4 * row.n_tokens) == (
            reference_encode(row.text),
            len(row.ids),
        ), repr(row.text[:99])
        assert row.decoded == (row.text or "").encode()


def test_round_trips_edge_cases_and_empty_input(odd_documents, no_documents):
    assert_round_trip(read_vocabulary(queries.RANK_FILE), odd_documents)
    assert_round_trip(read_vocabulary(queries.RANK_FILE), no_documents)


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_round_trips_random_characters_and_long_runs(spark, name):
    rng = random.Random(0)
    blocks = [
        range(0x80),
        range(0x500),
        range(0x2000, 0x2070),
        range(0x3000, 0x3090),
        b"  a\n'0",
    ]
    texts = [
        "".join(
            chr(rng.choice(rng.choice(blocks))) * rng.choice([1, 1, 2, 9])
            for _ in range(300)
        )
        for _ in range(200)
    ]
    assert_round_trip(read_vocabulary(name), documents(spark, [*texts, "ab" * 50_000]))


def test_ties_merge_leftmost_and_vocabulary_words_are_not_split(spark):
    bpe = ByteBpe.from_ranks(format_rank_lines([*SINGLE_BYTE_TOKENS, b"aa", b"xyz"]))
    rows = bpe.encode(documents(spark, ["aaa", "xyz", "xyzz"])).collect()
    assert [row.ids for row in rows] == [
        packed([256, 97]),
        packed([257]),
        packed(b"xyzz"),
    ]


def test_decodes_null_ids_and_truncated_utf8(spark):
    ids_df = create_small_df(spark, [(None,), (packed([0xC3]),)], "ids binary")
    decoded = ByteBpe.from_ranks(format_rank_lines(SINGLE_BYTE_TOKENS)).decode(ids_df)
    assert [row.decoded for row in decoded.collect()] == [b"", b"\xc3"]


def test_rejects_vocabulary_with_missing_byte_token():
    with pytest.raises(DataCheckError, match="256"):
        ByteBpe.from_ranks(format_rank_lines(SINGLE_BYTE_TOKENS[1:]))


def test_matches_tiktoken_on_sample_data(spark, corpus_dir, corpus):
    reference_encode = make_reference_encoder(read_vocabulary(queries.RANK_FILE))
    expected = [
        (
            doc_id,
            len(ids) // 4,
            sha256(ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            corpus.index, corpus.text, map(reference_encode, corpus.text)
        )
    ]
    assert sorted(queries.bpe_round_trip(spark, corpus_dir).collect()) == expected
