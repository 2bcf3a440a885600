"""Tests that word-by-word encoding produces the same token ids as whole-text encoding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from slotcast.llm import tokens
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

EDGE_CASE_FRAGMENTS = [*" \n\t\r\x0b\x1c\x85\xa0    　aZ9é漢😀.,!'", "'s", "'ll", "  "]


def encoded(tokenizer: tokens.Tokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_matches_reference_for_arbitrary_texts(tokenizer, plain_ids, texts):
    assert encoded(tokenizer, texts) == list(map(plain_ids, texts))


def test_cache_eviction_does_not_change_encoding(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 10_000)
    for text in (generate_text(200, seed % 3) for seed in range(6)):
        assert encoded(tokenizer, [text]) == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    definition = tokens.read_vocabulary("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:8]
    encodings = tokenizers.Tokenizer.from_str(definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encoded(tokens.Tokenizer(definition, 7), texts) == [
        [*encoding.ids, 7] for encoding in encodings
    ]
