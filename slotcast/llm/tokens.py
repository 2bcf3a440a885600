"""Tokenization with the tokenizers library, cached so each distinct word is encoded only once.

Throughout this package, a text's token ids are one binary value of little-endian unsigned 32-bit
integers. ``numpy.frombuffer(ids, ID_TYPE)`` reads it, and Spark can get its length, slice it and
hash it.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from slotcast.llm.tasks import flatten, sizes_to_offsets, slice_by_size, unflatten

ID_TYPE = "<u4"
ID_BYTES = 4
MEMO_BYTES = 48 * 2**20
_ENCODE_BATCH_BYTES = 2**17


def _build_byte_mask(byte_values: Sequence[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_SPACES = _build_byte_mask(b" \t\n\r")
_VISIBLE = _build_byte_mask(range(0x21, 0x7F))
_ALPHANUMERIC = _build_byte_mask([byte for byte in range(128) if chr(byte).isalnum()])
_SPACES_AND_PUNCTUATION = _SPACES | (_VISIBLE & ~_ALPHANUMERIC)
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = _build_byte_mask(
    [chr(c).encode()[-2] for c in range(0x80, 0x3001) if chr(c).isspace()]
)
# Latin, Greek or Cyrillic letters with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(
    f" ?[{''.join(filter(str.isalpha, map(chr, range(0x530))))}]+"
)

# Byte-level alphabet: visible Latin-1 bytes map to themselves, and the rest to U+0100 onward.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
BYTE_CHARACTERS = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def as_characters(token: bytes) -> str:
    """Map each byte of ``token`` to its character in `BYTE_CHARACTERS`."""
    return codecs.charmap_decode(token, "strict", BYTE_CHARACTERS)[0]


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Read a vocabulary file from ``folder``, defaulting to the TOKENIZER_DIR environment variable.

    Only the driver needs the file, because its content is serialized with the tasks.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class WordCache:
    """Encodes words with ``encode`` and caches up to `MEMO_BYTES` of words and token ids."""

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]]):
        self._encode = encode
        self._known = self._entries(pa.array([], pa.large_binary()))

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the offset of each word."""
        dict_encoded = words.cast(pa.large_binary()).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        cache_to_distinct = pc.index_in(self._known["word"], distinct_words)
        hit_indices = cache_to_distinct.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)

        uncached_words = distinct_words.take(miss_indices)
        word_slices = slice_by_size(
            pc.binary_length(uncached_words).to_numpy(), _ENCODE_BATCH_BYTES
        )
        new_entries = [
            self._entries(uncached_words[word_slice]) for word_slice in word_slices
        ]
        batch_entries = pa.concat_tables(
            [self._known.filter(cache_to_distinct.is_valid()), *new_entries]
        )
        # Concatenating tables is zero-copy. When the cache is full, evict words not in this batch.
        self._known = pa.concat_tables([self._known, *new_entries])
        if self._known.nbytes > MEMO_BYTES:
            self._known = batch_entries
        entry_indices = np.argsort(np.concatenate([hit_indices, miss_indices]))
        return flatten(
            batch_entries["ids"]
            .combine_chunks()
            .take(entry_indices[dict_encoded.indices]),
            ID_TYPE,
        )

    def _entries(self, words: pa.Array) -> pa.Table:
        id_lists = self._encode(words.to_numpy(zero_copy_only=False).tolist())
        ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        return pa.table(
            {
                "word": words,
                "ids": unflatten(ids, sizes_to_offsets(list(map(len, id_lists)))),
            }
        )


@dataclass(frozen=True)
class Tokenizer:
    """A JSON ``definition`` for the tokenizers library, plus the end-of-document token id.

    No other special tokens are added, and special-token strings in a text are treated as plain text.
    """

    definition: str = field(repr=False)
    end_id: int

    def largest_id(self) -> int:
        vocabulary = tokenizers.Tokenizer.from_str(self.definition).get_vocab()
        return max(self.end_id, *vocabulary.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and offsets of UTF-8 ``texts``, appending ``end_id`` to each text."""
        cache, can_split_words = _load_tokenizer(self.definition)
        content, offsets = flatten(texts)
        boundaries = (
            _find_word_boundaries(content, offsets)
            if can_split_words
            else np.unique(offsets)
        )
        ids, id_offsets = cache.ids(unflatten(content, boundaries))
        starts = id_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(ids, starts[1:], self.end_id), starts + np.arange(len(starts))


@lru_cache(maxsize=1)
def _load_tokenizer(definition: str) -> tuple[WordCache, bool]:
    """Return this Python worker's word cache and whether words can be encoded independently."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    can_split_words = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(token["special"] for token in config["added_tokens"])
    )
    model_tokenize = tokenizer.model.tokenize

    def encode_word(word: bytes) -> list[int]:
        """Encode a word. As a fast path, call the model directly if it is a single pre-token."""
        text = word.decode()
        if can_split_words and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [token.id for token in model_tokenize(as_characters(word))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    return WordCache(lambda words: list(map(encode_word, words))), can_split_words


def _find_word_boundaries(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus the positions where the byte-level regex is guaranteed to split.

    The regex always splits before whitespace that follows non-whitespace, and between an ASCII
    letter or digit and a punctuation mark. Matching never depends on text across such a boundary.
    """
    candidates = np.flatnonzero(_SPACES_AND_PUNCTUATION[content[2:]]) + 2
    prev_byte = content[candidates - 1]
    second_prev_byte = content[candidates - 2]
    ends_word = _VISIBLE[prev_byte] | (
        (prev_byte >= 0x80) & ~_UNICODE_SPACE_BYTES[second_prev_byte]
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[candidates] = np.where(
        _SPACES[content[candidates]], ends_word, _ALPHANUMERIC[prev_byte]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
