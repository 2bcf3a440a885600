"""Byte-level BPE tokenizer built from a ranks file and backed by sentencepiece.

sentencepiece merges the highest-scoring pair of adjacent pieces, leftmost first, until no pair is
in its vocabulary. This is equivalent to byte-level BPE when each byte maps to one character, each
token is a piece scored by its negative rank, and normalisation is disabled. The model is therefore
serialised directly from the ranks, with no training step.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.llm.tasks import (
    Columns,
    flatten,
    sizes_to_offsets,
    unflatten,
    to_utf8_bytes,
    with_computed_columns,
)
from slotcast.llm.tokens import BYTE_CHARACTERS, ID_TYPE, WordCache, as_characters

# Pre-tokenization regex used by the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "ids binary, n_tokens bigint"
_DECODED_SCHEMA = "decoded binary"
_CHAR_TO_BYTE = {ord(character): byte for byte, character in enumerate(BYTE_CHARACTERS)}

# Field numbers and enum values from the protobuf schema of sentencepiece's model file.
_MODEL_FIELDS = {"pieces": 1, "trainer_spec": 2, "normalizer_spec": 3}
_PIECE_FIELDS = {"piece": 1, "score": 2, "type": 3}
_TRAINER_FIELDS = {"model_type": 3, "vocab_size": 4, "unk_id": 40}
_NORMALIZER_FIELDS = {
    "name": 1,
    "add_dummy_prefix": 3,
    "remove_extra_whitespaces": 4,
    "escape_whitespaces": 5,
}
_BPE_MODEL_TYPE = 2
_UNKNOWN_PIECE_TYPE = 2


@dataclass(frozen=True)
class ByteBpe:
    """A serialised sentencepiece ``model``, whose piece ids are ranks, and its split pattern."""

    model: bytes = field(repr=False)
    pattern: str

    @classmethod
    def from_ranks(cls, rank_lines: str, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Build the model from lines that each hold a base64-encoded token and its rank."""
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        token_by_rank = {int(rank): base64.b64decode(token) for token, rank in pairs}
        tokens = [token_by_rank.get(rank) for rank in range(len(token_by_rank))]
        if None in tokens or sum(len(token) == 1 for token in set(tokens)) < 256:
            raise DataCheckError(
                "ranks must count up from 0 and include all 256 single bytes"
            )
        return cls(_serialise_model(tokens), pattern)

    def encode(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``ids`` and ``n_tokens`` columns, without a shuffle or special tokens.

        Each pattern match is encoded separately. Null or empty text produces no ids, and long text
        is never truncated. Rows are processed independently, so duplicate rows, nulls in other
        columns and empty DataFrames pass through. Existing columns with the output names are
        overwritten.
        """
        return with_computed_columns(
            documents, to_utf8_bytes(text_column), self._encode, _ENCODED_SCHEMA
        )

    def decode(self, encoded: DataFrame, ids_column: str = "ids") -> DataFrame:
        """Add or overwrite the ``decoded`` column, which is binary as ids may end mid-character.

        Null ids decode to empty bytes. An out-of-vocabulary id fails the job.
        """
        return with_computed_columns(
            encoded, F.coalesce(ids_column, F.lit(b"")), self._decode, _DECODED_SCHEMA
        )

    def round_trip(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Run `encode` and then `decode`, using one Python worker per task instead of two."""

        def encode_and_decode(texts: pa.Array) -> Columns:
            ids, n_tokens = self._encode(texts)
            return [ids, n_tokens, *self._decode(ids)]

        return with_computed_columns(
            documents,
            to_utf8_bytes(text_column),
            encode_and_decode,
            f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        )

    def _encode(self, texts: pa.Array) -> Columns:
        pre_tokenize = regex.compile(self.pattern).findall
        pre_tokens = [
            pa.array(pre_tokenize(text.decode()), pa.string())
            for text in texts.to_pylist()
        ]
        ids, pre_token_offsets = _get_word_cache(self.model).ids(
            pa.concat_arrays(pre_tokens)
        )
        row_offsets = pre_token_offsets[sizes_to_offsets(list(map(len, pre_tokens)))]
        return [unflatten(ids, row_offsets), np.diff(row_offsets)]

    def _decode(self, packed_ids: pa.Array) -> Columns:
        ids, row_offsets = flatten(packed_ids, ID_TYPE)
        decoded_bytes, token_offsets = flatten(_token_bytes(self.model).take(ids))
        return [unflatten(decoded_bytes, token_offsets[row_offsets])]


@lru_cache(maxsize=1)
def _get_word_cache(model: bytes) -> WordCache:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    # A pre-token found in the vocabulary maps to its id, even if no merge sequence produces it.
    ids_by_token = {
        token: [rank] for rank, token in enumerate(_token_bytes(model).to_pylist())
    }

    def encode(pre_tokens: list[bytes]) -> list[list[int]]:
        merged_ids = processor.encode(
            list(map(as_characters, pre_tokens)), num_threads=1
        )
        return list(map(ids_by_token.get, pre_tokens, merged_ids))

    return WordCache(encode)


@lru_cache(maxsize=1)
def _token_bytes(model: bytes) -> pa.Array:
    """Return the model's pieces indexed by id, mapped back from characters to bytes."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.unk_id())))
    tokens = [piece.translate(_CHAR_TO_BYTE).encode("latin-1") for piece in pieces]
    return pa.array(tokens, pa.large_binary())


def _serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise tokens, given in rank order, as a sentencepiece BPE model.

    The unknown piece is appended last. The format requires it, but no input can produce it.
    """
    pieces = [
        _encode_message(
            _PIECE_FIELDS, piece=as_characters(token).encode(), score=float(-rank)
        )
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_message(_PIECE_FIELDS, piece=b"<unk>", type=_UNKNOWN_PIECE_TYPE)
    )
    trainer_spec = _encode_message(
        _TRAINER_FIELDS,
        model_type=_BPE_MODEL_TYPE,
        vocab_size=len(pieces),
        unk_id=len(tokens),
    )
    normalizer_spec = _encode_message(
        _NORMALIZER_FIELDS,
        name=b"identity",
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    encoded_pieces = b"".join(
        _encode_message(_MODEL_FIELDS, pieces=piece) for piece in pieces
    )
    return encoded_pieces + _encode_message(
        _MODEL_FIELDS, trainer_spec=trainer_spec, normalizer_spec=normalizer_spec
    )


def _encode_message(
    field_numbers: dict[str, int], **fields: bytes | float | int
) -> bytes:
    """Encode protobuf fields, each prefixed with a tag of its field number and wire type."""
    message = b""
    for name, value in fields.items():
        if isinstance(value, bytes):
            wire_type = 2
            payload = _encode_varint(len(value)) + value
        elif isinstance(value, float):
            wire_type, payload = 5, struct.pack("<f", value)
        else:
            wire_type, payload = 0, _encode_varint(value)
        message += _encode_varint(field_numbers[name] << 3 | wire_type) + payload
    return message


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits + 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )
