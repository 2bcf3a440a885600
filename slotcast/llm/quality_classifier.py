"""Document quality scoring with weighted k-nearest neighbours in a latent semantic space.

Each document is a bag of hashed terms: words, character-shape trigrams (letter case, digits and
punctuation) and word-trigram repetition counts. The space is a truncated SVD of the labelled
documents' term matrix. The labelled vectors are broadcast, and every document is compared with all
of them.
"""

from __future__ import annotations

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.tasks import Columns, flatten, to_utf8_bytes, with_computed_columns
from slotcast.sources.scratch import materialize

WORD_TERMS = 1024
SHAPE_TERMS = 1008
RECURRENCE_TERMS = 16
N_TERMS = WORD_TERMS + SHAPE_TERMS + RECURRENCE_TERMS

_DOCUMENTS_PER_BLOCK = 128
# Treat similarities within this tolerance as ties, to absorb rounding in the matrix product.
_TIE_TOLERANCE = 1e-9
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class KnnClassifier:
    """A k-NN model with a (term, dimension) ``basis`` and the training unit vectors and labels.

    Each neighbour is weighted by its cosine similarity raised to the power ``sharpness``. All texts
    share many terms, so similarities cluster near 1 and a high exponent is needed for the nearest
    neighbours to dominate.
    """

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int
    sharpness: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_labelled: int = 8000,
        n_dimensions: int = 48,
        n_neighbours: int = 15,
        sharpness: float = 64,
    ) -> KnnClassifier:
        """Fit on at most ``max_labelled`` documents, sampled by a hash of ``doc_id``.

        The limit bounds the data collected and broadcast. Labels are 0 or 1. Null labels and labels
        with a null or unmatched ``doc_id`` are ignored. Multiple labels for one id are averaged,
        and if an id has multiple texts, the lexicographically smallest is used.
        """
        sampled_labels = (
            labels.filter(F.col(label_column).isNotNull())
            .groupBy("doc_id")
            .agg(F.avg(F.col(label_column).cast("double")).alias("label"))
            .join(documents.select("doc_id").distinct(), "doc_id", "semi")
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_labelled)
        )
        texts = (
            documents.select("doc_id", "text")
            .join(F.broadcast(materialize(sampled_labels, "labels")), "doc_id")
            .groupBy("doc_id", "label")
            .agg(F.min("text").alias("text"))
        )
        features_df = with_computed_columns(
            texts, to_utf8_bytes("text"), _serialise_term_weights, "weights binary"
        )
        sample = features_df.drop("text").toArrow().sort_by("doc_id")
        flat_weights, _ = flatten(sample["weights"].combine_chunks(), "f2")
        weights = flat_weights.reshape(-1, N_TERMS).astype(np.float32)
        basis = _top_singular_vectors(weights, n_dimensions)
        vectors = _normalise_rows((weights @ basis).astype(float))
        label_values = sample["label"].to_numpy()
        return cls(basis.astype(float), vectors, label_values, n_neighbours, sharpness)

    def score(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace ``score``, the weighted mean label of the neighbours, without a shuffle.

        All labelled documents tied with the k-th neighbour are included. A text with no similar
        labelled document scores 0, which applies to null or empty texts, and to all texts if the
        model has no labels. Texts are never truncated. Rows are scored independently, so duplicate
        rows, nulls in other columns and empty DataFrames pass through.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_blocks(texts: pa.Array) -> Columns:
            starts = range(0, len(texts), _DOCUMENTS_PER_BLOCK)
            blocks = (texts.slice(start, _DOCUMENTS_PER_BLOCK) for start in starts)
            return [
                np.concatenate([broadcast_model.value.vote(block) for block in blocks])
            ]

        return with_computed_columns(
            documents, to_utf8_bytes(text_column), score_blocks, "score double"
        )

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Embed UTF-8 ``texts`` as unit vectors in the latent space. Empty texts map to zero."""
        return _normalise_rows(_term_weights(texts) @ self.basis)

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Score a block of texts by brute-force cosine similarity to all labelled vectors."""
        if not len(self.labels):
            return np.zeros(len(texts))
        similarities = self.embed(texts) @ self.vectors.T
        kth = max(len(self.labels) - self.n_neighbours, 0)
        top_k = np.partition(similarities, kth, axis=1)[:, kth:]
        text_idx, neighbour_idx = np.nonzero(
            similarities >= np.maximum(top_k[:, :1] - _TIE_TOLERANCE, _TIE_TOLERANCE)
        )
        weights = (
            similarities[text_idx, neighbour_idx] / top_k.max(axis=1)[text_idx]
        ) ** self.sharpness
        weighted_label_sums = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(texts)
        )
        return weighted_label_sums / np.maximum(
            np.bincount(text_idx, weights, len(texts)), 1
        )


def _term_counts(text: bytes) -> np.ndarray:
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.uint64)
    char_shapes = np.frombuffer(b" %b " % text.translate(_CHAR_SHAPE_TABLE), np.uint8)
    collapsed_shapes = char_shapes[
        np.concatenate([[True], char_shapes[1:] != char_shapes[:-1]])
    ]
    shape_terms = (_trigram_hashes(collapsed_shapes) >> np.uint64(32)) % SHAPE_TERMS
    _, trigram_counts = np.unique(_trigram_hashes(word_hashes), return_counts=True)
    recurrence_buckets = np.minimum(np.log2(trigram_counts), RECURRENCE_TERMS - 1)
    return np.concatenate(
        [
            np.bincount(
                (word_hashes % WORD_TERMS).astype(np.intp), minlength=WORD_TERMS
            ),
            np.bincount(shape_terms.astype(np.intp), minlength=SHAPE_TERMS),
            np.bincount(
                recurrence_buckets.astype(np.intp), trigram_counts, RECURRENCE_TERMS
            ),
        ]
    )


def _trigram_hashes(values: np.ndarray) -> np.ndarray:
    hashes = values[:-2] * _HASH_MULTIPLIER
    return ((hashes + values[1:-1]) * _HASH_MULTIPLIER + values[2:]) * _HASH_MULTIPLIER


def _term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-rooted term counts, L2-normalised so the three feature groups weigh equally.

    The square root dampens frequent terms without requiring corpus statistics.
    """
    sqrt_counts = np.sqrt([_term_counts(text) for text in texts.to_pylist()])
    feature_groups = np.split(
        sqrt_counts, [WORD_TERMS, WORD_TERMS + SHAPE_TERMS], axis=1
    )
    return np.hstack([_normalise_rows(group) for group in feature_groups])


def _serialise_term_weights(texts: pa.Array) -> Columns:
    return [[row.tobytes() for row in _term_weights(texts).astype("f2")]]


def _top_singular_vectors(weights: np.ndarray, n_dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by randomised subspace iteration (Halko et al., 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (N_TERMS, 2 * n_dimensions), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(weights.T @ np.linalg.qr(weights @ subspace)[0])[0]
    rotation = np.linalg.svd(weights @ subspace, full_matrices=False)[2]
    return subspace @ rotation[:n_dimensions].T


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)
