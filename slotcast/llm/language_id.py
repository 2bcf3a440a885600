"""Language identification with a byte-level bidirectional GRU.

Each text is split into windows, which are run through the network in batches. The network predicts
language probabilities for every byte, and these are mean-pooled over the document.

An extra "unknown" class covers text in none of the known languages. It is trained on labelled
windows with randomly substituted letters, so gibberish and unseen scripts are detected in the same
way regardless of how many languages the model knows.
"""

from __future__ import annotations

import math
import string
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.frames import create_small_df
from slotcast.llm import gru
from slotcast.llm.tasks import (
    Columns,
    flatten,
    positions_in_groups,
    to_utf8_bytes,
    with_computed_columns,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
WINDOW_BYTES = 128
# Fraction of each training batch replaced with noise to train the unknown class.
_NOISE_FRACTION = 0.25
# Ranges of two-, three- and four-byte UTF-8 code points, used to sample synthetic alphabets.
_NON_LATIN_RANGES = ((0x250, 0x800), (0x800, 0xD800), (0x10000, 0x20000))
_NON_LATIN_PROBABILITIES = (0.5, 0.45, 0.05)
# Sized so that the network's arrays fit in the CPU cache.
_WINDOW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling settings and hyperparameters for training.

    About ``per_language`` documents are sampled per language, or fewer if the total would exceed
    ``max_documents``. Training reads ``steps`` times ``batch_windows`` windows, sampled at random
    offsets in those texts. Input with more than ``max_languages`` languages raises an error.
    ``n_units`` is the hidden state size per direction; the default suits a few languages.
    """

    per_language: int = 1000
    max_languages: int = 256
    max_documents: int = 100_000
    n_units: int = 8
    steps: int = 150
    batch_windows: int = 64
    rate: float = 0.04
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained ``network`` and its sorted ``languages``. With no languages, the network is None."""

    languages: Sequence[str]
    network: gru.BidirectionalGru | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        config: TrainingConfig = TrainingConfig(),
        text_column: str = "text",
        language_column: str = "lang",
    ) -> LanguageModel:
        """Train on a bounded sample of the rows that have a language and at least one letter.

        Rows are sampled by a hash of ``doc_id`` and text, and training is balanced across
        languages. The result is deterministic for the same rows and seed.
        """
        sample = _sample_windows(documents, config, text_column, language_column)
        languages = sorted({language for language, _ in sample})
        if not languages:
            return cls([], None)
        rng = np.random.default_rng(config.seed)
        network = gru.BidirectionalGru.random(config.n_units, len(languages) + 1, rng)
        batches = _generate_training_batches(sample, config.batch_windows, rng)
        learning_rates = np.linspace(config.rate, config.rate / 10, config.steps)
        return cls(languages, gru.train(network, batches, learning_rates))

    def identify(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``unknown`` columns without a shuffle.

        ``score`` is the predicted language's probability, normalised over the known languages.
        ``unknown`` is the pooled probability that the text is in none of them. Texts that are null,
        empty or have no letters are `UNDETERMINED`, with score 0 and ``unknown`` 1, as are all
        texts if the model has no languages. Texts are never truncated, and ties go to the first
        language. Rows are scored independently, so duplicate rows, nulls in other columns and empty
        DataFrames pass through. Existing columns with the same names are replaced.
        """
        schema = "lang_pred string, score double, unknown double"
        return with_computed_columns(
            documents, to_utf8_bytes(text_column), self._identify, schema
        )

    def keep(
        self,
        documents: DataFrame,
        languages: Collection[str] | None = None,
        text_column: str = "text",
    ) -> DataFrame:
        """Run `identify` and filter to rows whose ``unknown`` probability is at most 0.5.

        If ``languages`` is given, the predicted language must also be one of them.
        """
        allowed_languages = list(self.languages if languages is None else languages)
        predictions = self.identify(documents, text_column)
        return predictions.filter(
            (F.col("unknown") <= 0.5) & F.col("lang_pred").isin(allowed_languages)
        )

    def pooled_probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's normalised language and unknown probabilities, pooled over its bytes."""
        windows = _TextWindows(texts)
        totals = np.zeros((len(texts), len(self.network.bias)))
        for start in range(0, len(windows.text), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            byte_probs = self.network.probabilities(windows.symbols(batch_slice))
            np.add.at(totals, windows.text[batch_slice], byte_probs.sum(axis=0).T)
        language_totals = totals[:, : len(self.languages)]
        known_mass, n_bytes = (
            np.maximum(x.sum(axis=1), 1e-30) for x in (language_totals, totals)
        )
        return language_totals / known_mass[:, None], np.maximum(
            1 - known_mass / n_bytes, 0
        )

    def _identify(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts)),
            ]
        probs, unknown = self.pooled_probabilities(texts)
        has_letter = np.asarray(
            pc.match_substring_regex(texts.cast(pa.large_string()), LETTER_PATTERN)
        )
        predictions = (
            np.array(self.languages, object)[probs.argmax(axis=1)],
            probs.max(axis=1),
            unknown,
        )
        return [
            np.where(has_letter, *pair)
            for pair in zip(predictions, (UNDETERMINED, 0.0, 1.0))
        ]


class _TextWindows:
    """Consecutive byte windows over lowercased texts. ``text`` holds each window's text index."""

    def __init__(self, texts: pa.Array):
        self._content, offsets = flatten(pc.utf8_lower(texts.cast(pa.large_string())))
        self.text, window_idx = positions_in_groups(
            -(-np.diff(offsets) // WINDOW_BYTES)
        )
        self._starts = offsets[self.text] + window_idx * WINDOW_BYTES
        self._text_ends = offsets[self.text + 1]

    def symbols(self, indices: slice | np.ndarray) -> np.ndarray:
        positions = self._starts[indices] + np.arange(WINDOW_BYTES)[:, None]
        symbols = self._content.take(positions, mode="clip").astype(np.intp)
        symbols[positions >= self._text_ends[indices]] = gru.PAD
        return symbols


def _sample_windows(
    documents: DataFrame, config: TrainingConfig, text_column: str, language_column: str
) -> list[tuple[str, str]]:
    """Return sorted, distinct (language, window) pairs, sampling documents and offsets by hash.

    A row is sampled if its hash modulo its language's row count is below a threshold. This
    downsamples within each partition, so no language has to be shuffled to a single task.
    """
    language = F.col(language_column).cast("string")
    text = F.col(text_column).cast("binary")
    counts_df = (
        documents.filter(language.isNotNull())
        .groupBy(language.alias("language"))
        .count()
    )
    counts = counts_df.take(config.max_languages + 1)
    if len(counts) > config.max_languages:
        raise DataCheckError(
            f"there are over {config.max_languages} languages; raise the limit"
        )
    if not counts:
        return []
    n_texts = max(1, min(config.per_language, config.max_documents // len(counts)))
    n_windows = math.ceil(config.steps * config.batch_windows / len(counts))
    quotas = [
        (lang, count, math.ceil(n_windows / min(count, n_texts)))
        for lang, count in counts
    ]
    quotas_df = create_small_df(
        documents.sparkSession, quotas, "language string, size bigint, each int"
    )

    labelled_df = documents.select(
        language.alias("language"),
        text.alias("text"),
        F.xxhash64("doc_id", text).alias("lot"),
    )
    start_expr = (
        f"int(pmod(xxhash64(lot, n), greatest(length(text) - {WINDOW_BYTES - 1}, 1)))"
    )
    windows_expr = f"transform(sequence(1, each), n -> substring(text, {start_expr} + 1, {WINDOW_BYTES}))"
    sampled_df = (
        labelled_df.join(F.broadcast(quotas_df), "language")
        .filter(
            (F.pmod("lot", "size") < n_texts)
            & F.col("text").cast("string").rlike(LETTER_PATTERN)
        )
        .selectExpr("language", f"explode({windows_expr}) AS window")
    )
    # A window may start or end in the middle of a multi-byte character.
    decoded = {
        (lang, window.decode(errors="ignore"))
        for lang, window in sampled_df.distinct().collect()
    }
    return sorted((lang, window) for lang, window in decoded if window)


def _generate_training_batches(
    sample: Sequence[tuple[str, str]], batch_size: int, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield language-balanced batches, including noise windows labelled as the extra, last class."""
    languages, texts = zip(*sample)
    language_array = np.array(languages, object)
    _, class_starts, counts = np.unique(
        language_array, return_index=True, return_counts=True
    )
    n_noise = math.ceil(_NOISE_FRACTION * batch_size)
    while True:
        labels = rng.integers(len(counts), size=batch_size)
        batch = [texts[i] for i in class_starts[labels] + rng.integers(counts[labels])]
        batch[:n_noise] = [
            _generate_noise_text(text.lower(), rng) for text in batch[:n_noise]
        ]
        labels[:n_noise] = len(counts)
        windows = _TextWindows(pa.array(batch))
        yield windows.symbols(
            np.searchsorted(windows.text, np.arange(batch_size))
        ), labels


def _generate_noise_text(text: str, rng: np.random.Generator) -> str:
    """Replace the letters using a substitution cipher or independent random sampling.

    Replacements come from the text's own letters, the Latin alphabet or a non-Latin range.
    """
    letters = sorted(set(filter(str.isalpha, text)))
    low, high = rng.choice(_NON_LATIN_RANGES, p=_NON_LATIN_PROBABILITIES)
    non_latin = map(chr, rng.integers(low, high - 64) + np.arange(64))
    alphabet = list(
        [letters or "x", string.ascii_lowercase, non_latin][rng.integers(3)]
    )
    if rng.random() < 0.5:
        cipher = dict(zip(letters, rng.choice(alphabet, len(letters))))
        return "".join(cipher.get(character, character) for character in text)
    replacements = rng.choice(alphabet, len(text))
    return "".join(
        new if old.isalpha() else old for old, new in zip(text, replacements)
    )
