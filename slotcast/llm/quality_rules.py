"""Document quality filters based on word statistics and zstandard compression ratio bounds.

Repetitive text compresses far better than prose, and encoded or random data far worse. Because
short texts barely compress, the bounds depend on text length. They apply to the whole text and to
each fixed-size chunk, which catches low-quality sections that a document-level average would hide.

The default bounds must accept any kind of prose, so they also accept tables and padded text.
`QualityRules.fitted_to` tightens the lower bounds to match a specific corpus. It fits each script
separately, since multi-byte characters compress better without being more repetitive.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.tasks import (
    Columns,
    map_batches,
    split_text_batches,
    to_utf8_bytes,
    with_computed_columns,
)
from slotcast.sources.folders import Folder

SYMBOLS = b"#*$%&|<>"

# (text length in bytes, min ratio, max ratio), where ratio = compressed size / uncompressed size.
PROSE_RATIO_LIMITS = (
    (1, 0.50, 12.0),
    (64, 0.50, 1.20),
    (256, 0.40, 0.90),
    (512, 0.36, 0.80),
    (1024, 0.32, 0.74),
    (4096, 0.27, 0.67),
    (16384, 0.24, 0.64),
    (65536, 0.20, 0.62),
    (1048576, 0.15, 0.60),
)

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, n_chunks bigint, n_repetitive_chunks bigint, "
    "n_incompressible_chunks bigint, ratio double, min_ratio double, max_ratio double"
)
_SIZE_CLASSES_PER_DOUBLING = 2
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# South and Southeast Asian scripts use three UTF-8 bytes per character, but only one is informative.
_WIDE_ALPHABET = "wide alphabet"
_WIDE_ALPHABET_LEADS = b"\xe0\xe1"
_WIDE_ALPHABET_SHARE = 0.6
_SHINGLE_BYTES = 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Ratio bounds are interpolated over the log of the text length.

    ``raised_limits`` maps a script class (see `script_of`) to fitted (length, min ratio) pairs.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    limits: Sequence[Sequence[float]] = PROSE_RATIO_LIMITS
    level: int = 3
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    raised_limits: Mapping[str, Sequence[Sequence[float]]] = field(default_factory=dict)

    def band(
        self, n_bytes: float | np.ndarray, script: str | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the min and max allowed compression ratio for a length or an array of lengths."""
        sizes, *bounds = zip(*self.limits)
        log_length = np.log(np.maximum(n_bytes, 1))
        min_ratio, max_ratio = (
            np.interp(log_length, np.log(sizes), bound) for bound in bounds
        )
        if script == _WIDE_ALPHABET:
            min_ratio = _WIDE_ALPHABET_SHARE * min_ratio
        if script in self.raised_limits:
            sizes, fitted_mins = zip(*self.raised_limits[script])
            min_ratio = np.maximum(
                min_ratio,
                np.interp(log_length, np.log(sizes), fitted_mins, left=0, right=0),
            )
        return min_ratio, max_ratio

    def compressor(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(level=self.level, write_content_size=False)

    def fitted_to(
        self,
        documents: DataFrame,
        text_column: str = "text",
        iqr_multiplier: float = 2.0,
        min_margin: float = 0.08,
        n_peers: int = 50,
    ) -> QualityRules:
        """Return a copy of these rules with the lower ratio bounds fitted to ``documents``.

        Texts within the fixed bounds are bucketed by script and length. Each bucket is pooled with
        the nearest buckets of the same script until there are ``n_peers`` texts; in a large corpus
        no pooling is needed. Its lower bound is ``iqr_multiplier`` interquartile ranges below the
        first quartile, and at least the fraction ``min_margin`` below the median. With fewer peers,
        that margin grows in proportion to the standard error. Upper bounds are unchanged, since
        names and numbers make valid prose harder to compress. No text is shuffled, and only a
        bounded histogram is collected to the driver.

        Texts are deduplicated by minimum shingle hash, so neither duplicate rows nor large groups
        of near-duplicates can skew the fit. Null texts, empty texts and other columns are ignored,
        long texts are not truncated, and empty input leaves the fixed bounds in effect.
        """
        base_rules = replace(self, raised_limits={})
        histogram = _build_ratio_histogram(
            documents.select(to_utf8_bytes(text_column).alias("text")), base_rules
        )

        def fit_lower_bound(script_histogram: pd.DataFrame, size_class: int) -> float:
            ratios, counts = _get_peer_ratios(
                script_histogram, size_class, n_peers, base_rules
            )
            quantiles = [0.25, 0.5, 0.75]
            q1, median, q3 = np.quantile(
                ratios, quantiles, weights=counts, method="inverted_cdf"
            )
            margin = min_margin * max(1, n_peers / counts.sum()) ** 0.5
            return float(min(q1 - iqr_multiplier * (q3 - q1), (1 - margin) * median))

        fitted_limits = {}
        for script, rows in histogram.toArrow().to_pandas().groupby("script"):
            min_class, max_class = int(rows.size_class.min()), int(
                rows.size_class.max()
            )
            fitted_points = [
                [_size_class_to_length(c), fit_lower_bound(rows, c)]
                for c in range(min_class, max_class + 1)
            ]
            # Outside the observed length range, interpolate back to the fixed lower bound.
            boundary_sizes = map(_size_class_to_length, (min_class - 1, max_class + 1))
            left_point, right_point = (
                [size, float(base_rules.band(size, script)[0])]
                for size in boundary_sizes
            )
            fitted_limits[script] = [left_point, *fitted_points, right_point]
        return replace(self, raised_limits=fitted_limits)

    def save(self, folder: Folder) -> None:
        """Save the rules as JSON so that later batches can be filtered with the same thresholds."""
        folder.write_json("rules.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> QualityRules:
        return cls(**folder.read_json("rules.json"))


def script_of(text: bytes) -> str:
    """Return the text's script class, which groups scripts with similar compression ratios.

    Most classes are the mean number of bytes per character, rounded to the nearest half byte.
    """
    if text.isascii():
        return "1.0 bytes"
    lead_bytes = text.translate(None, _CONTINUATION_BYTES)
    if 2 * len(lead_bytes.translate(None, _WIDE_ALPHABET_LEADS)) < len(lead_bytes):
        return _WIDE_ALPHABET
    return f"{round(2 * len(text) / max(len(lead_bytes), 1)) / 2} bytes"


def apply_quality_rules(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each document, in one pass without a shuffle.

    Words are split on ASCII whitespace. The added columns are:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters that are in `SYMBOLS`.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by a repeated word trigram.
    - ``ratio``, ``min_ratio`` and ``max_ratio``: the compression ratio and its bounds.
    - ``n_chunks``, ``n_repetitive_chunks`` and ``n_incompressible_chunks``: the number of chunks,
      and how many of them fall below and above their own bounds.
    - ``base_failed``: whether there are too few words or too many repeated words.
    - ``reason``: the first failed rule, or null.
    - ``kept``: whether all rules passed.

    Bounds are inclusive. A null text is treated as empty: all counts are 0, the ratio is 1, and it
    fails as too short. Long texts are not truncated. Rows are evaluated independently, so duplicate
    rows get the same result, nulls in other columns have no effect, and empty input gives empty
    output. Existing columns with the same names are overwritten.
    """

    def compute_metrics(texts: pa.Array) -> Columns:
        compressor = rules.compressor()
        get_chunk_bounds = cache(partial(rules.band, rules.chunk_bytes))
        contents, rows = texts.to_pylist(), []
        for text in contents:
            chunks = _split_into_chunks(text, rules.chunk_bytes)
            chunk_stats = [
                (
                    _compression_ratio(chunk, compressor),
                    *get_chunk_bounds(script_of(chunk)),
                )
                for chunk in chunks
            ]
            outlier_counts = sum(x < low for x, low, _ in chunk_stats), sum(
                x > high for x, _, high in chunk_stats
            )
            rows.append(
                (
                    *_compute_word_stats(text),
                    len(chunks),
                    *outlier_counts,
                    _compression_ratio(text, compressor),
                )
            )
        return [*zip(*rows), *_compute_ratio_bounds(contents, rules)[1:]]

    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("min_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("max_ratio"), "incompressible")
        .when(
            n_outlier_chunks > rules.max_odd_chunk_share * F.col("n_chunks"),
            "odd_chunks",
        )
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "reason": reason,
        "kept": reason.isNull(),
    }
    return with_computed_columns(
        documents, to_utf8_bytes(text_column), compute_metrics, _METRICS_SCHEMA
    ).withColumns(result_columns)


def _compute_word_stats(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: Sequence[bytes]) -> int:
    """Count the words covered by a repeated trigram.

    Words, bigrams and trigrams are factorized to integer ids, so comparisons are exact.
    """
    if len(words) < 3:
        return 0
    word_ids = pd.factorize(np.array(words, object))[0]
    bigram_ids = pd.factorize(word_ids[:-2] * len(words) + word_ids[1:-1])[0]
    trigram_ids = pd.factorize(bigram_ids * len(words) + word_ids[2:])[0]
    return np.count_nonzero(
        np.convolve(np.bincount(trigram_ids)[trigram_ids] > 1, [1, 1, 1])
    )


def _split_into_chunks(text: bytes, size: int) -> list[bytes]:
    """Split into equal-size chunks. The last is end-aligned and may overlap the previous one."""
    starts = (
        [*range(0, len(text) - size, size), len(text) - size]
        if len(text) >= size
        else []
    )
    return [text[start : start + size] for start in starts]


def _compression_ratio(text: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(compressor.compress(text)) / len(text) if text else 1.0


def _compute_ratio_bounds(texts: Sequence[bytes], rules: QualityRules) -> Columns:
    """Return each text's script class and its min and max allowed compression ratio."""
    scripts = np.array(list(map(script_of, texts)))
    n_bytes = np.array(list(map(len, texts)))
    bounds = np.empty((2, len(texts)))
    for script in set(scripts):
        bounds[:, scripts == script] = rules.band(n_bytes[scripts == script], script)
    return [scripts, *bounds]


def _size_class_to_length(size_class: int | np.ndarray) -> float | np.ndarray:
    return 2 ** (size_class / _SIZE_CLASSES_PER_DOUBLING)


def _build_ratio_histogram(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Count the deduplicated texts within the bounds by script, size class and rounded ratio."""

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        compressor = rules.compressor()
        for batch in split_text_batches(batches):
            contents, n_bytes = (
                batch["text"].to_pylist(),
                pc.binary_length(batch["text"]).to_numpy(),
            )
            ratios = [_compression_ratio(text, compressor) for text in contents]
            min_hashes = list(map(_min_shingle_hash, contents))
            yield [ratios, min_hashes, n_bytes, *_compute_ratio_bounds(contents, rules)]

    schema = "ratio double, passage bigint, n_bytes bigint, script string, low double, high double"
    size_class = (
        F.round(_SIZE_CLASSES_PER_DOUBLING * F.log2("n_bytes"))
        .cast("int")
        .alias("size_class")
    )
    return (
        map_batches(texts, compute_metrics, schema)
        .where("passage IS NOT NULL AND ratio BETWEEN low AND high")
        .groupBy("script", size_class, "passage")
        .agg(F.round(F.min("ratio"), 3).alias("ratio"))
        .groupBy("script", "size_class", "ratio")
        .count()
    )


def _get_peer_ratios(
    histogram: pd.DataFrame, size_class: int, n_peers: int, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ratios and counts of the texts nearest in length, rescaled to ``size_class``.

    Ratios are scaled by the change in the geometric mean of the fixed bounds between the lengths.
    """
    distance = (histogram.size_class - size_class).abs()
    cumulative_counts = histogram["count"].groupby(distance).sum().cumsum()
    peers = histogram[
        distance
        <= (cumulative_counts >= min(n_peers, cumulative_counts.max())).idxmax()
    ]
    target_bounds = rules.band(_size_class_to_length(size_class))
    peer_bounds = rules.band(_size_class_to_length(peers.size_class.to_numpy()))
    scale = np.sqrt(np.prod(target_bounds) / np.prod(peer_bounds, axis=0))
    return peers.ratio.to_numpy() * scale, peers["count"].to_numpy()


def _min_shingle_hash(text: bytes) -> int | None:
    """Return the MinHash over `_SHINGLE_BYTES`-byte shingles, which near-duplicates likely share."""
    if len(text) < _SHINGLE_BYTES:
        return None
    uint64_windows = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    hashes = np.zeros(len(text) - _SHINGLE_BYTES + 1, np.uint64)
    for start in range(0, _SHINGLE_BYTES, 8):
        hashes += uint64_windows[start : start + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return int(hashes.view(np.int64).min())
