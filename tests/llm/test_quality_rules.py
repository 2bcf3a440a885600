"""Tests for word statistics and compression ratio thresholds. Low-quality inputs are synthetic."""

from __future__ import annotations

import base64
import random
import re

import numpy as np
import zstandard

from slotcast.llm import queries
from slotcast.llm.quality_rules import QualityRules, apply_quality_rules
from tests.compare import get_executed_plan
from tests.llm.made_up import counted, documents, translate_alphabet, generate_text

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text: str | None) -> tuple[int, ...]:
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    lines = [line for line in text.split("\n") if word_pattern.search(line)]
    trigram_positions = {}
    for start in range(len(words) - 2):
        trigram_positions.setdefault(tuple(words[start : start + 3]), []).append(start)
    starts = [
        start
        for positions in trigram_positions.values()
        if len(positions) > 1
        for start in positions
    ]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_hand_computed_values(spark):
    text = "a b c é#\n \na b c é#\n \nx a b <y>"
    assert apply_quality_rules(documents(spark, [text])).select(
        *COUNT_COLUMNS
    ).first() == (12, 16, 4, 1, 8)


def test_low_quality_texts_get_expected_rejection_reason(spark):
    rng = random.Random(0)
    noise = [base64.b64encode(rng.randbytes(30)).decode() for _ in range(200)]
    expected_reasons = {
        generate_text(49, 1): "too_short",
        generate_text(50, 1): None,
        generate_text(5000, 1): None,
        f"{generate_text(30, 2)} {generate_text(30, 2)}": "repeated_words",
        " ".join(f"item-number-{number}" for number in range(500)): "repetitive",
        " ".join(noise): "incompressible",
        f"{generate_text(1500, 3)} {' '.join(noise)}": "odd_chunks",
    }
    rows = apply_quality_rules(documents(spark, list(expected_reasons))).collect()
    assert [row.reason for row in rows] == list(expected_reasons.values())
    assert [row.kept for row in rows] == [
        reason is None for reason in expected_reasons.values()
    ]
    assert [row.doc_id for row in rows if row.base_failed] == [0, 3]


def test_repeated_word_threshold_allows_exactly_half(spark):
    repeated_words = [f"r{number}" for number in range(15)] * 2
    texts = [
        " ".join([*repeated_words, *(f"u{number}" for number in range(n))])
        for n in (30, 29)
    ]
    assert [
        row.base_failed
        for row in apply_quality_rules(documents(spark, texts)).collect()
    ] == [False, True]


def test_ratio_thresholds_decrease_with_text_length():
    min_ratios, max_ratios = zip(*map(QualityRules().band, (100, 700, 5000, 10**5)))
    assert sorted(set(min_ratios))[::-1] == list(min_ratios) and sorted(
        set(max_ratios)
    )[::-1] == list(max_ratios)


def test_fitted_thresholds_reject_padded_text_that_defaults_accept(spark):
    clean_texts = [generate_text(250 + seed, seed) for seed in range(350)]
    padded_texts = [
        generate_text(300, 300).replace(" ", "$$$ "),
        generate_text(350, 301).replace(" ", " | "),
    ]
    df = documents(spark, clean_texts + padded_texts)
    assert apply_quality_rules(df).where("NOT kept").collect() == []
    rejected_df = apply_quality_rules(df, QualityRules().fitted_to(df)).where(
        "NOT kept"
    )
    assert counted(rejected_df, "doc_id", "reason") == {
        (350, "repetitive"): 1,
        (351, "repetitive"): 1,
    }


def test_near_duplicates_do_not_skew_fitted_thresholds(spark):
    clean_texts = [generate_text(400 + seed, seed) for seed in range(200)]
    rng = random.Random(0)
    noisy_text = (
        f"{generate_text(300, 300)} {base64.b64encode(rng.randbytes(1000)).decode()}"
    )
    df = documents(
        spark, clean_texts + [f"{noisy_text} {number}" for number in range(2000)]
    )
    rules = QualityRules().fitted_to(df)
    assert rules != QualityRules() and rules == QualityRules().fitted_to(
        df.repartition(3)
    )
    # The near-duplicates fail only the chunk rule, so their whole-text ratio was included in the fit.
    result_df = apply_quality_rules(df, rules).selectExpr(
        "doc_id < 200 AS is_clean", "reason"
    )
    assert counted(result_df, "*") == {(True, None): 200, (False, "odd_chunks"): 2000}


def test_rejects_padded_texts_in_small_corpus_of_varied_lengths(spark, folder):
    clean_texts = [generate_text(int(60 * 1.02**seed), seed) for seed in range(244)]
    padded_texts = [
        generate_text(n, n).replace(" ", "$$$ ")
        for n in (150, 250, 400, 1000, 2500, 6000)
    ]
    df = documents(spark, clean_texts + padded_texts)
    rules = QualityRules.load(folder.publish(QualityRules().fitted_to(df).save))
    rejected_df = apply_quality_rules(df, rules).where("NOT kept")
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(range(244, 250))


def test_minority_scripts_use_their_own_thresholds(spark):
    majority_texts = [generate_text(250 + seed, seed) for seed in range(490)]
    minority_texts = [
        translate_alphabet(generate_text(300 + 40 * n, 900 + n), a)
        for n in range(10)
        for a in "аक"
    ]
    padded_text = translate_alphabet(generate_text(400, 999), "а").replace(
        " ", "ъъъъъъъъ "
    )
    df = documents(spark, [padded_text, *minority_texts, *majority_texts])
    assert counted(
        apply_quality_rules(df, QualityRules().fitted_to(df)).where("NOT kept"),
        "doc_id",
    ) == {(0,): 1}


def test_fitting_on_tiny_or_empty_corpus_matches_default_rules(
    odd_documents, no_documents
):
    result_df = apply_quality_rules(
        odd_documents, QualityRules().fitted_to(odd_documents)
    )
    assert counted(result_df, "text", "reason") == counted(
        apply_quality_rules(odd_documents), "text", "reason"
    )
    assert QualityRules().fitted_to(no_documents) == QualityRules()


def test_results_match_reference_ratios_and_quartiles(spark):
    def compression_ratio(text: bytes) -> float:
        compressor = zstandard.ZstdCompressor(level=3, write_content_size=False)
        return len(compressor.compress(text)) / len(text)

    # Each text is 1024 bytes: one length class and one chunk. The last texts are increasingly padded.
    texts = [
        generate_text(300, n).replace(" ", "$$$ ", max(0, 3 * n - 540))[:1024]
        for n in range(210)
    ]
    ratios = np.array([compression_ratio(text.encode()) for text in texts])
    q1, median, q3 = np.percentile(ratios, [25, 50, 75])
    expected_min_ratio = min(q1 - 2 * (q3 - q1), 0.92 * median)
    df = documents(spark, texts)
    actual = (
        apply_quality_rules(df, QualityRules().fitted_to(df))
        .toPandas()
        .sort_values("doc_id")
    )
    np.testing.assert_allclose(actual.min_ratio, expected_min_ratio, atol=0.004)
    assert actual.ratio.tolist() == ratios.tolist() and 0 < (~actual.kept).sum() < 30
    assert (
        actual.kept.tolist()
        == ((actual.min_ratio <= ratios) & (ratios <= 0.74)).tolist()
    )


def test_edge_case_counts_match_reference(odd_documents, no_documents):
    rows = apply_quality_rules(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == plain_counts(row.text)
        assert row.rank == "mine" and not (row.kept and row.base_failed)
    assert {(row.ratio, row.reason) for row in rows if not row.text} == {
        (1.0, "too_short")
    }
    assert apply_quality_rules(no_documents).collect() == []


def test_filter_on_kept_evaluates_udf_once_without_shuffle(odd_documents):
    plan = get_executed_plan(apply_quality_rules(odd_documents).where("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_keeps_good_and_drops_low_quality_documents_in_sample_corpus(
    spark, corpus_dir, corpus
):
    actual = (
        queries.quality_verdicts(spark, corpus_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(map(tuple, actual[list(COUNT_COLUMNS)].values)) == list(
        map(plain_counts, corpus.text)
    )
    assert actual.kept[(corpus.quality == 1) & ~actual.base_failed].all()
    assert actual.kept[(corpus.quality == 0) & ~actual.base_failed].mean() < 0.8
