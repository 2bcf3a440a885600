"""Tests for the bidirectional GRU and the language identification model built on it."""

from __future__ import annotations

import codecs
import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from slotcast.errors import DataCheckError
from slotcast.llm import gru, language_id, queries
from slotcast.llm.language_id import UNDETERMINED, LanguageModel, TrainingConfig
from tests.llm.made_up import SYLLABLES, documents, translate_alphabet, generate_text

FAST_TRAINING = TrainingConfig(steps=40, per_language=20)


@pytest.fixture
def network():
    small_network = gru.BidirectionalGru.random(3, 2, np.random.default_rng(0))
    return gru.BidirectionalGru(*(weights.astype(float) for weights in small_network))


@pytest.fixture(scope="module")
def labelled(spark):
    languages = [*SYLLABLES] * 10 + ["north"] * 100
    texts = [
        generate_text(150, seed, language) for seed, language in enumerate(languages)
    ]
    return documents(spark, texts, languages=languages)


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageModel.fit(labelled, FAST_TRAINING)


def test_backpropagation_matches_finite_differences(network):
    symbols = np.array([[0, 1, 2, 1, 0], [2, 2, 1, gru.PAD, gru.PAD]]).T
    classes = np.array([0, 1])
    _, gradient = network.loss_and_gradient(symbols, classes)
    checked_arrays = [
        (params.inputs[:, :, :4], *params[1:]) for params in (network, gradient)
    ]
    for weights, grads in zip(*checked_arrays):
        for index in np.ndindex(weights.shape):
            losses = []
            for delta in (1e-6, -2e-6):
                weights[index] += delta
                losses.append(network.loss_and_gradient(symbols, classes)[0])
            weights[index] += 1e-6
            assert grads[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_probabilities_use_bidirectional_context_and_ignore_padding(network):
    windows = np.array([[5, 6, 7], [9, 6, 7], [5, 6, 9]]).T
    unpadded = network.probabilities(windows)
    assert len(set(unpadded[1, 0])) == 3
    padded = network.probabilities(
        np.pad(windows, [(0, 4), (0, 0)], constant_values=gru.PAD)
    )
    np.testing.assert_allclose(padded[:3], unpadded)
    assert not padded[3:].any()


def test_pooled_probabilities_weight_languages_by_share_of_text(model):
    parts = [
        generate_text(1000, 500, "south").encode(),
        generate_text(40_000, 501, "east").encode(),
    ]
    texts = [
        *parts,
        b" ".join(parts),
        parts[0] + parts[1][: len(parts[0])],
        parts[0].upper(),
    ]
    pooled, _ = model.pooled_probabilities(pa.array(texts))
    assert model.languages == ["east", "north", "south", "west"]
    np.testing.assert_allclose(pooled[:, 0], [0, 1, 0.97, 0.5, 0], atol=0.1)


def test_pooled_probabilities_match_byte_by_byte_reference(model):
    def compute_hidden_states(direction: int, window: bytes) -> list[np.ndarray]:
        states = [np.zeros(recurrent.shape[-1])]
        for byte in window:
            input_proj = inputs[direction, :, byte]
            hidden_proj = states[-1] @ recurrent[direction]
            update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            states.append((1 - update) * states[-1] + update * candidate)
        return states[1:]

    inputs, recurrent, outputs, bias = model.network
    text = (
        f"{generate_text(30, 1, 'east')} qqxzq {generate_text(20, 2, 'west')}".encode()
    )
    byte_probs = []
    for start in range(0, len(text), language_id.WINDOW_BYTES):
        window = text[start : start + language_id.WINDOW_BYTES]
        for forward, backward in zip(
            compute_hidden_states(0, window),
            compute_hidden_states(1, window[::-1])[::-1],
        ):
            exp_logits = np.exp(
                outputs[0] @ forward + outputs[1] @ backward + bias[:, 0]
            )
            byte_probs.append(exp_logits / exp_logits.sum())
    *known_probs, unknown_prob = np.mean(byte_probs, axis=0)
    actual = np.append(*model.pooled_probabilities(pa.array([text])))
    np.testing.assert_allclose(
        actual, [*np.divide(known_probs, sum(known_probs)), unknown_prob], atol=1e-5
    )


@pytest.mark.parametrize("n_languages", [1, 2, 4, 100])
def test_keeps_known_languages_and_drops_unknown_ones(spark, n_languages, monkeypatch):
    rng = random.Random(0)
    for i in range(len(SYLLABLES), n_languages):
        syllables = [
            "".join(rng.sample(string.ascii_lowercase, 1 + n % 3)) for n in range(14)
        ]
        monkeypatch.setitem(SYLLABLES, f"language {i}", syllables)
    languages = (list(SYLLABLES)[:n_languages] * 200)[:200]
    train_texts = [
        generate_text(300, seed, language) for seed, language in enumerate(languages)
    ]
    model = LanguageModel.fit(documents(spark, train_texts, languages=languages))

    clean_texts = [
        generate_text(80, 1000 + seed, language)
        for seed, language in enumerate(languages)
    ]
    ideographs = "".join(map(chr, rng.sample(range(0x4E00, 0x9FFF), 300)))
    unknown_texts = [translate_alphabet(clean_texts[0], "а"), ideographs]
    # With 100 synthetic languages, scrambled Latin text is indistinguishable from a known one.
    if n_languages < 100:
        letters = rng.choices(f"{string.ascii_lowercase}    ", k=600)
        unknown_texts += [codecs.encode(clean_texts[0], "rot13"), "".join(letters)]
    kept_texts = {
        row.text
        for row in model.keep(documents(spark, clean_texts + unknown_texts)).collect()
    }
    assert len(model.languages) == n_languages
    assert kept_texts <= set(clean_texts) and len(kept_texts) >= 0.98 * len(clean_texts)


def test_keep_filters_to_requested_languages(model, labelled):
    kept_rows = model.keep(labelled, ["east", "west"]).collect()
    assert {row.lang for row in kept_rows} == {"east", "west"}


def test_training_sample_covers_full_text_and_every_language(spark):
    df = documents(
        spark, ["a" * 50_000 + "b" * 50_000, "c"], languages=["long", "rare"]
    )
    sample = language_id._sample_windows(df, TrainingConfig(), "text", "lang")
    assert {("long", "a" * 128), ("long", "b" * 128), ("rare", "c")} <= set(sample)
    with pytest.raises(DataCheckError, match="over 1 languages"):
        LanguageModel.fit(df, TrainingConfig(max_languages=1))


def test_fit_is_independent_of_partitioning(model, labelled):
    refitted_model = LanguageModel.fit(labelled.repartition(3), FAST_TRAINING)
    assert all(map(np.array_equal, model.network, refitted_model.network))


def test_handles_edge_case_and_empty_inputs(model, odd_documents, no_documents):
    rows = model.identify(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / len(SYLLABLES) <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == (UNDETERMINED, 0)
    assert LanguageModel.fit(odd_documents, TrainingConfig(steps=1)).languages == [
        "north"
    ]
    assert model.identify(no_documents).collect() == []


def test_model_fitted_without_labels_predicts_undetermined(odd_documents, no_documents):
    rows = LanguageModel.fit(no_documents).identify(odd_documents).collect()
    assert {(row.lang_pred, row.score) for row in rows} == {(UNDETERMINED, 0)}


def test_ties_resolve_to_first_language(spark, network):
    tied_model = LanguageModel(
        ["east", "north"], network._replace(outputs=0 * network.outputs)
    )
    predictions_df = tied_model.identify(documents(spark, ["text"]))
    assert predictions_df.select("lang_pred", "score").first() == ("east", 0.5)


def test_held_out_accuracy_on_sample_corpus(spark, corpus_dir, corpus):
    predictions = queries.language_predictions(spark, corpus_dir).toPandas()
    predictions = predictions.set_index("doc_id").sort_index()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in predictions.index
    ]
    assert (predictions.lang_pred == corpus.lang)[predictions.held_out].mean() > 0.98
