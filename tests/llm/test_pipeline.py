"""Per-stage and end-to-end tests for the corpus pipeline. Low-quality inputs are synthetic."""

from __future__ import annotations

import codecs
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from slotcast.errors import DataCheckError
from slotcast.llm.packed_files import PackedFiles
from slotcast.llm.token_files import SequenceFile
from slotcast.sources.tables import get_table_path
from tests.llm.made_up import (
    SYLLABLES,
    counted,
    documents,
    translate_alphabet,
    make_edge_case_rows,
    generate_text,
)

FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, plain_ids
):
    languages = [*SYLLABLES] * 15
    clean_texts = [
        generate_text(100 + 20 * seed, seed, language)
        for seed, language in enumerate(languages)
    ]
    clean_texts.append(
        f"{generate_text(100, 98, 'east')} {generate_text(100, 98, 'west')}"
    )
    rejected_texts = [
        "too short",
        " ".join(f"item-number-{number}" for number in range(500)),
        " ".join(str(number**5 % 99991) for number in range(200)),
        codecs.encode(generate_text(300, 99), "rot13"),
        translate_alphabet(generate_text(300, 97), "а"),
        clean_texts[3],
        f"{clean_texts[44]} more",
    ]
    df = documents(
        spark,
        clean_texts + rejected_texts,
        languages=languages + [None] * (1 + len(rejected_texts)),
    )
    df.write.parquet(get_table_path(tmp_path, "documents"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    token_counts = dict(pieces_df.groupBy("doc_id").agg(F.sum("length")).collect())
    assert token_counts == {
        doc_id: len(plain_ids(text)) for doc_id, text in enumerate(clean_texts)
    }


def test_interrupted_run_resumes_and_writes_all_tokens(
    spark, tmp_path, folder, plain_ids, monkeypatch, capsys
):
    def raise_connection_error(*args):
        raise ConnectionError("the cluster went away")

    texts = [generate_text(60 + seed, seed) for seed in range(12)]
    documents(spark, texts + texts[:2] + ["short"]).write.parquet(
        get_table_path(tmp_path, "documents")
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(corpus_pipeline, "training_sequences", raise_connection_error)
        corpus_pipeline.write_corpus(str(tmp_path), folder)

    failing_stages = [
        (name, raise_connection_error) for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    corpus_pipeline.main(["--data", str(tmp_path), "--out", folder.path])
    assert "language_id: 14 rows\nnear_dedup: 12 rows" in capsys.readouterr().out
    tokens_by_doc = {}
    for file in PackedFiles(folder / "shards").manifest().collect():
        sequences = SequenceFile(file.uri)
        for i, row in enumerate(sequences.table.to_pylist()):
            ids, mask = sequences[i]
            pieces = np.split(ids.filter(mask).to_numpy(), np.cumsum(row["lengths"]))
            tokens_by_doc |= {
                doc_id: piece.tolist() for doc_id, piece in zip(row["doc_ids"], pieces)
            }
    assert tokens_by_doc == dict(enumerate(map(plain_ids, texts)))

    documents(spark, ["late"]).write.mode("append").parquet(
        get_table_path(tmp_path, "documents")
    )
    with pytest.raises(DataCheckError, match="other documents"):
        corpus_pipeline.write_corpus(str(tmp_path), folder)


@pytest.mark.parametrize("stage", FILTER_STAGES)
def test_filter_stages_handle_edge_case_and_empty_inputs(
    spark, stage, odd_documents, no_documents
):
    filtered_df = stage(spark, odd_documents, "")
    assert filtered_df.dtypes == no_documents.dtypes
    row_counts = counted(filtered_df, "doc_id", "text")
    assert row_counts <= Counter(make_edge_case_rows()) and set(
        make_edge_case_rows()[-10:]
    ) <= set(row_counts)
    assert stage(spark, no_documents, "").collect() == []


def test_packing_stage_handles_edge_case_rows(spark, odd_documents, plain_ids):
    pieces_df = corpus_pipeline.pack_sequences(spark, odd_documents, "")
    n_tokens = sum(len(plain_ids(text)) for _, text in make_edge_case_rows())
    assert pieces_df.agg(F.sum("length")).first()[0] == n_tokens


def test_language_filter_without_labels_keeps_texts_containing_letters(spark):
    unlabelled_df = documents(spark, ["words", "123", None], languages=[None] * 3)
    assert counted(
        corpus_pipeline.keep_known_languages(spark, unlabelled_df, ""), "doc_id"
    ) == {(0,): 1}
