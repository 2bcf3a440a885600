"""Tests that Arrow token files round-trip exactly, preserve order and support zero-copy reads."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate, compress
from pathlib import Path

import pyarrow as pa
import pytest

from slotcast.llm import queries
from slotcast.llm.token_files import SequenceFile, TokenFiles
from slotcast.llm.tokens import Tokenizer
from tests.llm.brute_force import packed
from tests.llm.made_up import documents, make_edge_case_rows, generate_text


def test_edge_case_rows_round_trip_in_doc_id_order(
    odd_documents, folder, tokenizer, plain_ids
):
    files = TokenFiles.write(
        odd_documents, folder / "a name with spaces", tokenizer, 16
    )
    rows = files.documents().orderBy("start").collect()
    expected = Counter(
        (doc_id, packed(plain_ids(text))) for doc_id, text in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.ids) for row in rows) == expected
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [*sorted(doc_ids[:-2]), None, None]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_files_are_arrow_streams_of_fixed_length_sequences(
    spark, folder, tokenizer, plain_ids
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    texts = [generate_text(seed % 30, seed) for seed in range(100)]
    files = TokenFiles.write(
        documents(session, texts), folder, tokenizer, 32, tokens_per_file=500
    )
    manifest = files.manifest().orderBy("first_token").collect()
    assert len(manifest) > 4 and max(file.n_tokens for file in manifest) < 900

    unmasked_ids = []
    for file in manifest:
        table = pa.ipc.open_stream(Path(folder.path, file.name).read_bytes()).read_all()
        assert table.schema.types[:2] == [
            pa.list_(pa.uint16(), 32),
            pa.list_(pa.bool_(), 32),
        ]
        assert (len(table), file.first_token) == (file.n_sequences, len(unmasked_ids))
        for row in table.to_pylist():
            unmasked_ids += compress(row["input_ids"], row["attention_mask"])
    assert unmasked_ids == [token_id for text in texts for token_id in plain_ids(text)]


def test_random_access_is_zero_copy(spark, folder, tokenizer, plain_ids):
    text = generate_text(5000, 0)
    files = TokenFiles.write(documents(spark, [text]), folder, tokenizer, 64)
    uri = files.manifest().first().uri
    allocated_before = pa.total_allocated_bytes()
    file = SequenceFile(uri)
    ids, mask = file[17]
    assert pa.total_allocated_bytes() <= allocated_before
    assert (
        ids.to_numpy(zero_copy_only=True).tolist() == plain_ids(text)[17 * 64 : 18 * 64]
    )
    assert mask.true_count == 64
    assert file[len(file) - 1][1].true_count == len(plain_ids(text)) % 64


def test_preserves_token_ids_wider_than_16_bits(spark, folder, tokenizer):
    wide_id_tokenizer = Tokenizer(tokenizer.definition, end_id=70_000)
    files = TokenFiles.write(documents(spark, [""]), folder, wide_id_tokenizer)
    assert files.documents().first().ids == packed([70_000])


def test_ignores_files_not_in_manifest_and_rejects_overwrite(spark, folder, tokenizer):
    files = TokenFiles.write(documents(spark, ["a", "b"]), folder, tokenizer)
    Path(folder.path, "tokens-000000-0000-lost.arrows").write_bytes(b"cut short")
    with pytest.raises(Exception, match="already exists"):
        TokenFiles.write(documents(spark, ["c"]), folder, tokenizer)
    assert files.documents().count() == 2


def test_handles_empty_input(no_documents, folder, tokenizer):
    assert TokenFiles.write(no_documents, folder, tokenizer).documents().collect() == []


def test_sample_corpus_round_trips(spark, corpus_dir, corpus, plain_ids):
    ids = list(map(plain_ids, corpus.text))
    starts = accumulate(map(len, ids), initial=0)
    checksums = map(zlib.crc32, map(packed, ids))
    expected = list(zip(corpus.index, starts, map(len, ids), checksums))
    assert (
        sorted(queries.token_file_round_trip(spark, corpus_dir).collect()) == expected
    )
