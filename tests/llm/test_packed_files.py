"""Round-trip tests for writing packed sequences to shards, using synthetic token ids."""

from __future__ import annotations

from collections import Counter

from slotcast.frames import create_small_df
from slotcast.llm.packed_files import PackedFiles
from slotcast.llm.token_files import SequenceFile
from tests.llm.brute_force import packed
from tests.llm.made_up import with_conflicting_columns

SCHEMA = "sequence_id bigint, ids binary, doc_ids array<bigint>, lengths array<bigint>"


def test_multi_file_shards_are_balanced_and_contain_each_sequence_once(
    spark, folder, tokenizer
):
    sequences = [tuple(range(n, n + 1 + n % 8)) for n in range(100)] + [(0,)]
    rows = [(ids[0], packed(ids), [None], [len(ids)]) for ids in sequences]
    df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    manifest = PackedFiles.write(
        df, folder, tokenizer, 8, 3, sequences_per_file=20
    ).manifest()

    sequence_counts = Counter()
    shard_sizes = Counter()
    for file in manifest.collect():
        sequence_file = SequenceFile(file.uri)
        assert len(sequence_file) == file.n_sequences <= 20
        shard_sizes[file.shard] += len(sequence_file)
        for ids, mask in map(sequence_file.__getitem__, range(len(sequence_file))):
            assert len(ids) == len(mask) == 8
            sequence_counts[tuple(ids.filter(mask).to_pylist())] += 1
    assert sequence_counts == Counter(sequences) and sorted(shard_sizes.values()) == [
        33,
        34,
        34,
    ]


def test_empty_input_writes_no_data_files(spark, folder, tokenizer):
    files = PackedFiles.write(
        create_small_df(spark, [], SCHEMA), folder, tokenizer, 8, 3
    )
    assert files.manifest().collect() == [] and folder.names() == ["manifest"]
