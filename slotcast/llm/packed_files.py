"""Write packed sequences as sharded Arrow stream files, readable by `token_files.SequenceFile`.

Each row is one sequence: ``input_ids`` and ``attention_mask`` as fixed-size lists, plus the
``doc_ids`` and ``lengths`` of its pieces, which let a trainer mask cross-document attention. As in
`token_files`, a file is committed only once it is listed in the ``manifest`` table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.llm.sharding import assign_shards
from slotcast.llm.tasks import Columns, flatten, map_batches
from slotcast.llm.tokens import ID_TYPE, Tokenizer
from slotcast.sources.folders import Folder

_MANIFEST_SCHEMA = "shard int, first_slot bigint, name string, n_sequences bigint"


@dataclass(frozen=True)
class PackedFiles:
    """Shards stored in ``folder``, which must be accessible to both Spark and PyArrow."""

    folder: Folder

    @classmethod
    def write(
        cls,
        sequences: DataFrame,
        folder: Folder,
        tokenizer: Tokenizer,
        sequence_length: int,
        n_shards: int,
        sequences_per_file: int = 2**16,
    ) -> PackedFiles:
        """Write the output of `packing.sequences` to shards whose sizes differ by at most one.

        Sequences are ordered by hash within each shard, so a trainer can read them sequentially.
        Other columns are ignored. An empty DataFrame produces an empty manifest and no data files.
        """
        id_type = pa.uint16() if tokenizer.largest_id() < 2**16 else pa.uint32()
        element_types = {"input_ids": id_type, "attention_mask": pa.bool_()}
        fields = {
            name: pa.list_(dtype, sequence_length)
            for name, dtype in element_types.items()
        }
        schema = pa.schema(
            fields | dict.fromkeys(["doc_ids", "lengths"], pa.list_(pa.int64()))
        )
        uri = folder.uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for (shard, first_slot), file_batches in groupby(
                _split_batches_by_file(batches), _get_file_key
            ):
                name = f"shard-{shard:05}-{first_slot:012}-{uuid.uuid4().hex}.arrows"
                file_system, path = pyarrow.fs.FileSystem.from_uri(f"{uri}/{name}")
                n_sequences = 0
                with file_system.open_output_stream(path) as sink:
                    with pa.ipc.new_stream(sink, schema) as writer:
                        for batch in file_batches:
                            writer.write_batch(
                                _pad_batch(batch, schema, sequence_length)
                            )
                            n_sequences += len(batch)
                yield [[shard], [first_slot], [name], [n_sequences]]

        selected_df = sequences.select("sequence_id", "ids", "doc_ids", "lengths")
        sharded_df = assign_shards(selected_df, n_shards, "sequence_id", "sequence_id")
        keyed_df = sharded_df.withColumn(
            "first_slot", F.expr(f"slot - slot % {sequences_per_file}")
        )
        sorted_df = keyed_df.repartition("shard", "first_slot").sortWithinPartitions(
            "shard", "slot"
        )
        (folder / "manifest").write_table(
            map_batches(sorted_df, write_files, _MANIFEST_SCHEMA)
        )
        return cls(folder)

    def manifest(self) -> DataFrame:
        """Return one row per file, with its ``shard``, ``first_slot``, ``n_sequences`` and ``uri``."""
        uri = F.concat(F.lit(f"{self.folder.uri}/"), "name")
        return (self.folder / "manifest").read_table().withColumn("uri", uri)


def _get_file_key(run: pa.RecordBatch) -> tuple[int, int]:
    return run["shard"][0].as_py(), run["first_slot"][0].as_py()


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        key_changes = np.diff(batch["shard"].to_numpy()) | np.diff(
            batch["first_slot"].to_numpy()
        )
        boundaries = [0, *(1 + np.flatnonzero(key_changes)).tolist(), len(batch)]
        yield from (
            batch[start:stop] for start, stop in zip(boundaries, boundaries[1:])
        )


def _pad_batch(
    run: pa.RecordBatch, schema: pa.Schema, sequence_length: int
) -> pa.RecordBatch:
    ids, offsets = flatten(run["ids"], ID_TYPE)
    mask = (np.arange(sequence_length) < np.diff(offsets)[:, None]).ravel()
    padded_ids = np.zeros(len(mask), ID_TYPE)
    padded_ids[mask] = ids
    arrays = [
        pa.FixedSizeListArray.from_arrays(values, sequence_length)
        for values in (padded_ids, mask)
    ]
    return pa.record_batch(
        [*arrays, run["doc_ids"], run["lengths"]], schema.names
    ).cast(schema)
