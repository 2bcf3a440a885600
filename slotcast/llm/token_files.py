"""Store token ids as fixed-length sequences in Arrow stream files that a trainer can memory-map.

Each file holds whole documents, concatenated and split into rows with these columns:

- ``input_ids``: a fixed-size list of unsigned integers, 16-bit if the vocabulary allows;
- ``attention_mask``: a fixed-size list of booleans, false only for padding in the file's last row;
- ``documents``: ``doc_id``, file offset ``start`` and ``n_tokens`` of documents starting in the row.

Each task attempt writes uniquely named files, and the ``manifest`` table lists only those from
committed attempts. A lost executor can leave orphaned files, but never a bad file in the manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.rows import sort_balanced
from slotcast.llm.tasks import (
    Columns,
    map_batches,
    sizes_to_offsets,
    slice_by_size,
    split_text_batches,
    unflatten,
    to_utf8_bytes,
)
from slotcast.llm.tokens import ID_TYPE, Tokenizer
from slotcast.session import get_shuffle_partitions
from slotcast.sources.folders import Folder

_MANIFEST_SCHEMA = (
    "part int, number int, name string, n_sequences bigint, n_tokens bigint"
)
_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]
)
_TOKEN_BATCH_SIZE = 2**20


class SequenceFile:
    """Random-access reader for one token file. Local files are memory-mapped and read zero-copy."""

    def __init__(self, uri: str):
        file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, pyarrow.fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_stream(path)
        ) as source:
            self.table = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and attention mask of a sequence."""
        return (
            self.table["input_ids"][index].values,
            self.table["attention_mask"][index].values,
        )

    def documents(self) -> Iterator[tuple[pa.StructArray, np.ndarray]]:
        """Yield batches of documents in order, each with its concatenated token ids."""
        documents = pc.list_flatten(self.table["documents"]).combine_chunks()
        ids = pc.list_flatten(self.table["input_ids"])
        starts, sizes = (
            documents.field(name).to_numpy() for name in ("start", "n_tokens")
        )
        for doc_slice in slice_by_size(sizes, _TOKEN_BATCH_SIZE):
            yield documents[doc_slice], ids.slice(
                starts[doc_slice.start], sizes[doc_slice].sum()
            ).to_numpy()


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus in ``folder``, which must be accessible to both Spark and PyArrow."""

    folder: Folder

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        folder: Folder,
        tokenizer: Tokenizer,
        sequence_length: int = 2048,
        tokens_per_file: int = 2**26,
    ) -> TokenFiles:
        """Tokenize ``text`` and write the token ids to a new folder, in ascending ``doc_id`` order.

        Texts are shuffled once, to range-partition them by id. The writer rolls over to a new file
        after the batch that reaches ``tokens_per_file``, so a document never spans files.

        A null or empty text produces only the end token, and texts are never truncated. Rows with
        the same ``doc_id`` are all written, ordered by text hash; null ids sort last. Other columns
        are ignored. Empty input produces an empty manifest and no token files.
        """
        id_type = pa.uint16() if tokenizer.largest_id() < 2**16 else pa.uint32()
        uri = folder.uri

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            partition_id = TaskContext.get().partitionId()
            text_batches = split_text_batches(batches)
            for file_index, first_batch in enumerate(text_batches):
                file_name = f"tokens-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.arrows"
                file_system, path = pyarrow.fs.FileSystem.from_uri(f"{uri}/{file_name}")
                with file_system.open_output_stream(path) as sink:
                    writer = _SequenceWriter(sink, id_type, sequence_length)
                    for batch in chain([first_batch], text_batches):
                        writer.add(batch["doc_id"], *tokenizer.encode(batch["text"]))
                        if writer.n_tokens >= tokens_per_file:
                            break
                    writer.finish()
                yield [
                    [partition_id],
                    [file_index],
                    [file_name],
                    [writer.n_sequences],
                    [writer.n_tokens],
                ]

        texts_df = documents.select(
            F.col("doc_id").cast("bigint"), to_utf8_bytes("text").alias("text")
        )
        sorted_df = sort_balanced(
            texts_df, [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        )
        (folder / "manifest").write_table(
            map_batches(sorted_df, write_files, _MANIFEST_SCHEMA)
        )
        return cls(folder)

    def manifest(self) -> DataFrame:
        """Return one row per file, with its ``uri`` and its global token and sequence offsets."""
        preceding_files = Window.orderBy("part", "number").rowsBetween(
            Window.unboundedPreceding, -1
        )
        columns = {
            "uri": F.concat(F.lit(f"{self.folder.uri}/"), "name"),
            "first_token": F.zeroifnull(F.sum("n_tokens").over(preceding_files)),
            "first_sequence": F.zeroifnull(F.sum("n_sequences").over(preceding_files)),
        }
        return (self.folder / "manifest").read_table().withColumns(columns)

    def documents(self) -> DataFrame:
        """Read back ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for file in chain.from_iterable(batch.to_pylist() for batch in batches):
                for documents, ids in SequenceFile(file["uri"]).documents():
                    doc_ids, starts, sizes = documents.flatten()
                    packed_ids = unflatten(
                        ids.astype(ID_TYPE), sizes_to_offsets(sizes.to_numpy())
                    )
                    yield [
                        doc_ids,
                        pc.add(starts, file["first_token"]),
                        sizes,
                        packed_ids,
                    ]

        manifest_df = self.manifest().repartition(
            get_shuffle_partitions(self.folder.spark)
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return map_batches(manifest_df, read_files, schema)


class _SequenceWriter:
    """Writes complete sequences and buffers the remaining token ids until more are added."""

    def __init__(self, sink: pa.NativeFile, id_type: pa.DataType, length: int):
        self.n_tokens = self.n_sequences = 0
        self._length, self._id_type = length, id_type
        self._ids = np.empty(0, ID_TYPE)
        self._documents = pa.array([], _DOCUMENT_TYPE)
        self._schema = pa.schema(
            [
                ("input_ids", pa.list_(id_type, length)),
                ("attention_mask", pa.list_(pa.bool_(), length)),
                ("documents", pa.list_(_DOCUMENT_TYPE)),
            ]
        )
        self._stream = pa.ipc.new_stream(sink, self._schema)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        columns = [doc_ids, self.n_tokens + offsets[:-1], np.diff(offsets)]
        new_documents = pa.StructArray.from_arrays(columns, fields=list(_DOCUMENT_TYPE))
        self._documents = pa.concat_arrays([self._documents, new_documents])
        self._ids = np.concatenate([self._ids, ids])
        self.n_tokens += len(ids)
        self._write(len(self._ids) // self._length)

    def finish(self) -> None:
        self._write(int(len(self._ids) > 0))
        self._stream.close()

    def _write(self, n_rows: int) -> None:
        if not n_rows:
            return
        size = n_rows * self._length
        ids, self._ids = self._ids[:size], self._ids[size:]
        padding = (0, size - len(ids))
        flat_arrays = [
            pa.array(np.pad(ids, padding), self._id_type),
            np.pad(ids >= 0, padding),
        ]
        columns = [
            pa.FixedSizeListArray.from_arrays(values, self._length)
            for values in flat_arrays
        ]

        row_starts = (self.n_sequences + np.arange(n_rows + 1)) * self._length
        doc_offsets = np.searchsorted(
            self._documents.field("start").to_numpy(), row_starts
        )
        batch_documents, self._documents = (
            self._documents[: doc_offsets[-1]],
            self._documents[doc_offsets[-1] :],
        )
        columns.append(
            pa.ListArray.from_arrays(doc_offsets.astype(np.int32), batch_documents)
        )
        self._stream.write_batch(
            pa.RecordBatch.from_arrays(columns, schema=self._schema)
        )
        self.n_sequences += n_rows
