"""Folder operations on any file system accessible to Spark.

Existing data is never overwritten, and only folders created by this process can be deleted.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
import weakref
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# 'rename' or 'manifest'. Defaults to 'rename' only on file systems known to rename atomically.
PUBLISH_SETTING = "spark.slotcast.publish"
_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs")
# Data files for the manifest <parent>/<name> are stored in <parent>/_data/<name>/attempt=<id>.
BY_MANIFEST, ATTEMPT = "_data", "attempt"

_MANIFEST_FILE = "_manifest.json"
_SCHEMA_FILE = "_schema.json"
_CREATED_PATHS: set[str] = set()
_LOCKS = weakref.WeakValueDictionary()
_LOCK_REGISTRY_LOCK = threading.Lock()


@dataclass(frozen=True)
class Folder:
    """A path that every node in the cluster can read and write."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def child_for(self, label: str, key: Any) -> Folder:
        """Return a subfolder named by a hash of ``key``, whose ``repr`` must fully identify it."""
        return self / f"{label}-{hashlib.sha256(repr(key).encode()).hexdigest()[:20]}"

    def new_child(self, label: str) -> Folder:
        """Return a unique child path that `discard` is allowed to delete."""
        child = self / f"{label}-{uuid.uuid4().hex}"
        _CREATED_PATHS.add(child.path)
        return child

    def discard(self) -> bool:
        """Delete this folder if it came from `new_child` in this process; return True if so."""
        if self.path not in _CREATED_PATHS:
            return False
        self.file_system.delete(self.hadoop_path, True)
        _CREATED_PATHS.discard(self.path)
        return True

    @cached_property
    def lock(self) -> threading.RLock:
        """The lock that serializes writes to this path across the threads of this process."""
        with _LOCK_REGISTRY_LOCK:
            return _LOCKS.setdefault(self.path, threading.RLock())

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, for programs that do not know Spark's default file system."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return (
            self.exists() and self.file_system.getFileStatus(self.hadoop_path).isFile()
        )

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        entries = self.file_system.listStatus(self.hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def size_bytes(self) -> int:
        """Return the total size of the contents, or 0 if the folder is missing."""
        if not self.exists():
            return 0
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self.file_system.create((self / name).hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        self.write_bytes(name, json.dumps(value, indent=2).encode())

    def read_bytes(self, name: str) -> bytes:
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        return json.loads(self.read_bytes(name))

    def write_table(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> Folder:
        """Write a new Parquet table with its schema, so that it is readable even when empty."""
        writer = df.write.mode("errorifexists").options(**options)
        writer.partitionBy(*partition_by).parquet(self.path)
        self.write_json(_SCHEMA_FILE, df.schema.jsonValue())
        return self

    def table_schema(self) -> StructType:
        return StructType.fromJson(self.read_json(_SCHEMA_FILE))

    def read_table(self) -> DataFrame:
        """Read a table written by `write_table`. Partition columns come last."""
        return self.spark.read.schema(self.table_schema()).parquet(self.path)

    def publish(self, write_fn: Callable[[Folder], Any]) -> Folder:
        """Atomically create this folder unless it already exists, and return its `content`.

        ``write_fn`` writes to a staging folder that readers ignore, so an interrupted write is
        never visible. On file systems with atomic folder renames, the staging folder is then moved
        to this path. Otherwise the data stays in place and only a manifest pointing to it is
        published here: a single small file, which appears atomically even on an object store.
        """
        with self.lock:
            if not self.exists():
                staged_path = self._stage(write_fn).hadoop_path
                if self.exists() or not self.file_system.rename(
                    staged_path, self.hadoop_path
                ):
                    raise OSError(
                        f"could not publish {self.path}; is another job writing there?"
                    )
        return self.content()

    def content(self) -> Folder:
        """Return the published data folder: this one, or the one its manifest points to."""
        if not self.is_file():
            return self
        attempt_id = self._parent.read_json(self.name)[ATTEMPT]
        return self._parent / BY_MANIFEST / self.name / f"{ATTEMPT}={attempt_id}"

    @cached_property
    def _parent(self) -> Folder:
        path = self.file_system.makeQualified(self.hadoop_path).getParent()
        return Folder(self.spark, path.toString())

    def _stage(self, write_fn: Callable[[Folder], Any]) -> Folder:
        """Write a staging folder and return the path to rename: that folder or its manifest."""
        attempt_id = f"id-{uuid.uuid4().hex}"
        if self._publishing_method() == "rename":
            write_fn(staging := self._parent / "_staging" / attempt_id)
            return staging
        write_fn(
            staging := self._parent
            / BY_MANIFEST
            / self.name
            / f"{ATTEMPT}={attempt_id}"
        )
        staging.write_json(_MANIFEST_FILE, {ATTEMPT: attempt_id})
        return staging / _MANIFEST_FILE

    def _publishing_method(self) -> str:
        default = (
            "rename"
            if self.uri.partition(":")[0] in _ATOMIC_RENAME_SCHEMES
            else "manifest"
        )
        method = self.spark.conf.get(PUBLISH_SETTING, default)
        if method not in ("rename", "manifest"):
            raise ValueError(
                f"{PUBLISH_SETTING} must be rename or manifest, not {method!r}"
            )
        return method
