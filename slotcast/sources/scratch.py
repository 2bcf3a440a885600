"""Intermediate tables, stored in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the query plan, and has a size that can be
checked before it is broadcast.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
import weakref
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SETUP_LOCK = threading.RLock()
_APPLICATION_PATHS = weakref.WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, also setting it on the SparkContext if it has none.

    The folder may be left unconfigured only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        path = spark.conf.get(CHECKPOINT_SETTING, None) or current_dir
        if not path:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            path = tempfile.mkdtemp(prefix="slotcast-")
        if not current_dir:
            sc.setCheckpointDir(path)
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a path that does not exist yet, in a new folder deleted on application exit."""
    temp_folder = get_checkpoint_folder(spark) / f"slotcast-{uuid.uuid4().hex}"
    temp_folder.file_system.mkdirs(temp_folder.hadoop_path)
    temp_folder.file_system.deleteOnExit(temp_folder.hadoop_path)
    return temp_folder / label


def get_application_folder(spark: SparkSession) -> Folder:
    """Return the scratch folder shared by all jobs in this application."""
    with _SETUP_LOCK:
        if spark.sparkContext not in _APPLICATION_PATHS:
            _APPLICATION_PATHS[spark.sparkContext] = create_scratch_folder(
                spark, "common"
            ).path
        return Folder(spark, _APPLICATION_PATHS[spark.sparkContext])


def write_to_folder(
    frame: DataFrame,
    label: str,
    partition_by: Sequence[str] = (),
    folder: Folder | None = None,
) -> Folder:
    """Write ``frame`` to ``folder``, or to a scratch folder named after ``label``."""
    return (folder or create_scratch_folder(frame.sparkSession, label)).write_table(
        frame, partition_by
    )


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` to a scratch folder and read it back, so that it is computed only once."""
    return write_to_folder(frame, label, partition_by).read_table()
