"""Distribution of this library to executors, so that Python workers can import it."""

from __future__ import annotations

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import slotcast
from slotcast.sources.scratch import create_scratch_folder

_DISTRIBUTION_LOCK = threading.Lock()
_DISTRIBUTED_TO = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per SparkContext, so they need not install it."""
    package_dir = Path(slotcast.__file__).parent
    with _DISTRIBUTION_LOCK:
        # If the package is not a directory, it is in an archive that spark-submit already shipped.
        if spark.sparkContext in _DISTRIBUTED_TO or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.write(source_file, source_file.relative_to(package_dir.parent))
        folder = create_scratch_folder(spark, "code")
        zip_name = f"slotcast-{uuid.uuid4().hex}.zip"
        folder.write_bytes(zip_name, buffer.getvalue())
        spark.sparkContext.addPyFile((folder / zip_name).uri)
        _DISTRIBUTED_TO.add(spark.sparkContext)
