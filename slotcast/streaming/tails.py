"""Track each cell's latest readings from an out-of-order stream using Spark's keyed state."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from slotcast.sources.tables import build_schema_ddl

# Column order matters: readings are compared as tuples, and later readings sort higher.
_READING_COLUMNS = {
    "day_no": "bigint",
    "slot": "int",
    "row_id": "bigint",
    "demand": "double",
}


def get_updated_latest_readings(readings: DataFrame, n_rows: int) -> DataFrame:
    """Emit the last ``n_rows`` readings of a cell's latest day whenever a batch changes them.

    ``age`` ranks the readings, starting at 1 for the latest. Older readings can never re-enter the
    top ``n_rows``, so each cell's state is a single list of at most that length, and a batch only
    accesses state for the cells it contains.
    """
    columns = list(_READING_COLUMNS)
    reading_schema = build_schema_ddl(_READING_COLUMNS)

    # Both are defined locally so they are pickled by value and executors don't need this library.
    def prefilter_latest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep only each cell's latest readings per Arrow batch to limit skew in the shuffle."""
        for batch in batches:
            ordered = batch.sort_by(
                [(name, "descending") for name in batch.schema.names]
            )
            cell_ids = (
                ordered["geohash"]
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            latest_idx = np.searchsorted(cell_ids, cell_ids)
            days = ordered["day_no"].to_numpy()
            yield ordered.filter(
                (np.arange(len(cell_ids)) - latest_idx < n_rows)
                & (days == days[latest_idx])
            )

    class LatestReadingsProcessor(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.state = handle.getListState("tail", reading_schema)

        def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
            latest = previous = list(map(tuple, self.state.get()))
            for batch in rows:
                new_readings = zip(*(batch[name].tolist() for name in columns))
                latest = heapq.nlargest(n_rows, [*latest, *new_readings])
            latest = [reading for reading in latest if reading[0] == latest[0][0]]
            if latest != previous:
                self.state.put(latest)
                ranked = [
                    (*key, age, *reading) for age, reading in enumerate(latest, start=1)
                ]
                yield pd.DataFrame(ranked, columns=["geohash", "age", *columns])

    cast_columns = (F.col(name).cast(dtype) for name, dtype in _READING_COLUMNS.items())
    projected = readings.select("geohash", *cast_columns)
    by_cell = projected.mapInArrow(prefilter_latest, projected.schema).groupBy(
        "geohash"
    )
    output_schema = f"geohash string, age int, {reading_schema}"
    return by_cell.transformWithStateInPandas(
        LatestReadingsProcessor(), output_schema, "Update", "None"
    )
