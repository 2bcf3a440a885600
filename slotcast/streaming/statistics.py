"""Streaming jobs that incrementally update demand statistics from training readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.clock import with_time_columns
from slotcast.operators.encoding import smoothed_mean_sql
from slotcast.operators.rolling import ALL_ROLLING
from slotcast.sources.batches import KeyedTable
from slotcast.streaming.job import StreamJob, commit_batch
from slotcast.streaming.tails import get_updated_latest_readings


class CellSlotEncoding(StreamJob):
    """Maintain the smoothed mean demand per cell and slot.

    Only counts and sums are stored. Every reading changes the global mean, and therefore every
    smoothed mean, so the smoothed means are computed at read time.
    """

    output_mode = "update"

    @property
    def _totals(self) -> KeyedTable:
        return KeyedTable(self.folder / "totals", ["geohash", "slot"])

    def plan(self, readings: DataFrame) -> DataFrame:
        aggregates = (F.count("*").alias("n_rows"), F.sum("demand").alias("demand_sum"))
        return with_time_columns(readings).groupBy("geohash", "slot").agg(*aggregates)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        commit_batch(batch_df, batch_no, self._totals)

    def result(self) -> DataFrame:
        totals = self._totals.read()
        global_mean = totals.selectExpr("sum(demand_sum) / sum(n_rows)").scalar()
        smoothed_mean = F.expr(smoothed_mean_sql("demand_sum", "n_rows", "overall"))
        with_global_mean = totals.withColumn("overall", global_mean)
        return with_global_mean.withColumn("smoothed_mean", smoothed_mean).drop(
            "overall"
        )


class RollingState(StreamJob):
    """Maintain each cell's rolling statistics as of its latest reading, for any arrival order.

    The state store holds each cell's 16 latest readings. A batch never reads the output table, and
    writes one row for each cell whose statistics it changed.
    """

    TAIL_ROWS = max(statistic.span for statistic in ALL_ROLLING)
    output_mode = "update"

    @property
    def _cells(self) -> KeyedTable:
        return KeyedTable(self.folder / "cells", ["geohash"])

    def plan(self, readings: DataFrame) -> DataFrame:
        return get_updated_latest_readings(with_time_columns(readings), self.TAIL_ROWS)

    def write_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        cell_stats = batch_df.groupBy("geohash", "day_no").agg(
            F.min_by("slot", "age").alias("slot"),
            F.min_by("row_id", "age").alias("last_row_id"),
            *(stat.of_newest(F.col("age")).alias(stat.name) for stat in ALL_ROLLING),
        )
        commit_batch(cell_stats, batch_no, self._cells)

    def result(self) -> DataFrame:
        return self._cells.read()
