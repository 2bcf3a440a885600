"""Prepare, combine and filter readings for the other operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.frames import union_all
from slotcast.functions.clock import with_time_columns
from slotcast.functions.numbers import finite_or_null

POSITION_COLUMNS = ("geohash", "day_no", "slot")


def prepare_readings(readings: DataFrame) -> DataFrame:
    """Add ``hour``, ``minute`` and ``slot``, and set non-finite lanes and temperature to null."""
    cleaned_columns = {
        name: finite_or_null(F.col(name)) for name in ("lanes", "temperature")
    }
    return with_time_columns(readings.withColumns(cleaned_columns))


def union_with_origin(train: DataFrame, test: DataFrame | None) -> DataFrame:
    """Union train and test, tagging each row with its ``origin``. Test rows have a null demand."""
    return union_all(
        df.withColumn("origin", F.lit(origin))
        for origin, df in (("train", train), ("test", test))
        if df is not None
    )


def latest_day(readings: DataFrame) -> Column:
    """Return the maximum ``day_no`` as a scalar subquery; null if there are no readings."""
    return readings.agg(F.max("day_no")).scalar()


def get_distinct_days(readings: DataFrame) -> list[int]:
    """Return the distinct days in ascending order."""
    return sorted(row.day_no for row in readings.select("day_no").distinct().collect())


def filter_by_day(readings: DataFrame, day_no: int | Column) -> DataFrame:
    return readings.filter(F.col("day_no") == day_no)
