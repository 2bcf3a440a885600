"""Row-level features that need no joins or aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.frames import to_select_exprs
from slotcast.functions import attributes, clock
from slotcast.queries.data import ROW_KEY, read_prepared_rows


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the slot, cyclical time encodings and time-of-day flags. Fails on an invalid time."""
    rows = read_prepared_rows(spark, data_dir)
    return rows.selectExpr(
        *ROW_KEY, "hour", "minute", "slot", *to_select_exprs(clock.time_features())
    )


def road_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode road and weather attributes, without imputation, and derive geohash prefixes."""
    features = attributes.attribute_features() | attributes.area_prefixes()
    return read_prepared_rows(spark, data_dir).selectExpr(
        *ROW_KEY, *to_select_exprs(features)
    )
