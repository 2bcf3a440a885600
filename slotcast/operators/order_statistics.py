"""Compute medians and modes per group without collecting all of a group's values in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.operators.windows import with_running_totals

# The relative rank error of an approximate median is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000


def group_mode(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return ``mode_value`` and ``n_values`` per group, ignoring nulls; ties go to the smallest."""
    most_frequent = F.min(F.struct(-F.col("n"), F.col("value")))["value"]
    return (
        _value_counts(df, keys, column)
        .groupBy(*keys)
        .agg(most_frequent.alias("mode_value"), F.sum("n").alias("n_values"))
    )


def group_median(
    df: DataFrame, keys: Sequence[str], column: str, low_cardinality: bool = False
) -> DataFrame:
    """Return the exact ``median_value`` and ``n_values`` per group, ignoring nulls.

    Distinct values are counted first, and a cumulative count locates the one or two middle values.
    Set ``low_cardinality`` if the column is known to have few distinct values.
    """
    counts = _value_counts(df, keys, column)
    cumulative = with_running_totals(
        counts, keys, "value", F.col("n"), small_groups=low_cardinality
    )
    middle_values = cumulative.filter(
        "group_total BETWEEN 2 * (running_total - n) AND 2 * running_total"
    )
    return middle_values.groupBy(*keys).agg(
        F.avg("value").alias("median_value"), F.max("group_total").alias("n_values")
    )


def group_median_approx(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Approximate `group_median` in a single aggregation, using bounded-size quantile sketches."""
    median = F.percentile_approx(column, 0.5, MEDIAN_ACCURACY)
    return (
        df.dropna(subset=[column])
        .groupBy(*keys)
        .agg(median.alias("median_value"), F.count("*").alias("n_values"))
    )


def _value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return (
        df.dropna(subset=[column])
        .groupBy(*keys, F.col(column).alias("value"))
        .agg(F.count("*").alias("n"))
    )
