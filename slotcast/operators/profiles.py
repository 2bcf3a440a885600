"""Data profiling reports on the size, coverage and quality of readings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.frames import add_codegen_barrier
from slotcast.functions.clock import SLOTS_PER_DAY
from slotcast.functions.numbers import to_log_target
from slotcast.operators.readings import POSITION_COLUMNS, latest_day

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def profile_days(readings: DataFrame) -> DataFrame:
    """Report daily row counts, cell counts, slot ranges and null counts for prepared readings."""
    attributes = ("road_type", "lanes", "temperature", "weather")
    return readings.groupBy("day_no").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("geohash").alias("n_geohashes"),
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        *(F.expr(f"count_if({name} IS NULL) AS missing_{name}") for name in attributes),
    )


def profile_holdout(train: DataFrame) -> DataFrame:
    """Summarize target and demand for 'all' rows, history ('fit') and the last day ('valid')."""
    subsets = {"all": "true", "fit": "day_no < last_day", "valid": "day_no = last_day"}
    metrics = {
        "n_rows": "count(*)",
        "target_mean": "avg(target)",
        "target_std": "stddev_pop(target)",
        "demand_mean": "avg(demand)",
        "demand_min": "min(demand)",
        "demand_max": "max(demand)",
    }

    def summarize_subset(subset: str, predicate: str) -> Column:
        agg_exprs = (
            f"{sql} FILTER (WHERE {predicate}) AS {name}"
            for name, sql in metrics.items()
        )
        return F.expr(f"struct('{subset}' AS subset, {', '.join(agg_exprs)})")

    df = train.withColumns(
        {"target": to_log_target(F.col("demand")), "last_day": latest_day(train)}
    )
    return _build_single_pass_report(
        df,
        [summarize_subset(subset, predicate) for subset, predicate in subsets.items()],
    )


def check_expectations(
    df: DataFrame, checks: Mapping[str, Column], key: str
) -> DataFrame:
    """Report the number of rows that fail each check and the smallest ``key`` among them."""
    report_rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("n_rows"),
            F.count_if(~condition).alias("n_failed"),
            F.min(F.when(~condition, F.col(key))).alias(f"first_{key}"),
        )
        for name, condition in checks.items()
    ]
    return _build_single_pass_report(df, report_rows).withColumn(
        "passed", F.col("n_failed") == 0
    )


def find_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Find positions (cell, day, slot) with duplicate readings and summarize their demand."""
    return (
        readings.groupBy(*POSITION_COLUMNS)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("demand").alias("n_demands"),
            F.min("demand").alias("demand_min"),
            F.max("demand").alias("demand_max"),
            F.avg("demand").alias("demand_mean"),
            F.min("row_id").alias("first_row_id"),
        )
        .filter("n_rows > 1")
    )


def find_slot_gaps(readings: DataFrame) -> DataFrame:
    """Report slot coverage and the gaps between observed slots, per cell and day.

    A day's slots are aggregated into two integer bitmasks, which allows partial aggregation before
    the shuffle, and are then formatted as a 96-character bit string.
    """
    slots_per_mask = SLOTS_PER_DAY // 2
    bitmask_exprs = [
        f"reverse(lpad(bin(bit_or(if(slot div {slots_per_mask} = {index}, shiftleft(1L, slot % {slots_per_mask}), 0L))),"
        f" {slots_per_mask}, '0'))"
        for index in (0, 1)
    ]
    bitmaps = readings.groupBy("geohash", "day_no").agg(
        F.expr(f"{' || '.join(bitmask_exprs)} AS present")
    )
    gaps = F.expr("regexp_extract_all(trim(BOTH '0' FROM present), '0+', 0)")
    return bitmaps.withColumn("gaps", gaps).selectExpr(
        "geohash",
        "day_no",
        "length(replace(present, '0')) AS n_slots",
        "instr(present, '1') - 1 AS first_slot",
        "length(trim(TRAILING '0' FROM present)) - 1 AS last_slot",
        "cardinality(gaps) AS n_gaps",
        "coalesce(length(array_max(gaps)), 0) AS longest_gap",
    )


def compute_demand_quantiles(
    readings: DataFrame, keys: Sequence[str], percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return ``n_rows`` and the approximate demand quantiles ``p<percentile>`` for each group."""
    approx_quantiles = F.percentile_approx(
        "demand", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    grouped_df = readings.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), approx_quantiles.alias("quantiles")
    )
    quantile_exprs = (
        f"quantiles[{index}] AS p{p}" for index, p in enumerate(percentiles)
    )
    return grouped_df.selectExpr(*keys, "n_rows", *quantile_exprs)


def compute_feature_drift(
    matrix: DataFrame, features: Sequence[str], max_shift: float = 0.5
) -> DataFrame:
    """Compare each feature's mean and standard deviation between the 'refit' and 'test' rows.

    ``shift`` is the difference in means, measured in refit standard deviations; it is null for a
    constant feature. A feature has ``drifted`` if the absolute shift exceeds ``max_shift``, or if
    it is constant in refit and test has any other value. The unpivot is fused with the aggregation
    and is much faster than hundreds of separate aggregate columns. Grouping by integer keys avoids
    string handling for each value.
    """
    splits = ("refit", "test")
    filtered_df = matrix.filter(F.col("usage").isin(*splits))
    flagged_df = add_codegen_barrier(
        filtered_df.select(F.expr("int(usage = 'test') AS side"), *features)
    )
    unpivoted_df = flagged_df.select(
        "side", F.posexplode(F.array(*features)).alias("place", "value")
    )
    agg_functions = {"mean": "avg", "std": "stddev_pop", "low": "min", "high": "max"}
    pivot_exprs = [
        F.expr(f"max({name}) FILTER (WHERE side = {index}) AS {split}_{name}")
        for index, split in enumerate(splits)
        for name in ("mean", "std")
    ]
    return (
        unpivoted_df.groupBy("place", "side")
        .agg(
            *(
                F.expr(f"{func}(value) AS {name}")
                for name, func in agg_functions.items()
            )
        )
        .groupBy(F.lit(list(features))[F.col("place")].alias("feature"))
        .agg(*pivot_exprs, F.expr("min(low) < max(high) AS varies"))
        .withColumn("shift", F.expr("try_divide(test_mean - refit_mean, refit_std)"))
        .withColumn("drifted", F.coalesce(F.abs("shift") > max_shift, "varies"))
        .drop("varies")
    )


def _build_single_pass_report(
    df: DataFrame, report_rows: Sequence[Column]
) -> DataFrame:
    """Return one row per struct of aggregates, even if ``df`` is empty."""
    return df.agg(F.array(*report_rows).alias("report")).select(F.inline("report"))
