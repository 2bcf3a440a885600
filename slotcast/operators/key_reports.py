"""Reports for choosing encodings: key cardinality, coverage and predictive accuracy.

Errors are computed from per-key moments, so no report needs a join back to the readings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.frames import create_small_df, union_all
from slotcast.functions import metrics, moments
from slotcast.operators.encoding import smoothed_mean_sql
from slotcast.operators.key_sets import GEO, GEO_SLOT, OVERALL, SLOT, KeySet
from slotcast.operators.key_statistics import (
    COMPLETE_KEY_SQL,
    aggregate_by_key,
    key_day_window,
    compute_key_moments,
    sum_over_prior_days,
)
from slotcast.operators.readings import latest_day, filter_by_day

SMOOTHING_STRENGTHS = (0, 1, 5, 15, 50, 150)
# 2**14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14


def estimate_key_counts(readings: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    """Count rows with a complete key and estimate distinct keys per key set, in a single scan."""
    hash_exprs, row_exprs = [], []
    for key_set in key_sets:
        name = key_set.name
        text = key_set.text_sql
        number = key_set.number_sql
        is_complete = f"{text} IS NOT NULL AND {number} IS NOT NULL"
        hash_exprs.append(
            f"if({is_complete}, xxhash64({text}, {number}), NULL) AS {name}"
        )
        n_keys = (
            f"coalesce(hll_sketch_estimate(hll_sketch_agg({name}, {SKETCH_BITS})), 0)"
        )
        row_exprs.append(
            f"struct('{name}' AS key_set, count({name}) AS n_rows, {n_keys} AS n_keys)"
        )
    report = readings.selectExpr(*hash_exprs).selectExpr(
        f"inline(array({', '.join(row_exprs)}))"
    )
    return report.withColumn("rows_per_key", F.try_divide("n_rows", "n_keys"))


def unseen_keys(df: DataFrame, key_sets: Sequence[KeySet]) -> DataFrame:
    """Count, per key set, the test rows with a null key and those with a key unseen in train.

    ``df`` is the union of train and test, distinguished by the ``origin`` column.
    """
    origins = ("train", "test")
    counts = [
        F.expr(f"count_if(origin = '{origin}') AS {origin}") for origin in origins
    ]
    sums = [F.sum(origin).alias(origin) for origin in origins]
    by_key = union_all(aggregate_by_key(df, key_sets, counts, sums))
    is_unseen = f"{COMPLETE_KEY_SQL} AND train = 0"
    report = by_key.groupBy("key_set").agg(
        F.expr("sum(test) AS test_rows"),
        F.expr(f"sum(if({COMPLETE_KEY_SQL}, 0, test)) AS null_key_rows"),
        F.expr(f"sum(if({is_unseen}, test, 0)) AS unseen_rows"),
        F.expr(f"count_if({is_unseen}) AS unseen_keys"),
    )
    names_df = create_small_df(
        df.sparkSession, [(key_set.name,) for key_set in key_sets], "key_set string"
    )
    return names_df.join(report, "key_set", "left").fillna(0)


def compute_smoothing_errors(
    train: DataFrame,
    key_sets: Sequence[KeySet],
    strengths: Sequence[int] = SMOOTHING_STRENGTHS,
) -> DataFrame:
    """Compute last-day ``rmse`` and ``r2`` for each key set's smoothed mean over prior days."""
    is_history = F.col("day_no") < latest_day(train)
    demand = F.col("demand")
    split_df = train.withColumns(
        {"history": F.when(is_history, demand), "demand": F.when(~is_history, demand)}
    )
    history_aggs = [
        F.count("history").alias("history_rows"),
        F.sum("history").alias("history_sum"),
    ]
    history_merges = [
        F.sum(name).alias(name) for name in ("history_rows", "history_sum")
    ]
    aggregates = history_aggs + moments.aggregate_moments()
    merges = history_merges + moments.merged()
    by_key = union_all(aggregate_by_key(split_df, key_sets, aggregates, merges)).filter(
        "n_rows > 0"
    )

    history_count = f"if({COMPLETE_KEY_SQL}, history_rows, 0)"
    prediction = F.expr(
        smoothed_mean_sql("history_sum", history_count, "overall_mean", "strength")
    )
    errors = (
        by_key.withColumn("overall_mean", split_df.agg(F.avg("history")).scalar())
        .withColumn("strength", F.explode(F.lit(list(strengths))))
        .groupBy("key_set", "strength")
        .agg(
            F.sum(moments.squared_error(prediction)).alias("error"),
            F.sum("n_rows").alias("n"),
        )
    )
    total_sum_squares = (
        filter_by_day(train, latest_day(train)).agg(metrics.demand_spread()).scalar()
    )
    param_grid = product([key_set.name for key_set in key_sets], strengths)
    return (
        create_small_df(train.sparkSession, param_grid, "key_set string, strength int")
        .join(errors, ["key_set", "strength"], "left")
        .select(
            "key_set",
            "strength",
            F.expr("sqrt(error / n) AS rmse"),
            metrics.r2_from_sums(F.col("error"), total_sum_squares).alias("r2"),
        )
    )


def compute_naive_forecast_errors(train: DataFrame) -> DataFrame:
    """Compute daily errors of naive baselines: the previous day's slot and per-key past means.

    Rows that a method cannot predict fall back to the mean over all prior days, and are counted in
    ``n_fallback``.
    """
    by_day = compute_key_moments(train, (GEO_SLOT, GEO, SLOT, OVERALL), ["day_no"])
    day_window = key_day_window()
    has_previous_day = F.lag("day_no").over(day_window) == F.col("day_no") - 1
    means_df = by_day.withColumns(
        {
            "earlier": sum_over_prior_days("demand_sum")
            / sum_over_prior_days("n_rows"),
            "yesterday": F.when(
                has_previous_day, F.lag(moments.mean()).over(day_window)
            ),
        }
    )
    methods = F.expr(
        "if(key_set = 'geo_slot', array(key_set, 'previous_day'), array(key_set))"
    )
    predictions_df = means_df.withColumn("method", F.explode(methods)).withColumn(
        "prediction", F.expr("if(method = 'previous_day', yesterday, earlier)")
    )

    # At most two rows per method and day: one for predicted readings and one for fallbacks.
    partial_errors = predictions_df.groupBy(
        "method", "day_no", F.isnull("prediction").alias("unserved")
    ).agg(
        F.sum(moments.squared_error(F.col("prediction"))).alias("error"),
        F.max("prediction").alias("prediction"),
        *moments.merged(),
    )
    is_overall = F.col("method") == OVERALL.name
    overall_stats = F.struct(
        F.col("prediction").alias("fallback"), moments.spread().alias("spread")
    )
    squared_error = F.sum(
        F.coalesce("error", moments.squared_error(F.col("day.fallback")))
    )
    day_stats = F.max(F.when(is_overall, overall_stats)).over(
        Window.partitionBy("day_no")
    )
    return (
        partial_errors.withColumn("day", day_stats)
        .filter(~is_overall & F.isnotnull("day.fallback"))
        .groupBy("method", "day_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr("sum(if(unserved, n_rows, 0)) AS n_fallback"),
            F.sqrt(squared_error / F.sum("n_rows")).alias("rmse"),
            metrics.r2_from_sums(squared_error, F.max("day.spread")).alias("r2"),
        )
    )
