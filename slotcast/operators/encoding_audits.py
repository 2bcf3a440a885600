"""Target leakage audits: how much of a training row's own demand each encoding scheme leaks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.frames import create_small_df, union_all
from slotcast.operators.encoding import (
    with_out_of_fold_encoding,
    compute_past_day_statistics,
    build_plain_encoding,
    build_smoothed_encoding,
)
from slotcast.operators.key_sets import (
    ALL_KEY_SETS,
    OVERALL,
    PLACE_AND_TIME_KEY_SETS,
    PLAIN_KEY_SETS,
    KeySet,
)
from slotcast.operators.key_statistics import (
    COMPLETE_KEY_SQL,
    KEY_COLUMNS,
    KeyStatistics,
)
from slotcast.operators.lookups import enrich
from slotcast.session import run_concurrently

_CORRELATION_VARIABLES = ("encoding", "demand")
# Pooled within-group correlation. Constant values are detected with min and max, because their
# computed variance may be nonzero from rounding error.
_POOLED_CORRELATION_SQL = """
    CASE WHEN bool_or(encoding_min < encoding_max) AND bool_or(demand_min < demand_max)
         THEN try_divide(
             sum(n * covariance), sqrt(sum(n * encoding_var_pop) * sum(n * demand_var_pop))) END
"""


def audit_encoding_leakage(train: DataFrame) -> DataFrame:
    """Run `compute_demand_correlations` on plain, leave-one-out, out-of-fold and past-day schemes.

    Any useful encoding correlates with demand overall. Leakage that a model can exploit shows up as
    within-key correlation, which is strongly negative for leave-one-out means.
    """

    def encode_plain() -> DataFrame:
        return enrich(
            train, build_plain_encoding(KeyStatistics.fit(train, PLAIN_KEY_SETS))
        )

    def encode_leave_one_out() -> DataFrame:
        statistics = KeyStatistics.fit(train, (*ALL_KEY_SETS, OVERALL))
        return enrich(
            train, build_smoothed_encoding(statistics, leave_out_where="true")
        )

    def encode_past_days() -> DataFrame:
        statistics = compute_past_day_statistics(
            train, (*PLACE_AND_TIME_KEY_SETS, OVERALL)
        )
        return enrich(train, build_smoothed_encoding(statistics))

    schemes = {
        "plain": (encode_plain, PLAIN_KEY_SETS),
        "leave_one_out": (encode_leave_one_out, ALL_KEY_SETS),
        "out_of_fold": (lambda: with_out_of_fold_encoding(train), PLAIN_KEY_SETS),
        "past_days": (encode_past_days, PLACE_AND_TIME_KEY_SETS),
    }
    encoded_dfs = run_concurrently(
        train.sparkSession, [encode for encode, _ in schemes.values()]
    )
    mean_demand = train.agg(F.avg("demand")).first()[0] or 0.0
    return union_all(
        compute_demand_correlations(df, key_sets, mean_demand).select(
            F.lit(name).alias("scheme"), "*"
        )
        for df, (name, (_, key_sets)) in zip(encoded_dfs, schemes.items())
    )


def compute_demand_correlations(
    encoded_df: DataFrame, key_sets: Sequence[KeySet], shift: float = 0.0
) -> DataFrame:
    """Compute the correlation between ``<key set>_mean`` and demand for each key set.

    Only rows with a non-null encoding and a complete key are used. ``overall_corr`` is computed
    over all of them, and ``within_corr`` after subtracting each key's means. Each is null if either
    variable is constant.

    Rows are aggregated once, by key, and both correlations are derived from the per-key moments. A
    ``shift`` close to the mean demand keeps this numerically stable when demand has low variance.
    """
    stack_args = ", ".join(
        f"{index}, {key_set.text_sql}, {key_set.number_sql}, {key_set.name}_mean"
        for index, key_set in enumerate(key_sets)
    )
    stacked_df = encoded_df.selectExpr(
        "demand",
        f"stack({len(key_sets)}, {stack_args}) AS ({', '.join(KEY_COLUMNS)}, encoding)",
    ).filter(f"encoding IS NOT NULL AND {COMPLETE_KEY_SQL}")
    agg_specs = product(_CORRELATION_VARIABLES, ("sum", "var_pop", "min", "max"))
    key_moments = stacked_df.groupBy(*KEY_COLUMNS).agg(
        F.expr("count(*) AS n"),
        F.expr("count(demand) AS n_pairs"),
        F.expr("sum(encoding) FILTER (WHERE demand IS NOT NULL) AS paired_sum"),
        F.expr("covar_pop(encoding, demand) AS covariance"),
        *(F.expr(f"{func}({column}) AS {column}_{func}") for column, func in agg_specs),
    )
    count_columns = {"encoding": "n", "paired": "n_pairs", "demand": "n_pairs"}
    means = {
        column: F.try_divide(f"{column}_sum", n) - shift
        for column, n in count_columns.items()
    }
    names = [key_set.name for key_set in key_sets]
    key_means = key_moments.withColumns(
        {**means, "key_set": F.lit(names)[F.col("key_set")]}
    )
    correlations = key_means.groupBy("key_set").agg(
        F.expr("sum(n) AS n_cases"),
        _overall_correlation().alias("overall_corr"),
        F.expr(_POOLED_CORRELATION_SQL).alias("within_corr"),
    )
    zero_counts = [(name, 0) for name in names]
    defaults_df = create_small_df(
        encoded_df.sparkSession, zero_counts, "key_set string, n_cases bigint"
    )
    max_aggs = (F.max(name).alias(name) for name in correlations.columns[1:])
    return union_all([correlations, defaults_df]).groupBy("key_set").agg(*max_aggs)


def _overall_correlation() -> Column:
    """Return an aggregate expression for the correlation over all rows, from per-group moments."""

    def covariance_sql(n: str, within: str, x: str, y: str) -> str:
        between = f"sum({n} * {x} * {y}) - sum({n} * {x}) * sum({n} * {y}) / sum({n})"
        means_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        return f"try_divide(sum({n} * {within}) + if({means_vary}, {between}, 0D), sum({n}))"

    covariance = covariance_sql("n_pairs", "covariance", "paired", "demand")
    encoding_variance = covariance_sql("n", "encoding_var_pop", "encoding", "encoding")
    demand_variance = covariance_sql("n_pairs", "demand_var_pop", "demand", "demand")
    both_vary = " AND ".join(
        f"min({column}_min) < max({column}_max)" for column in _CORRELATION_VARIABLES
    )
    stddev_product = f"sqrt(greatest({encoding_variance} * {demand_variance}, 0D))"
    return F.expr(
        f"CASE WHEN {both_vary} THEN try_divide({covariance}, {stddev_product}) END"
    )
