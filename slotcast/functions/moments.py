"""Mergeable summary statistics for demand: count, sum, sum of squares, minimum and maximum.

They allow rolling up fine-grained groups and incrementally adding a new day to stored statistics
without rescanning the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Moment name -> (aggregate over readings, function that merges partial aggregates).
_MOMENTS = {
    "n_rows": ("count(demand)", "sum"),
    "demand_sum": ("sum(demand)", "sum"),
    "demand_squares": ("sum(demand * demand)", "sum"),
    "demand_min": ("min(demand)", "min"),
    "demand_max": ("max(demand)", "max"),
}

# Check for constant demand explicitly, since the subtraction would leave floating-point error.
_SUM_SQUARED_DEVIATIONS_SQL = """
    CASE WHEN demand_min < demand_max
         THEN greatest(demand_squares - demand_sum * demand_sum / n_rows, 0D) ELSE 0D END
"""


def aggregate_moments() -> list[Column]:
    """Return aggregates that compute the moments of ``demand``, ignoring nulls."""
    return [
        F.expr(f"{aggregate} AS {name}") for name, (aggregate, _) in _MOMENTS.items()
    ]


def merged() -> list[Column]:
    """Return aggregates that merge precomputed moments."""
    return [
        F.expr(f"{merge}({name}) AS {name}") for name, (_, merge) in _MOMENTS.items()
    ]


def merge_moments_over(window: WindowSpec) -> list[Column]:
    """Return window expressions that merge precomputed moments over ``window``."""
    merge_exprs = {
        name: F.expr(f"{merge}({name})") for name, (_, merge) in _MOMENTS.items()
    }
    return [expr.over(window).alias(name) for name, expr in merge_exprs.items()]


def repeated_value_moments(n_rows: Column) -> list[Column]:
    """Return the moments of the current row's demand repeated ``n_rows`` times."""
    demand = F.col("demand")
    values = (n_rows, n_rows * demand, n_rows * demand * demand, demand, demand)
    return [value.alias(name) for name, value in zip(_MOMENTS, values, strict=True)]


def mean() -> Column:
    return F.try_divide("demand_sum", "n_rows")


def spread() -> Column:
    """Return the sum of squared deviations from the mean."""
    return F.expr(_SUM_SQUARED_DEVIATIONS_SQL)


def sample_std() -> Column:
    """Return the sample standard deviation, or 0 for a single row."""
    return F.expr(f"sqrt(({_SUM_SQUARED_DEVIATIONS_SQL}) / greatest(n_rows - 1, 1))")


def squared_error(prediction: Column) -> Column:
    """Return the sum of squared errors for a constant prediction across the group."""
    return spread() + F.col("n_rows") * F.pow(mean() - prediction, 2)
