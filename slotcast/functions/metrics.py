"""Regression metrics for evaluating predictions against the ``demand`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def demand_spread() -> Column:
    """Return an aggregate for the total sum of squares of demand; exactly 0 if it is constant."""
    return F.expr("if(min(demand) < max(demand), var_pop(demand) * count(demand), 0D)")


def squared_error(prediction: Column) -> Column:
    """Return an aggregate for the sum of squared errors."""
    return F.sum(F.pow(prediction - F.col("demand"), 2))


def r2_from_sums(ss_residual: Column, ss_total: Column) -> Column:
    """Compute R2 from the residual and total sums of squares; null for constant demand."""
    return 1 - F.try_divide(ss_residual, ss_total)


def r2(prediction: Column) -> Column:
    """Return an aggregate for the R2 of ``prediction``; null for constant demand."""
    return r2_from_sums(squared_error(prediction), demand_spread())


def score(r2_value: Column) -> Column:
    """Scale R2 to a score from 0 to 100, clipping negative values and preserving nulls."""
    return F.when(r2_value < 0, 0.0).otherwise(100 * r2_value)


def score_from_r2(r2_value: float | None) -> float | None:
    """Compute `score` for a scalar R2 value."""
    return None if r2_value is None else max(0.0, 100 * r2_value)
