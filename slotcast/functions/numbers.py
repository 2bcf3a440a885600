"""Helpers for null and non-finite values, and the log transform of the demand target."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity); null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def in_unit_range(value: Column) -> Column:
    """Check that ``value`` is in [0, 1]. False for null and NaN."""
    return value.isNotNull() & value.between(0.0, 1.0)


def clip_to_unit(value: Column) -> Column:
    """Clip ``value`` to [0, 1], preserving nulls."""
    return F.when(value.isNotNull(), F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0)))


def to_log_target(demand: Column) -> Column:
    """Transform demand to ln(1 + demand) to reduce skewness."""
    return F.log1p(demand)


def to_demand(log_score: Column) -> Column:
    """Convert a log-scale model score back to demand, clipped to [0, 1]."""
    return clip_to_unit(F.expm1(log_score))
