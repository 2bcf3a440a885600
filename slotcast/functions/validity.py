"""Validation rules for readings, shared by files, feed messages and forecast inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.clock import is_valid_time_text
from slotcast.functions.numbers import in_unit_range

OK = "ok"


def expectations(with_demand: bool = True) -> dict[str, Column]:
    """Return the validation predicate for each checked column. Predicates are never null."""
    checks = {name: F.isnotnull(name) for name in ("row_id", "geohash", "day_no")}
    checks["time_text"] = is_valid_time_text()
    if with_demand:
        checks["demand"] = in_unit_range(F.col("demand"))
    return checks


def reading_status(with_demand: bool = True) -> Column:
    """Return a reading's first failed check ('key', 'time' or 'demand'), or 'ok' if all pass."""
    checks = expectations(with_demand)
    status = F.when(~(checks["row_id"] & checks["geohash"] & checks["day_no"]), "key")
    status = status.when(~checks["time_text"], "time")
    if with_demand:
        status = status.when(~checks["demand"], "demand")
    return status.otherwise(OK)
