"""Parse time strings such as ``7:15`` into quarter-hour slots and time-of-day features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_MINUTES = 15
SLOTS_PER_HOUR = 4
SLOTS_PER_DAY = 96
# Seconds from the Unix epoch to the start of day 0, 2025-01-01 00:00 UTC.
DAY_ZERO_SECONDS = 1_735_689_600

# Time-of-day bands, each defined by one or more inclusive (first hour, last hour) ranges.
_MORNING_RUSH, _EVENING_RUSH = (7, 10), (17, 20)
HOUR_BANDS = {
    "is_daytime": [(6, 18)],
    "is_morning_rush": [_MORNING_RUSH],
    "is_evening": [(17, 21)],
    "is_night": [(0, 5)],
    "is_evening_rush": [_EVENING_RUSH],
    "is_peak_hour": [_MORNING_RUSH, _EVENING_RUSH],
    "is_midday": [(11, 14)],
    "is_late_night": [(22, 23)],
}

_IS_VALID_TIME_SQL = (
    r"time_text IS NOT NULL AND time_text RLIKE r'\A(?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z'"
)


def is_valid_time_text() -> Column:
    """Check that ``time_text`` is exactly H:MM or HH:MM (ASCII, 0:00 to 23:59). Never null."""
    return F.expr(_IS_VALID_TIME_SQL)


def slot_end_seconds(day_no: Column, slot: Column) -> Column:
    """Return the Unix timestamp at which a slot ends, or null on overflow."""
    offset_seconds = (slot.cast("bigint") + 1) * (SLOT_MINUTES * 60) + DAY_ZERO_SECONDS
    return F.try_add(F.try_multiply(day_no, F.lit(86_400)), offset_seconds)


def with_time_columns(df: DataFrame) -> DataFrame:
    """Add ``hour``, ``minute`` and ``slot``. A malformed ``time_text`` fails the job."""
    error_message = """format_string("malformed time: '%s'", time_text)"""
    hhmm_sql = f"if({_IS_VALID_TIME_SQL}, int(replace(time_text, ':')), raise_error({error_message}))"
    return df.selectExpr("*", f"{hhmm_sql} AS _hhmm").selectExpr(
        "* EXCEPT (_hhmm)",
        "int(_hhmm div 100) AS hour",
        "_hhmm % 100 AS minute",
        f"int(_hhmm div 100 * {SLOTS_PER_HOUR} + _hhmm % 100 div {SLOT_MINUTES}) AS slot",
    )


def band_flag_sql(hour: str, band: str) -> str:
    """Return SQL that is 1 if the expression ``hour`` falls in the named band, else 0."""
    conditions = (
        f"({hour} >= {first} AND {hour} <= {last})" for first, last in HOUR_BANDS[band]
    )
    return f"int({' OR '.join(conditions)})"


def time_features() -> dict[str, str]:
    """Return SQL for the band flags and cyclical sin/cos encodings (23:45 is adjacent to 0:00)."""
    cyclical_features = {
        f"{func}_{column}": f"{func}(2 * pi() * {column} / {period})"
        for column, period in (("hour", 24), ("slot", SLOTS_PER_DAY))
        for func in ("sin", "cos")
    }
    return cyclical_features | {
        band: band_flag_sql("hour", band) for band in HOUR_BANDS
    }
