"""Rolling demand statistics over each cell's readings.

Windows are row-based, not time-based: a missing slot does not shorten a window, and duplicate
readings each count as a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from slotcast.frames import union_all
from slotcast.operators.windows import apply_trailing_windows

READING_ORDER = ("slot", "row_id")


@dataclass(frozen=True)
class RollingStatistic:
    """A demand aggregate over the current row and ``span - 1`` preceding rows; 0 if undefined."""

    name: str
    aggregate: Callable[[Column], Column]
    span: int

    def over(self, window: WindowSpec) -> Column:
        value = self.aggregate(F.col("demand")).over(
            window.rowsBetween(1 - self.span, 0)
        )
        return F.coalesce(value, F.lit(0.0))

    def of_newest(self, recency_rank: Column) -> Column:
        """Return the statistic for a group's last row as an aggregate expression.

        ``recency_rank`` numbers the rows 1, 2, ... from the end of the group.
        """
        return F.coalesce(
            self.aggregate(F.when(recency_rank <= self.span, F.col("demand"))),
            F.lit(0.0),
        )


MEAN_4 = RollingStatistic("roll_mean_4", F.avg, 4)
MEAN_8 = RollingStatistic("roll_mean_8", F.avg, 8)
MEAN_16 = RollingStatistic("roll_mean_16", F.avg, 16)
STD_4 = RollingStatistic("roll_std_4", F.stddev_samp, 4)
MAX_8 = RollingStatistic("roll_max_8", F.max, 8)
MIN_8 = RollingStatistic("roll_min_8", F.min, 8)
ALL_ROLLING = (MEAN_4, MEAN_8, MEAN_16, STD_4, MAX_8, MIN_8)


def compute_rolling_parts(
    readings: DataFrame, keys: Sequence[str], statistics: Sequence[RollingStatistic]
) -> list[DataFrame]:
    """Like `with_rolling`, but return the parts from `apply_trailing_windows` without a union.

    Each part contains only complete groups.
    """
    return apply_trailing_windows(
        readings.select(*keys, *READING_ORDER, "demand"),
        keys,
        READING_ORDER,
        reach=max(statistic.span for statistic in statistics) - 1,
        columns=lambda window: {
            statistic.name: statistic.over(window) for statistic in statistics
        },
    )


def with_rolling(
    readings: DataFrame,
    keys: Sequence[str] = ("geohash", "day_no"),
    statistics: Sequence[RollingStatistic] = ALL_ROLLING,
) -> DataFrame:
    """Compute each reading's rolling statistics within its group, ordered by slot and ``row_id``."""
    return union_all(compute_rolling_parts(readings, keys, statistics))
