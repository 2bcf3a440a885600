"""Validation splits: group k-fold balanced by row count, and a last-day holdout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.frames import create_small_df
from slotcast.operators.lookups import Enrichment, Lookup, identity_key_map
from slotcast.operators.windows import with_running_totals
from slotcast.sources.scratch import write_to_folder

CELL_FOLDS = 5
DAY_FOLDS = 2
# SQL predicate for rows expanded per fold: the row's group is not held out in fold ``fold_no``.
NOT_HELD_OUT_SQL = "own_fold IS DISTINCT FROM fold_no"

# Up to this many groups of the same size are ranked without skew handling.
SMALL_GROUP_COUNT = 10_000
# Broadcast plans with up to this many assignments (about 10 MB).
MAX_BROADCAST_ASSIGNMENTS = 100_000


class FoldAssignment(NamedTuple):
    """Round-robin assignment to ``folds`` of the ``size``-row groups ranked ``first`` to ``last``."""

    size: int
    first: int
    last: int
    folds: list[int]


def assign_balanced_folds(
    readings: DataFrame,
    key: str,
    n_folds: int,
    name: str = "fold_no",
    min_groups: int = 0,
) -> Enrichment:
    """Build an enrichment that adds column ``name``: one fold, 1 to ``n_folds``, per ``key`` value.

    The result matches a greedy algorithm that sorts groups by descending size, then ascending key,
    and assigns each to the fold with the fewest rows, breaking ties by lowest fold number. That
    algorithm is sequential, but depends only on the number of groups of each size, and n rows have
    fewer than sqrt(2n) distinct group sizes. Only this histogram is collected to the driver; the
    groups stay distributed.
    """
    group_sizes_df = readings.groupBy(key).agg(F.count("*").alias("size"))
    histogram = dict(group_sizes_df.groupBy("size").count().collect())
    n_groups = sum(histogram.values())
    if n_groups < min_groups:
        raise DataCheckError(
            f"folds need {min_groups} or more values of {key}, found {n_groups}"
        )

    plan = list(plan_fold_assignments(histogram.items(), n_folds))
    schema = "turn_size bigint, first bigint, last bigint, folds array<int>"
    plan_df = create_small_df(readings.sparkSession, plan, schema)
    if len(plan) <= MAX_BROADCAST_ASSIGNMENTS:
        plan_df = F.broadcast(plan_df)
    skip_skew_handling = max(histogram.values(), default=0) <= SMALL_GROUP_COUNT
    ranked_df = with_running_totals(
        group_sizes_df, ["size"], key, F.lit(1), small_groups=skip_skew_handling
    )
    join_condition = F.expr(
        "size = turn_size AND running_total >= first AND running_total <= last"
    )
    assigned_df = ranked_df.join(plan_df, join_condition).selectExpr(
        key, "folds[int((running_total - first) % cardinality(folds))] AS entry"
    )
    lookup = Lookup.stored(
        write_to_folder(assigned_df, "folds"), identity_key_map(key), {"_fold": "entry"}
    )
    return Enrichment([lookup], {name: "_fold"})


def plan_fold_assignments(
    histogram: Iterable[tuple[int, int]], n_folds: int
) -> Iterator[FoldAssignment]:
    """Assign groups to the least-loaded fold in batches, given ``(size, group count)`` pairs.

    For groups of equal size, the folds selected before the least-loaded fold is selected again
    repeat in round-robin order until their load reaches that of the next fold.
    """
    loads = dict.fromkeys(range(1, n_folds + 1), 0)
    for size, n_groups in sorted(histogram, reverse=True):
        n_assigned = 0
        while n_assigned < n_groups:
            queue = sorted((load, fold) for fold, load in loads.items())
            rotation_cutoff = (queue[0][0] + size, queue[0][1])
            rotation = [fold for load, fold in queue if (load, fold) < rotation_cutoff]
            batch_size = n_groups - n_assigned
            if len(rotation) < n_folds:
                load_gap = queue[len(rotation)][0] - loads[rotation[-1]]
                batch_size = min(batch_size, max(load_gap // size, 1) * len(rotation))
            yield FoldAssignment(
                size, n_assigned + 1, n_assigned + batch_size, rotation
            )
            for position, fold in enumerate(rotation):
                loads[fold] += size * len(range(position, batch_size, len(rotation)))
            n_assigned += batch_size


def cell_folds(train: DataFrame, name: str = "fold_no") -> Enrichment:
    """Assign five folds grouped by cell."""
    return assign_balanced_folds(train, "geohash", CELL_FOLDS, name)


def day_folds(train: DataFrame, name: str = "fold_no") -> Enrichment:
    """Assign two folds grouped by day. Raises `DataCheckError` if there are fewer than two days."""
    return assign_balanced_folds(train, "day_no", DAY_FOLDS, name, min_groups=DAY_FOLDS)


def get_training_folds(own_fold_column: str, last: int, first: int = 1) -> Column:
    """Return the folds from ``first`` to ``last`` that train on a row: all except its own fold."""
    return F.array_remove(F.lit(list(range(first, last + 1))), F.col(own_fold_column))


@dataclass(frozen=True)
class Holdout:
    """A temporal split of train: the last day for validation, and all earlier days as history."""

    valid_day: int
    fit_rows: int
    valid_rows: int

    @classmethod
    def of(cls, train: DataFrame) -> Holdout:
        """Find the split boundary. Raises `DataCheckError` if either split would be empty."""
        row_counts_by_day = dict(train.groupBy("day_no").count().collect())
        if len(row_counts_by_day) < 2:
            raise DataCheckError(
                "the holdout leaves a side empty: train needs two or more days"
            )
        last_day = max(row_counts_by_day)
        n_valid_rows = row_counts_by_day.pop(last_day)
        return cls(last_day, sum(row_counts_by_day.values()), n_valid_rows)

    def is_history(self) -> Column:
        return F.col("day_no") < self.valid_day

    def usage(self) -> Column:
        """Return the split label: 'fit' for history and 'valid' for the last day."""
        return F.when(self.is_history(), "fit").otherwise("valid")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split train rows into history and the last day."""
        return df.filter(self.is_history()), df.filter(~self.is_history())
