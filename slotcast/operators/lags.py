"""Lag features: a cell's demand at and before the same time of day on another day.

Duplicate source readings are averaged, so a lag join never multiplies rows. Offsets do not wrap at
midnight; the first slots of a day use the fallback.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.frames import union_all
from slotcast.operators.key_sets import GEO, OVERALL, SLOT
from slotcast.operators.key_statistics import (
    KeyStatistics,
    compute_key_moments,
    summarize_moments,
)
from slotcast.operators.lookups import Enrichment, Lookup, look_up, identity_key_map
from slotcast.operators.packing import pack, unpack_sql
from slotcast.operators.readings import POSITION_COLUMNS, filter_by_day
from slotcast.operators.rolling import (
    ALL_ROLLING,
    MEAN_4,
    MEAN_16,
    STD_4,
    RollingStatistic,
    compute_rolling_parts,
)
from slotcast.operators.splits import NOT_HELD_OUT_SQL
from slotcast.session import run_concurrently
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import create_scratch_folder, write_to_folder

# Default source day for the fixed-day lag schemes: the last complete day of train.
REFERENCE_DAY = 48

# How many slots each lag looks back from the row's own slot.
SINGLE_DAY_OFFSETS = (0, 4, 8)
PREVIOUS_DAY_OFFSETS = (0, 2, 4, 8, 12)
DIFFERENCE_OFFSETS = (4, 8)
SINGLE_DAY_ROLLING = (MEAN_4, MEAN_16, STD_4)

# A missing lag is filled with the first non-null mean demand of these key sets.
FALLBACK_KEY_SETS = (GEO, SLOT, OVERALL)
_FALLBACK_PROJECTIONS = {
    f"_fallback_{ks.name}": (ks, "demand_mean") for ks in FALLBACK_KEY_SETS
}


def build_single_day_lags(source: DataFrame, scope: Sequence[str] = ()) -> Enrichment:
    """Build lag and rolling features from one day's readings, regardless of each row's day.

    Fallbacks come from the same readings. Rows on the source day leak their own demand.
    """
    profiles, fallback = run_concurrently(
        source.sparkSession,
        [
            lambda: _write_profiles(source, scope, SINGLE_DAY_ROLLING),
            lambda: KeyStatistics.fit(source, FALLBACK_KEY_SETS, scope),
        ],
    )
    return _build_single_day_enrichment(profiles, identity_key_map(*scope), fallback)


def build_cell_fold_lags(
    day_readings: DataFrame, fold_train: DataFrame, fold_day_sql: str
) -> Enrichment:
    """Like `build_single_day_lags`, but per ``fold_no``, for folds that are split by cell.

    ``fold_train`` holds each fold's training readings for one day, given by ``fold_day_sql``. A
    cell's readings for a day are identical in every fold that includes them, so they are aggregated
    once from ``day_readings``, which holds the readings for those days.
    """
    profiles, cell_stats, fold_stats = run_concurrently(
        day_readings.sparkSession,
        [
            lambda: _write_profiles(day_readings, ["day_no"], SINGLE_DAY_ROLLING),
            lambda: KeyStatistics.fit(day_readings, [GEO], ["day_no"]),
            lambda: KeyStatistics.fit(fold_train, [SLOT, OVERALL], ["fold_no"]),
        ],
    )
    scope_keys = {"day_no": fold_day_sql}
    lags = _build_single_day_enrichment(profiles, scope_keys, cell_stats)
    cell_lookups = [
        replace(lookup, keys=lookup.keys | scope_keys, only_if=NOT_HELD_OUT_SQL)
        for lookup in lags.lookups
    ]
    return replace(
        lags, lookups=[*cell_lookups, *fold_stats.lookups(_FALLBACK_PROJECTIONS)]
    )


def build_row_day_lags(
    train: DataFrame, reference_day: int = REFERENCE_DAY
) -> Enrichment:
    """Like `build_single_day_lags` on ``reference_day``, except for rows on that day itself.

    Those rows use the previous day, or all other days if it is missing from train. The cell and
    slot fallbacks come from ``reference_day``, and the global fallback from all of train.
    """

    def write_source_profiles() -> Folder:
        source = train
        if not filter_by_day(train, reference_day - 1).isEmpty():
            source = train.filter(
                F.col("day_no").between(reference_day - 1, reference_day)
            )
        flagged_df = source.withColumn(
            "for_reference_day", F.col("day_no") != reference_day
        )
        return _write_profiles(flagged_df, ["for_reference_day"], SINGLE_DAY_ROLLING)

    def fit_fallback() -> KeyStatistics:
        day_moments = compute_key_moments(
            filter_by_day(train, reference_day), [GEO, SLOT]
        )
        summary = summarize_moments(
            day_moments.unionByName(compute_key_moments(train, [OVERALL]))
        )
        return KeyStatistics.from_summaries([summary], FALLBACK_KEY_SETS)

    profiles, fallback = run_concurrently(
        train.sparkSession, [write_source_profiles, fit_fallback]
    )
    scope_keys = {"for_reference_day": f"day_no = {reference_day}"}
    return _build_single_day_enrichment(profiles, scope_keys, fallback)


@dataclass(frozen=True)
class PreviousDayHistory:
    """Stored daily profiles for looking up a cell's demand on the previous day."""

    folder: Folder

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        folder: Folder | None = None,
        fallbacks: bool = True,
        rolling: bool = True,
    ) -> PreviousDayHistory:
        """Write a profile per cell and day. Disable ``fallbacks`` or ``rolling`` if not needed."""
        folder = folder or create_scratch_folder(train.sparkSession, "previous_day")
        statistics = ALL_ROLLING if rolling else ()
        jobs = [
            lambda: _write_profiles(train, ["day_no"], statistics, folder / "profiles")
        ]
        if fallbacks:
            jobs.append(
                lambda: KeyStatistics.fit(
                    train, FALLBACK_KEY_SETS, (), folder / "means"
                )
            )
        run_concurrently(train.sparkSession, jobs)
        return cls(folder)

    def lags(self) -> Enrichment:
        """Build ``lag_<offset>`` with fallbacks, lag differences and the unfilled ``lag_copy``."""
        lookup = self._profiles(PREVIOUS_DAY_OFFSETS, ())
        return _with_fallback(lookup, self._means(), _previous_day_lag_columns())

    def rolling(self) -> Enrichment:
        """Build the same-slot rolling statistics and ``roll_range``, with 0 for missing values."""
        return Enrichment(
            [self._profiles((), ALL_ROLLING)], _previous_day_rolling_columns()
        )

    def lags_and_rolling(self, fallback: str | None = None) -> Enrichment:
        """Combine `lags` and `rolling` in one join. The SQL ``fallback`` overrides stored means."""
        lookup = self._profiles(PREVIOUS_DAY_OFFSETS, ALL_ROLLING)
        columns = _previous_day_lag_columns() | _previous_day_rolling_columns()
        if fallback:
            return Enrichment([lookup], columns, helpers={"_fallback": fallback})
        return _with_fallback(lookup, self._means(), columns)

    def unfilled_lags(self, offsets: Sequence[int]) -> Enrichment:
        """Build ``lag_<offset>`` for each offset; null where the previous day has no reading."""
        return Enrichment(
            [self._profiles(offsets, ())], {f"lag_{k}": f"_lag_{k}" for k in offsets}
        )

    def _profiles(
        self, offsets: Sequence[int], statistics: Sequence[RollingStatistic]
    ) -> Lookup:
        scope_keys = {"day_no": "day_no - 1"}
        return _build_profile_lookup(
            self.folder / "profiles", scope_keys, offsets, statistics
        )

    def _means(self) -> KeyStatistics:
        return KeyStatistics(self.folder / "means", FALLBACK_KEY_SETS)


def with_other_day_stats(df: DataFrame) -> DataFrame:
    """Add ``n_rows``, ``n_days`` and ``other_days_mean`` for the same cell and slot on other days.

    Only rows of ``df`` with a non-null demand contribute. Earlier and later days are summed
    separately, so the row's own day cannot leak in, even through floating-point rounding.
    """
    daily_totals = df.groupBy(*POSITION_COLUMNS).agg(
        F.count("demand").alias("n"), F.sum("demand").alias("s")
    )
    slot_window = Window.partitionBy("geohash", "slot")

    def sum_over_other_days(value: Column) -> Column:
        earlier, later = (
            F.sum(value).over(
                slot_window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
            )
            for order in (F.asc("day_no"), F.desc("day_no"))
        )
        return F.zeroifnull(earlier) + F.zeroifnull(later)

    other_day_totals = daily_totals.select(
        *POSITION_COLUMNS,
        sum_over_other_days(F.col("n")).alias("n_rows"),
        sum_over_other_days(F.expr("int(n > 0)")).alias("n_days"),
        sum_over_other_days(F.col("s")).alias("total"),
    )
    means = other_day_totals.withColumn(
        "other_days_mean", F.try_divide("total", "n_rows")
    ).drop("total")
    return look_up(df, means, identity_key_map(*POSITION_COLUMNS))


def _write_profiles(
    source: DataFrame,
    scope: Sequence[str],
    statistics: Sequence[RollingStatistic],
    folder: Folder | None = None,
) -> Folder:
    """Write one row per scope and cell, packing the mean values for each of up to 96 slots.

    All offsets and rolling values can then be read from the same entry with a single join.
    """
    keys = ["geohash", *scope]
    fields = ["demand", *(statistic.name for statistic in statistics)]
    mean_exprs = [F.expr(f"avg({name}) AS {name}") for name in fields]
    profiles = union_all(
        pack(part.groupBy(*keys, "slot").agg(*mean_exprs), keys, "slot", fields)
        for part in (
            compute_rolling_parts(source, keys, statistics) if statistics else [source]
        )
    )
    return write_to_folder(profiles, "profiles", folder=folder)


def _build_profile_lookup(
    profiles: Folder,
    scope_keys: Mapping[str, str],
    offsets: Sequence[int],
    rolling: Sequence[RollingStatistic],
) -> Lookup:
    projections = {f"_lag_{k}": unpack_sql(f"slot - {k}", "demand") for k in offsets}
    projections |= {f"_{stat.name}": unpack_sql("slot", stat.name) for stat in rolling}
    return Lookup.stored(profiles, {"geohash": "geohash", **scope_keys}, projections)


def _with_fallback(
    profile_lookup: Lookup, means: KeyStatistics, columns: dict[str, str]
) -> Enrichment:
    """Build an enrichment whose columns can reference ``_fallback``."""
    helpers = {"_fallback": f"coalesce({', '.join(_FALLBACK_PROJECTIONS)})"}
    return Enrichment(
        [profile_lookup, *means.lookups(_FALLBACK_PROJECTIONS)], columns, helpers
    )


def _build_single_day_enrichment(
    profiles: Folder, scope_keys: Mapping[str, str], fallback: KeyStatistics
) -> Enrichment:
    raw_columns = {f"lag_{k}": f"_lag_{k}" for k in SINGLE_DAY_OFFSETS}
    raw_columns |= {stat.name: f"_{stat.name}" for stat in SINGLE_DAY_ROLLING}
    raw_columns["lag_copy"] = raw_columns["lag_0"]
    columns = {name: f"coalesce({sql}, _fallback)" for name, sql in raw_columns.items()}
    lookup = _build_profile_lookup(
        profiles, scope_keys, SINGLE_DAY_OFFSETS, SINGLE_DAY_ROLLING
    )
    return _with_fallback(lookup, fallback, columns)


def _previous_day_lag_columns() -> dict[str, str]:
    lags = {f"lag_{k}": f"coalesce(_lag_{k}, _fallback)" for k in PREVIOUS_DAY_OFFSETS}
    diffs = {
        f"lag_diff_{k}": f"{lags['lag_0']} - {lags[f'lag_{k}']}"
        for k in DIFFERENCE_OFFSETS
    }
    return {**lags, "lag_copy": "_lag_0", **diffs}


def _previous_day_rolling_columns() -> dict[str, str]:
    columns = {stat.name: f"coalesce(_{stat.name}, 0D)" for stat in ALL_ROLLING}
    return {
        **columns,
        "roll_range": f"{columns['roll_max_8']} - {columns['roll_min_8']}",
    }
