"""Target encodings: features computed from the demand of the readings that share a row's keys.

The variants differ in how they handle target leakage. Plain encodings include the row's own demand,
leave-one-out encodings exclude the row, and past-day statistics exclude its entire day and all
later days.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from slotcast.functions import moments
from slotcast.operators.key_sets import (
    GEO,
    OVERALL,
    PLAIN_KEY_SETS,
    Q3,
    Q4,
    Q5,
    SLOT,
    KeySet,
)
from slotcast.operators.key_statistics import (
    KEY_COLUMNS,
    KeyStatistics,
    prior_days_window,
    compute_key_moment_parts,
    summarize_moments,
)
from slotcast.operators.lookups import Enrichment, Lookup, enrich
from slotcast.operators.splits import (
    DAY_FOLDS,
    NOT_HELD_OUT_SQL,
    assign_balanced_folds,
    get_training_folds,
)
from slotcast.session import run_concurrently

# Weight of the overall mean in a smoothed mean, as a number of pseudo-observations.
SMOOTHING_ROWS = 15
# Key sets whose standard deviation is also used as a feature.
DEVIATION_KEY_SETS = (GEO, SLOT)


def smoothed_mean_sql(
    total: str, n_rows: str, prior: str, strength: float | str = SMOOTHING_ROWS
) -> str:
    """Return SQL for a mean shrunk toward ``prior``, or ``prior`` if ``n_rows`` is 0 or null."""
    return f"if({n_rows} > 0, ({total} + {strength} * {prior}) / ({n_rows} + {strength}), {prior})"


def build_plain_encoding(statistics: KeyStatistics) -> Enrichment:
    """Build ``<key set>_mean`` and ``geo_std``, which are null for unseen or partly null keys."""
    columns = {}
    for key_set in statistics.key_sets:
        columns[f"{key_set.name}_mean"] = _lookup_column_name(key_set, "demand_mean")
        if key_set == GEO:
            columns["geo_std"] = _lookup_column_name(GEO, "demand_std")
    return Enrichment(_lookups(statistics, "demand_mean"), columns)


def build_fold_encoding(
    folded_df: DataFrame, last_fold: int, first_fold: int = 1, whole_cells: bool = False
) -> Enrichment:
    """Build an out-of-fold `build_plain_encoding` for rows with a ``fold_no``.

    Each row is encoded from the readings whose ``own_fold`` differs from its ``fold_no``.

    With ``whole_cells``, folds are grouped by cell, so a cell's statistics are identical in every
    fold that trains on it. They are then fitted once, and the rows to encode also need their
    cell's ``own_fold``.
    """

    def encode_per_fold(key_sets: Sequence[KeySet]) -> Enrichment:
        training_folds = get_training_folds("own_fold", last_fold, first_fold)
        return build_plain_encoding(
            KeyStatistics.pooled(
                folded_df, key_sets, "own_fold", "fold_no", training_folds
            )
        )

    if not whole_cells:
        return encode_per_fold(PLAIN_KEY_SETS)
    cell_key_sets = [key_set for key_set in PLAIN_KEY_SETS if key_set.text == GEO.text]
    per_cell, cross_cell = run_concurrently(
        folded_df.sparkSession,
        [
            lambda: build_plain_encoding(KeyStatistics.fit(folded_df, cell_key_sets)),
            lambda: encode_per_fold(
                [key_set for key_set in PLAIN_KEY_SETS if key_set not in cell_key_sets]
            ),
        ],
    )
    masked_lookups = [
        replace(lookup, only_if=NOT_HELD_OUT_SQL) for lookup in per_cell.lookups
    ]
    return Enrichment(
        [*masked_lookups, *cross_cell.lookups],
        {**per_cell.columns, **cross_cell.columns},
    )


def with_out_of_fold_encoding(train: DataFrame) -> DataFrame:
    """Add a day-based ``fold_no`` and the `build_plain_encoding` columns from the other fold."""
    folded_df = enrich(
        train, assign_balanced_folds(train, "day_no", DAY_FOLDS, "own_fold")
    )
    df = folded_df.withColumnRenamed("own_fold", "fold_no")
    return enrich(df, build_fold_encoding(folded_df, DAY_FOLDS))


def build_smoothed_encoding(
    statistics: KeyStatistics,
    leave_out_where: str | None = None,
    strength: float = SMOOTHING_ROWS,
) -> Enrichment:
    """Build ``<key set>_mean`` shrunk toward ``overall_mean``, plus ``geo_std`` and ``slot_std``.

    The statistics must include `OVERALL`. An unseen key gets the overall mean and a standard
    deviation of 0. Rows matching the SQL condition ``leave_out_where`` must be included in the
    statistics; their own demand is excluded from their keys' means (leave-one-out).
    """
    helpers = {"_overall_mean": _lookup_column_name(OVERALL, "demand_mean")}
    if leave_out_where:
        helpers["_own_rows"] = f"if({leave_out_where}, 1D, 0D)"
        helpers["_own_demand"] = f"if({leave_out_where}, demand, 0D)"

    columns = {"overall_mean": "_overall_mean"}
    for key_set in statistics.key_sets:
        if key_set == OVERALL:
            continue
        n = f"double({_lookup_column_name(key_set, 'n_rows')})"
        total = f"{n} * {_lookup_column_name(key_set, 'demand_mean')}"
        if leave_out_where:
            n = f"{n} - _own_rows"
            total = f"{total} - _own_demand"
        columns[f"{key_set.name}_mean"] = smoothed_mean_sql(
            total, n, "_overall_mean", strength
        )
    for key_set in DEVIATION_KEY_SETS:
        if key_set in statistics.key_sets:
            columns[f"{key_set.name}_std"] = (
                f"coalesce({_lookup_column_name(key_set, 'demand_std')}, 0D)"
            )
    return Enrichment(_lookups(statistics, "n_rows", "demand_mean"), columns, helpers)


def compute_past_day_statistics(
    df: DataFrame, key_sets: Sequence[KeySet]
) -> KeyStatistics:
    """Compute each key's statistics over all prior days, for every day it occurs in ``df``.

    Rows with null demand do not contribute but still get an entry, so include the rows to encode.
    """
    prior_moments = moments.merge_moments_over(prior_days_window())
    summaries = [
        summarize_moments(
            by_day.select("day_no", *KEY_COLUMNS, *prior_moments).filter("n_rows > 0"),
            ["day_no"],
        )
        for by_day in compute_key_moment_parts(df, key_sets, ["day_no"])
    ]
    return KeyStatistics.from_summaries(summaries, key_sets, ["day_no"])


def build_area_backoff(train: DataFrame) -> Enrichment:
    """Build ``grain``, ``n_rows`` and ``demand_mean`` from a cell's finest area seen in train."""
    grains = (GEO, Q5, Q4, Q3, OVERALL)
    when_clauses = (
        f"WHEN {_lookup_column_name(area, 'n_rows')} > 0 THEN '{area.name}'"
        for area in grains[:-1]
    )
    columns = {"grain": f"CASE {' '.join(when_clauses)} ELSE 'global' END"}
    columns |= {
        field: coalesce_key_sets_sql(grains, field)
        for field in ("n_rows", "demand_mean")
    }
    statistics = KeyStatistics.fit(train, grains)
    return Enrichment(_lookups(statistics, "n_rows", "demand_mean"), columns)


def coalesce_key_sets_sql(
    key_sets: Sequence[KeySet], field: str = "demand_mean"
) -> str:
    """Return SQL for the first non-null ``field`` of ``key_sets``. Needs an encoding's lookups."""
    return f"coalesce({', '.join(_lookup_column_name(key_set, field) for key_set in key_sets)})"


def _lookups(statistics: KeyStatistics, *fields: str) -> list[Lookup]:
    field_pairs = [
        *product(statistics.key_sets, fields),
        *product(DEVIATION_KEY_SETS, ["demand_std"]),
    ]
    return statistics.lookups(
        {_lookup_column_name(*pair): pair for pair in field_pairs}
    )


def _lookup_column_name(key_set: KeySet, field: str) -> str:
    return f"_{key_set.name}_{field}"
