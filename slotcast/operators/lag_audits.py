"""Audit the lag schemes for target leakage, missing matches and duplicate matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.frames import create_small_df, union_all
from slotcast.operators.lags import REFERENCE_DAY, PreviousDayHistory
from slotcast.operators.lookups import Enrichment, Lookup, enrich, identity_key_map
from slotcast.operators.readings import POSITION_COLUMNS, union_with_origin
from slotcast.sources.scratch import write_to_folder


def audit_lag_leakage(
    train: DataFrame, test: DataFrame, reference_day: int = REFERENCE_DAY
) -> DataFrame:
    """Count rows that match their own demand, a later day or nothing, per scheme, origin and day.

    Rows at the same position have the same outcome, so the audit runs on positions. A window over
    each cell and slot, with one row per day, finds the days on which train has readings there.
    """
    slot_window = Window.partitionBy("geohash", "slot").orderBy("day_no")
    all_days_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    train_day = F.expr("if(train_rows > 0, day_no, NULL)")
    train_summary = train.selectExpr(
        f"struct(max(day_no) AS latest, bool_or(day_no = {reference_day - 1}) AS has_eve)"
    )
    conditions = {
        "on_reference": train_day == reference_day,
        "on_eve": train_day == reference_day - 1,
        "off_reference": train_day != reference_day,
        "after_reference": train_day > reference_day,
        "on_latest": train_day == F.col("train.latest"),
    }
    flags = {
        name: F.count_if(condition).over(all_days_window) > 0
        for name, condition in conditions.items()
    }
    flags["yesterday"] = (
        F.lag(train_day).over(slot_window).eqNullSafe(F.col("day_no") - 1)
    )
    positions = _count_positions(train, test).withColumn(
        "train", train_summary.scalar()
    )

    # SQL predicates per scheme: (a train row matches itself, a match is on a later day, any match).
    is_reference = f"day_no = {reference_day}"
    reference_is_later = f"on_reference AND day_no < {reference_day}"
    schemes = {
        "reference_day": (is_reference, reference_is_later, "on_reference"),
        "latest_day": (
            "day_no = train.latest",
            "on_latest AND day_no < train.latest",
            "on_latest",
        ),
        "previous_day": ("false", "false", "yesterday"),
        "row_day": (
            "false",
            f"if({is_reference}, after_reference AND NOT train.has_eve, {reference_is_later})",
            f"if({is_reference}, if(train.has_eve, on_eve, off_reference), on_reference)",
        ),
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(predicates)}" for name, predicates in schemes.items()
    )
    return (
        positions.withColumns(flags)
        .selectExpr(
            "*", "stack(2, 'train', train_rows, 'test', test_rows) AS (origin, n)"
        )
        .filter("n > 0")
        .selectExpr(
            "*",
            f"stack({len(schemes)}, {stack_args}) AS (scheme, own, future, matched)",
        )
        .groupBy("scheme", "origin", "day_no")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(own AND origin = 'train', n, 0)) AS n_own"),
            F.expr("sum(if(future, n, 0)) AS n_future"),
            F.expr("sum(if(matched, 0, n)) AS n_unmatched"),
        )
    )


def match_previous_day(train: DataFrame, test: DataFrame) -> DataFrame:
    """Join each test position to the previous day's train readings for the same cell and slot.

    Test rows are counted per position before the join, so a train reading appears at most once. An
    unmatched position produces one row with null source columns.
    """
    shifted_train = train.selectExpr(
        "row_id", "geohash", "day_no + 1 AS day_no", "slot", "demand"
    )
    position_counts = _count_positions(shifted_train, test).filter("test_rows > 0")
    entries = position_counts.selectExpr(
        *POSITION_COLUMNS, "struct(test_rows, train_rows AS n_matches) AS entry"
    )
    lookup = Lookup.stored(
        write_to_folder(entries, "positions"),
        identity_key_map(*POSITION_COLUMNS),
        {"_found": "entry"},
    )

    matched_df = (
        enrich(shifted_train, Enrichment([lookup], {"entry": "_found"}))
        .filter("entry IS NOT NULL")
        .selectExpr(
            *POSITION_COLUMNS,
            "row_id AS source_row_id",
            "demand AS source_demand",
            "entry.*",
        )
    )
    unmatched_df = lookup.table.filter("entry.n_matches = 0").select(
        *POSITION_COLUMNS, "entry.*"
    )
    return union_all([matched_df, unmatched_df])


def compute_offset_correlations(
    train: DataFrame, offsets: Sequence[int] = range(17)
) -> DataFrame:
    """Compute the previous-day lag's coverage and correlation with demand for each slot offset.

    Every offset gets a row. The correlation is null if no rows match or either side is constant.
    """
    history = PreviousDayHistory.fit(train, fallbacks=False, rolling=False)
    lagged_df = enrich(train, history.unfilled_lags(offsets))
    stack_args = ", ".join(f"{offset}, lag_{offset}" for offset in offsets)
    pairs = lagged_df.selectExpr(
        "demand", f"stack({len(offsets)}, {stack_args}) AS (slot_offset, lag)"
    )
    correlation_sql = (
        "try_divide(covar_pop(demand, lag), stddev_pop(demand) * stddev_pop(lag))"
    )
    offsets_df = create_small_df(train.sparkSession, zip(offsets), "slot_offset int")
    n_train = train.selectExpr("greatest(count(*), 1)").scalar()
    return (
        union_all([pairs.filter("lag IS NOT NULL"), offsets_df])
        .groupBy("slot_offset")
        .agg(
            F.count("lag").alias("n_rows"), F.expr(correlation_sql).alias("correlation")
        )
        .withColumn("coverage", F.col("n_rows") / n_train)
    )


def _count_positions(train: DataFrame, test: DataFrame) -> DataFrame:
    counts = [
        F.expr(f"count_if(origin = '{name}') AS {name}_rows")
        for name in ("train", "test")
    ]
    return union_with_origin(train, test).groupBy(*POSITION_COLUMNS).agg(*counts)
