"""Cell and time-of-day effects, fitted jointly with ridge regression."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import create_small_df, repartition_to_cores
from slotcast.functions.clock import SLOTS_PER_DAY
from slotcast.functions.numbers import to_log_target
from slotcast.operators.encoding import SMOOTHING_ROWS
from slotcast.sources.scratch import materialize

_EFFECTS_SCHEMA = "factor string, key_text string, n_rows bigint, fitted double"


def fit_joint_effects(train: DataFrame, penalty: float = SMOOTHING_ROWS) -> DataFrame:
    """Return the mean target plus the effect of each cell (factor 'geo') and each slot ('slot').

    The effects minimise the squared error of mean + cell effect + slot effect, with an L2 penalty
    weighted by ``penalty``. Given the slot effects, a cell's effect is its shrunken mean residual.
    Substituting that leaves 96 linear equations regardless of the number of cells, so the problem
    is solved exactly, without iterating, in two passes over per-cell totals.
    """
    cell_totals = materialize(
        train.groupBy("geohash", "slot")
        .agg(
            F.count("*").alias("n"),
            F.sum(to_log_target(F.col("demand"))).alias("total"),
        )
        .groupBy("geohash")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("total").alias("cell_total"),
            F.collect_list(F.struct("slot", "n", "total")).alias("slots"),
        ),
        "cell_totals",
    )
    mean, slot_counts, slot_effects = _solve_slot_effects(
        repartition_to_cores(cell_totals, "geohash"), penalty
    )

    effect_by_slot = F.lit(slot_effects.tolist())
    slot_contribution = F.aggregate(
        "slots", F.lit(0.0), lambda acc, x: acc + x["n"] * effect_by_slot[x["slot"]]
    )
    residual = F.col("cell_total") - F.col("n_rows") * mean - slot_contribution
    cell_effects_df = cell_totals.select(
        F.lit("geo").alias("factor"),
        F.col("geohash").alias("key_text"),
        "n_rows",
        (mean + residual / (F.col("n_rows") + penalty)).alias("fitted"),
    )
    slot_rows = [
        ("slot", str(slot), n, mean + slot_effects[slot])
        for slot, n in slot_counts.items()
    ]
    return cell_effects_df.unionByName(
        create_small_df(train.sparkSession, slot_rows, _EFFECTS_SCHEMA)
    )


def _solve_slot_effects(
    cell_totals: DataFrame, penalty: float
) -> tuple[float, dict[int, int], np.ndarray]:
    """Return the mean target, the row count of each observed slot, and all 96 slot effects."""
    all_slots_sql = f"sequence(0, {SLOTS_PER_DAY - 1})"
    counts = F.expr(
        f"transform({all_slots_sql}, s -> coalesce(try_element_at(by_slot, s), 0D))"
    )
    weight = F.col("n") / (F.col("n_rows") + penalty)
    slot_sums = (
        cell_totals.withColumn("by_slot", F.map_from_arrays("slots.slot", "slots.n"))
        .withColumn("counts", array_to_vector(counts))
        .select("n_rows", "cell_total", "counts", F.inline("slots"))
        .groupBy("slot")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.sum(weight * F.col("cell_total")).alias("cell_total"),
            Summarizer.sum(F.col("counts"), weight).alias("shared"),
        )
        .collect()
    )
    mean = sum(row.total for row in slot_sums) / max(sum(row.n for row in slot_sums), 1)
    matrix = float(penalty) * np.eye(SLOTS_PER_DAY)
    rhs = np.zeros(SLOTS_PER_DAY)
    for row in slot_sums:
        cross_terms = row.shared.toArray()
        matrix[row.slot] -= cross_terms
        matrix[row.slot, row.slot] += row.n
        rhs[row.slot] = row.total - row.cell_total - mean * (row.n - cross_terms.sum())
    return mean, {row.slot: row.n for row in slot_sums}, np.linalg.solve(matrix, rhs)
