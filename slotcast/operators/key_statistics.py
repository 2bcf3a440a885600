"""Compute demand statistics for multiple key sets and store them as lookup tables.

A *scope* is a list of extra grouping columns, such as a fold or a day, that separates multiple
fits within one table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotcast.frames import union_all
from slotcast.functions import moments
from slotcast.operators.key_sets import GEO, KeySet
from slotcast.operators.lookups import Lookup, identity_key_map
from slotcast.operators.packing import pack, unpack_sql
from slotcast.operators.skew import aggregate_within_key
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import write_to_folder

KEY_COLUMNS = ("key_set", "key_text", "key_number")
STATISTIC_FIELDS = ("n_rows", "demand_mean", "demand_std")
COMPLETE_KEY_SQL = "key_text IS NOT NULL AND key_number IS NOT NULL"


def aggregate_by_key(
    readings: DataFrame,
    key_sets: Sequence[KeySet],
    agg_exprs: Sequence[Column],
    merge_exprs: Sequence[Column],
    scope: Sequence[str] = (),
) -> list[DataFrame]:
    """Compute ``agg_exprs`` per `KEY_COLUMNS`, combining partial results with ``merge_exprs``.

    Readings are pre-aggregated at two fine grains, so only those much smaller results are expanded
    per key set. Cell-level keys, which are nearly all keys, are returned as a separate DataFrame.
    It is partitioned by cell, so further work per key or per cell needs no shuffle.
    """

    def pre_aggregate(group: Sequence[KeySet]) -> DataFrame:
        grain = sorted({column for key_set in group for column in key_set.columns})
        return readings.groupBy(*grain, *scope).agg(*agg_exprs)

    def stack_keys(df: DataFrame, group: Sequence[KeySet]) -> DataFrame:
        stack_args = ", ".join(
            f"'{ks.name}', {ks.text_sql}, {ks.number_sql}" for ks in group
        )
        return df.selectExpr(
            "*", f"stack({len(group)}, {stack_args}) AS ({', '.join(KEY_COLUMNS)})"
        )

    geo_sets = [key_set for key_set in key_sets if "geohash" in key_set.columns]
    cell_sets = [key_set for key_set in geo_sets if key_set.text == GEO.text]
    area_sets = [
        key_set
        for key_set in geo_sets
        if key_set not in cell_sets and not key_set.number
    ]
    other_sets = [
        key_set for key_set in key_sets if key_set not in cell_sets + area_sets
    ]

    parts = []
    coarse_parts = (
        [stack_keys(pre_aggregate(other_sets), other_sets)] if other_sets else []
    )
    if cell_sets:
        subkeys = sorted(
            {column for key_set in cell_sets for column in key_set.columns}
            - {"geohash"}
        )
        geocoded_df = readings.filter("geohash IS NOT NULL")
        cell_aggs = aggregate_within_key(
            geocoded_df, ["geohash"], [*subkeys, *scope], agg_exprs
        )
        parts.append(
            stack_keys(cell_aggs, cell_sets).withColumn("key_text", F.col("geohash"))
        )
    if area_sets:
        totals = (
            cell_aggs.groupBy("geohash", *scope).agg(*merge_exprs)
            if cell_sets
            else pre_aggregate(area_sets)
        )
        coarse_parts.append(stack_keys(totals, area_sets))
    if coarse_parts:
        parts.append(union_all(coarse_parts))
    return [part.groupBy(*scope, *KEY_COLUMNS).agg(*merge_exprs) for part in parts]


def compute_key_moment_parts(
    readings: DataFrame, key_sets: Sequence[KeySet], scope: Sequence[str] = ()
) -> list[DataFrame]:
    """Like `compute_key_moments`, but return the parts from `aggregate_by_key` without a union."""
    return aggregate_by_key(
        readings, key_sets, moments.aggregate_moments(), moments.merged(), scope
    )


def compute_key_moments(
    readings: DataFrame, key_sets: Sequence[KeySet], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute the demand moments of every observed key, including keys with a null component."""
    return union_all(compute_key_moment_parts(readings, key_sets, scope))


def merge_moments(partial_moments: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Merge rows from `compute_key_moments` that have the same scope and key."""
    return partial_moments.groupBy(*scope, *KEY_COLUMNS).agg(*moments.merged())


def summarize_moments(moments_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the count, sum, mean and sample standard deviation of each fully non-null key."""
    return moments_df.filter(COMPLETE_KEY_SQL).select(
        *scope,
        *KEY_COLUMNS,
        "n_rows",
        "demand_sum",
        moments.mean().alias("demand_mean"),
        moments.sample_std().alias("demand_std"),
    )


def key_day_window() -> WindowSpec:
    """Return a per-key window ordered by day, for moments with one row per key and day."""
    return Window.partitionBy("key_text", "key_number", "key_set").orderBy("day_no")


def prior_days_window() -> WindowSpec:
    return key_day_window().rowsBetween(Window.unboundedPreceding, -1)


def sum_over_prior_days(column: str) -> Column:
    return F.sum(column).over(prior_days_window())


@dataclass(frozen=True)
class KeyStatistics:
    """Stored statistics, laid out so that key sets with the same text component share one join.

    A numeric component derived from the slot has at most 96 values, so such keys are packed into
    one entry per text value. A cell's entry covers all four cell-level key sets and holds at most
    1 + 96 + 24 + 2 items, regardless of how many readings the cell has.
    """

    folder: Folder
    key_sets: Sequence[KeySet]
    scope: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        key_sets: Sequence[KeySet],
        scope: Sequence[str] = (),
        folder: Folder | None = None,
    ) -> KeyStatistics:
        parts = [
            summarize_moments(part, scope)
            for part in compute_key_moment_parts(readings, key_sets, scope)
        ]
        return cls.from_summaries(parts, key_sets, scope, folder)

    @classmethod
    def pooled(
        cls,
        readings: DataFrame,
        key_sets: Sequence[KeySet],
        part: str,
        scope: str,
        serves: Column,
    ) -> KeyStatistics:
        """Fit on overlapping sources, such as the training sets of several folds.

        The column ``part`` splits the readings into disjoint subsets, and ``serves`` is an array of
        the ``scope`` values whose source includes each subset. Readings are aggregated once; only
        their moments are replicated.
        """
        summaries = [
            summarize_moments(
                merge_moments(moments_df.withColumn(scope, F.explode(serves)), [scope]),
                [scope],
            )
            for moments_df in compute_key_moment_parts(readings, key_sets, [part])
        ]
        return cls.from_summaries(summaries, key_sets, [scope])

    @classmethod
    def from_summaries(
        cls,
        summaries: Sequence[DataFrame],
        key_sets: Sequence[KeySet],
        scope: Sequence[str] = (),
        folder: Folder | None = None,
    ) -> KeyStatistics:
        """Pack and store the statistics for ``key_sets`` from `summarize_moments` results.

        Key sets that share an entry must come from the same summary DataFrame.
        """
        when_clauses = []
        for family in _group_key_sets(key_sets):
            for key_set in family:
                offset_sql, number_sql = (
                    ("key_number", "0D")
                    if _is_packable(key_set)
                    else ("0", "key_number")
                )
                when_clauses.append(
                    f"WHEN '{key_set.name}' THEN struct('{family[0].name}' AS family,"
                    f" {number_sql} AS key_number, {_position_sql(family, key_set, offset_sql)} AS item)"
                )
        location = F.expr(f"CASE key_set {' '.join(when_clauses)} END")
        is_requested = F.col("key_set").isin([key_set.name for key_set in key_sets])
        keys = ["key_text", "place.key_number", *scope, "place.family"]
        packed_df = union_all(
            pack(
                summary.filter(is_requested).withColumn("place", location),
                keys,
                "place.item",
                STATISTIC_FIELDS,
            )
            for summary in summaries
        )
        return cls(
            write_to_folder(packed_df, "statistics", ["family"], folder),
            key_sets,
            scope,
        )

    def lookups(self, outputs: Mapping[str, tuple[KeySet, str]]) -> list[Lookup]:
        """Build the lookups for the requested output columns.

        ``outputs`` maps each column name to a key set and one of the `STATISTIC_FIELDS`. All
        statistics are null for a row whose key is unseen.
        """
        table = self.folder.read_table()
        lookups = []
        for family in _group_key_sets(self.key_sets):
            first = family[0]
            join_keys = {"key_text": first.text_sql} if first.text else {}
            if not _is_packable(first):
                join_keys["key_number"] = first.number_sql
            join_keys |= identity_key_map(*self.scope)
            projections = {}
            for name, (key_set, field) in outputs.items():
                if key_set in family:
                    offset_sql = key_set.number_sql if _is_packable(key_set) else "0"
                    projections[name] = unpack_sql(
                        _position_sql(family, key_set, offset_sql), field
                    )
            size_bytes = (self.folder / f"family={first.name}").size_bytes()
            lookups.append(
                Lookup(
                    table.filter(f"family = '{first.name}'"),
                    size_bytes,
                    join_keys,
                    projections,
                )
            )
        return lookups


def _is_packable(key_set: KeySet) -> bool:
    return key_set.number is None or key_set.number.n_values is not None


def _group_key_sets(key_sets: Sequence[KeySet]) -> list[list[KeySet]]:
    """Group key sets into families that share a packed entry."""
    families = defaultdict(list)
    for key_set in key_sets:
        families[key_set.text if _is_packable(key_set) else key_set].append(key_set)
    return list(families.values())


def _position_sql(family: Sequence[KeySet], key_set: KeySet, offset_sql: str) -> str:
    """Return SQL for a key's position in its entry, after all positions of preceding key sets."""
    preceding = family[: family.index(key_set)]
    return f"int({sum(ks.number.n_values if ks.number else 1 for ks in preceding)} + {offset_sql})"
