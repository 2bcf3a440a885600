"""Join fitted statistics to rows. All skew handling for joins lives in this module.

Statistics are materialized before they are joined, so their size is known. A table within the
session's broadcast limit is broadcast. A larger one uses a shuffle join, with hot keys salted to
distribute their rows across tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import to_select_exprs, add_codegen_barrier, repartition_to_cores
from slotcast.operators.skew import SALT_COUNT_COLUMN, HotKeys, find_hot_keys, spread
from slotcast.session import broadcast_limit
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import write_to_folder

# Rough size of generated code, counting each projection as one step; see `add_codegen_barrier`.
_STEPS_PER_JOIN = 2
_STEPS_PER_METHOD = 24
# In a join, this many bytes of a stored table use about as much memory as one row.
_ROW_EQUIVALENT_BYTES = 64
# Comparing each row against this many entries is cheaper than an extra shuffle.
SMALL_LOOKUP_MAX_ENTRIES = 16


@dataclass(frozen=True)
class Lookup:
    """A stored lookup table with one row per key and all values in the ``entry`` column.

    ``keys`` maps each join key of the table to the SQL expression it must equal on the input row;
    a table without keys has at most one row. ``picks`` are SQL projections that extract values
    from ``entry`` right after the join, so wide entries never go through a later shuffle.
    They are null for rows that fail the SQL predicate ``only_if``.
    """

    table: DataFrame
    size_bytes: int
    keys: Mapping[str, str]
    picks: Mapping[str, str]
    only_if: str | None = None

    @classmethod
    def stored(
        cls, folder: Folder, keys: Mapping[str, str], picks: Mapping[str, str]
    ) -> Lookup:
        return cls(folder.read_table(), folder.size_bytes(), keys, picks)

    def row_key(self) -> tuple[str, ...]:
        """Return the left-side join key, cast to the table's types so both sides hash the same."""
        dtypes = dict(self.table.dtypes)
        return tuple(
            f"CAST({sql} AS {dtypes[column]})" for column, sql in self.keys.items()
        )


@dataclass(frozen=True)
class Enrichment:
    """New columns, defined as SQL over input columns, lookup projections and shared ``helpers``."""

    lookups: Sequence[Lookup]
    columns: Mapping[str, str]
    helpers: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class RowExpansion:
    """A transformation that replicates rows, for example once per fold.

    ``keys`` maps each SQL join key that differs between a row's copies to its small set of possible
    values. A lookup may use at most one of these keys.
    """

    make: Callable[[DataFrame], DataFrame]
    keys: Mapping[str, Sequence[object]]


_NO_EXPANSION = RowExpansion(lambda rows: rows, {})


def identity_key_map(*columns: str) -> dict[str, str]:
    """Build a key mapping for join columns that have the same name on both sides."""
    return {column: column for column in columns}


def enrich(
    rows: DataFrame,
    *enrichments: Enrichment,
    row_id: str = "row_id",
    copies: RowExpansion = _NO_EXPANSION,
) -> DataFrame:
    """Add the enrichments' columns to ``rows``, replacing existing columns of the same name.

    Rows are never dropped, and are replicated only by ``copies``. Salts are derived from the
    ``row_id`` column, so a retried task sends every row to the same partition.
    """
    limit = broadcast_limit(rows.sparkSession)
    small_lookups = []
    large_lookups = []
    overrides = {}
    for lookup in (
        lookup for enrichment in enrichments for lookup in enrichment.lookups
    ):
        projections = identity_key_map(*lookup.picks)
        if set(lookup.keys.values()) - set(copies.keys) and lookup.size_bytes > limit:
            variants, projections = _expand_lookup(lookup, copies)
            large_lookups += variants
        else:
            small_lookups.append(lookup)
        if lookup.only_if:
            projections = {
                name: f"if({lookup.only_if}, {sql}, NULL)"
                for name, sql in projections.items()
            }
        overrides |= {
            name: F.expr(sql) for name, sql in projections.items() if sql != name
        }

    # Run shuffle joins first, while the rows are still narrow and not yet replicated.
    joined = rows
    if large_lookups:
        lookups_by_key = _group_by_shuffle_key(large_lookups)
        hot_keys = find_hot_keys(rows, *lookups_by_key)
        for key, key_lookups in lookups_by_key.items():
            joined = _join_salted(joined, key, key_lookups, hot_keys, row_id)
    elif len(small_lookups) > 1:
        joined = repartition_to_cores(rows, row_id)
    joined = copies.make(joined)
    codegen_steps = 0
    for lookup in small_lookups:
        joined = _join_small(joined, lookup)
        codegen_steps += _STEPS_PER_JOIN + len(lookup.picks)
        if codegen_steps >= _STEPS_PER_METHOD:
            joined = add_codegen_barrier(joined)
            codegen_steps = 0

    helpers = {
        name: sql
        for enrichment in enrichments
        for name, sql in enrichment.helpers.items()
    }
    columns = {
        name: sql
        for enrichment in enrichments
        for name, sql in enrichment.columns.items()
    }
    if codegen_steps + len(columns) > _STEPS_PER_METHOD:
        joined = add_codegen_barrier(joined)
    passthrough_columns = [
        f"`{name}`" for name in copies.make(rows).columns if name not in columns
    ]
    joined = joined.withColumns(overrides) if overrides else joined
    return _select_in_batches(
        joined.selectExpr("*", *to_select_exprs(helpers)), passthrough_columns, columns
    )


def look_up(
    rows: DataFrame, table: DataFrame, keys: Mapping[str, str], row_id: str = "row_id"
) -> DataFrame:
    """Left-join the non-key columns of ``table``, which must have one row per key, to ``rows``."""
    value_columns = [name for name in table.columns if name not in keys]
    folder = write_to_folder(
        table.select(*keys, F.struct(*value_columns).alias("entry")), "lookup"
    )
    lookup = Lookup.stored(folder, keys, {"_found": "entry"})
    columns = {name: f"_found.{name}" for name in value_columns}
    return enrich(rows, Enrichment([lookup], columns), row_id=row_id)


def _select_in_batches(
    rows: DataFrame, kept: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Select ``kept`` and the SQL ``columns`` in batches small enough for the JVM to JIT-compile.

    Earlier batches use temporary aliases until the final select, so every expression is evaluated
    against the original input columns.
    """
    names, final_exprs = list(columns), dict(columns)
    n_batches = math.ceil(len(names) / _STEPS_PER_METHOD)
    for batch in range(1, n_batches):
        aliases = {name: f"_early_{name}" for name in names[batch::n_batches]}
        batch_exprs = to_select_exprs(
            {alias: columns[name] for name, alias in aliases.items()}
        )
        rows = add_codegen_barrier(rows.selectExpr("*", *batch_exprs))
        final_exprs = final_exprs | aliases
    return rows.selectExpr(*kept, *to_select_exprs(final_exprs))


def _expand_lookup(
    lookup: Lookup, copies: RowExpansion
) -> tuple[list[Lookup], dict[str, str]]:
    """Split a lookup by expansion key value so it can be joined before rows are replicated.

    Return the split lookups and the SQL expressions that select the right values for each copy.
    """
    column = next(
        (name for name, sql in lookup.keys.items() if sql in copies.keys), None
    )
    if column is None:
        return [lookup], identity_key_map(*lookup.picks)
    keys = dict(lookup.keys)
    values = copies.keys[expansion_key := keys.pop(column)]
    variants = []
    when_clauses = dict.fromkeys(lookup.picks, "")
    for index, value in enumerate(values):
        projections = {f"{name}_of_{index}": sql for name, sql in lookup.picks.items()}
        table = lookup.table.filter(f"{column} = {value}")
        size_bytes = lookup.size_bytes // len(values)
        variants.append(
            replace(
                lookup, table=table, size_bytes=size_bytes, keys=keys, picks=projections
            )
        )
        for name, alias in zip(lookup.picks, projections):
            when_clauses[name] += f" WHEN {value} THEN {alias}"
    return variants, {
        name: f"CASE {expansion_key}{clauses} END"
        for name, clauses in when_clauses.items()
    }


def _group_by_shuffle_key(
    lookups: Sequence[Lookup],
) -> dict[tuple[str, ...], list[Lookup]]:
    """Group lookups by shuffle key, with the groups that add the fewest columns first.

    Keys with the same leading column, such as (cell) and (cell, day), share a shuffle on that
    column as long as their remaining columns have low cardinality.
    """
    keys = [lookup.row_key() for lookup in lookups]
    groups = defaultdict(list)
    for lookup, key in zip(lookups, keys):
        if len(key) > 1 and any(other != key and other[0] == key[0] for other in keys):
            distinct_suffixes = lookup.table.select(*list(lookup.keys)[1:]).distinct()
            key = (
                key[:1]
                if distinct_suffixes.count() <= SMALL_LOOKUP_MAX_ENTRIES
                else key
            )
        groups[key].append(lookup)
    return dict(
        sorted(
            groups.items(),
            key=lambda group: sum(len(lookup.picks) for lookup in group[1]),
        )
    )


def _join_small(rows: DataFrame, lookup: Lookup) -> DataFrame:
    if lookup.keys:
        return _join_lookup(
            rows, F.broadcast(_alias_table_keys(lookup)), lookup, len(lookup.keys)
        )
    with_entry = rows.withColumn("entry", lookup.table.select("entry").scalar())
    return with_entry.selectExpr("* EXCEPT (entry)", *to_select_exprs(lookup.picks))


def _join_salted(
    rows: DataFrame,
    key: Sequence[str],
    lookups: Sequence[Lookup],
    hot: HotKeys,
    row_id: str,
) -> DataFrame:
    """Join lookups that share a shuffle key, replicating each hot key's entry once per salt."""
    estimated_rows = (
        hot.n_rows
        + sum(lookup.size_bytes for lookup in lookups) // _ROW_EQUIVALENT_BYTES
    )
    if not hot:
        rows = spread(rows, estimated_rows, key)
        for lookup in lookups:
            table = spread(
                _alias_table_keys(lookup),
                estimated_rows,
                _aliased_key_columns(lookup)[: len(key)],
            )
            rows = _join_lookup(rows, table, lookup, len(key))
        return rows
    salt = F.expr(f"int(pmod(xxhash64({row_id}), coalesce({SALT_COUNT_COLUMN}, 1)))")
    all_salts = F.expr(f"explode(sequence(0, coalesce({SALT_COUNT_COLUMN}, 1) - 1))")
    rows = spread(
        hot.mark(rows, key).withColumn("_salt", salt).drop(SALT_COUNT_COLUMN),
        estimated_rows,
        [*key, "_salt"],
    )
    for lookup in lookups:
        table_key = _aliased_key_columns(lookup)[: len(key)]
        with_salt_counts = hot.mark(_alias_table_keys(lookup), table_key)
        replicated = with_salt_counts.withColumn("_copy", all_salts).drop(
            SALT_COUNT_COLUMN
        )
        table = spread(replicated, estimated_rows, [*table_key, "_copy"])
        rows = _join_lookup(rows, table, lookup, len(key), "_copy = _salt").drop(
            "_copy"
        )
    return rows.drop("_salt")


def _join_lookup(
    rows: DataFrame,
    table: DataFrame,
    lookup: Lookup,
    n_equi_keys: int,
    *extra_conditions: str,
) -> DataFrame:
    """Left-join with equality on the first ``n_equi_keys`` key columns and ranges on the rest.

    The range predicates are equivalent to equality, but stop Spark from partitioning the rows by
    those columns, as it would for every equi-join key.
    """
    table_key = _aliased_key_columns(lookup)
    key_pairs = list(zip(table_key, lookup.row_key()))
    conditions = [f"{column} = {sql}" for column, sql in key_pairs[:n_equi_keys]]
    conditions += [
        f"{column} >= {sql} AND {column} <= {sql}"
        for column, sql in key_pairs[n_equi_keys:]
    ]
    joined = rows.join(
        table, F.expr(" AND ".join([*conditions, *extra_conditions])), "left"
    )
    return joined.selectExpr(
        f"* EXCEPT (entry, {', '.join(table_key)})", *to_select_exprs(lookup.picks)
    )


def _aliased_key_columns(lookup: Lookup) -> list[str]:
    return [f"_key_{column}" for column in lookup.keys]


def _alias_table_keys(lookup: Lookup) -> DataFrame:
    key_exprs = (
        f"{column} AS {alias}"
        for column, alias in zip(lookup.keys, _aliased_key_columns(lookup))
    )
    return lookup.table.selectExpr(*key_exprs, "entry")
