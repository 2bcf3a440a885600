"""Imputation of missing attributes from training modes and medians, finest grain first."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.frames import fits_one_task, union_all, repartition_to_cores
from slotcast.functions.attributes import missing_flags
from slotcast.operators.lookups import Enrichment, Lookup, identity_key_map
from slotcast.operators.order_statistics import (
    group_median,
    group_median_approx,
    group_mode,
)
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import write_to_folder

# The grains at which each attribute's mode or median is computed.
MODE_GRAINS = {"road_type": ("geo", "global"), "weather": ("geo", "global")}
MEDIAN_GRAINS = {"temperature": ("geo_hour", "geo", "global"), "lanes": ("global",)}
ATTRIBUTES = (*MODE_GRAINS, *MEDIAN_GRAINS)

# Fallback categories for when the training data provides no mode.
DEFAULT_CATEGORIES = {"road_type": "Residential", "weather": "Sunny"}

# With at most this many distinct values in a column, no group's value counts need to be split.
LOW_CARDINALITY_THRESHOLD = 10_000

_LABEL_COLUMNS = ("attribute", "grain", "geohash", "hour")
# Sorting is fastest with the highest-cardinality column first.
_GROUP_COLUMNS = ("geohash", "hour", "grain", "attribute")
_GRAIN_KEYS = {"geo_hour": "geohash, hour", "geo": "geohash, -1", "global": "'', -1"}


def typical_values(
    train: DataFrame, attributes: Sequence[str] = ATTRIBUTES, exact: bool = True
) -> DataFrame:
    """Compute ``mode_value`` or ``median_value`` per attribute, grain and group that has values.

    ``geohash`` is '' and ``hour`` is -1 where the grain does not use them.
    """
    categorical_grains = {
        name: MODE_GRAINS[name] for name in attributes if name in MODE_GRAINS
    }
    numeric_grains = {
        name: MEDIAN_GRAINS[name] for name in attributes if name not in MODE_GRAINS
    }
    dfs = []
    if categorical_grains:
        modes = group_mode(
            _stack_grains(train, categorical_grains), _GROUP_COLUMNS, "value"
        )
        dfs.append(modes.withColumn("median_value", F.lit(None).cast("double")))
    if numeric_grains:
        stacked_df = _stack_grains(train, numeric_grains)
        if exact:
            medians = group_median(
                stacked_df,
                _GROUP_COLUMNS,
                "value",
                _is_low_cardinality(train, numeric_grains),
            )
        else:
            medians = group_median_approx(stacked_df, _GROUP_COLUMNS, "value")
        dfs.append(medians.withColumn("mode_value", F.lit(None).cast("string")))
    return union_all(dfs).select(
        *_LABEL_COLUMNS, "mode_value", "median_value", "n_values"
    )


@dataclass(frozen=True)
class Imputer:
    """Persisted `typical_values`, one row per cell plus a global row, so imputing is one join."""

    folder: Folder

    @classmethod
    def fit(cls, train: DataFrame, folder: Folder | None = None) -> Imputer:
        return cls.from_values(typical_values(train), folder)

    @classmethod
    def from_values(cls, values: DataFrame, folder: Folder | None = None) -> Imputer:
        """Pack a `typical_values` table into one struct per cell, with up to 24 hourly medians."""
        entry = F.expr("""
            struct(
                max(mode_value) FILTER (WHERE attribute = 'road_type') AS road_type,
                max(mode_value) FILTER (WHERE attribute = 'weather') AS weather,
                max(median_value) FILTER (WHERE attribute = 'lanes') AS lanes,
                max(median_value) FILTER (WHERE attribute = 'temperature' AND hour < 0)
                    AS temperature,
                map_from_entries(collect_list(struct(hour, median_value)) FILTER (WHERE hour >= 0))
                    AS temperature_by_hour
            ) AS entry
        """)
        level = F.expr("if(grain = 'global', 'global', 'geo') AS level")
        return cls(
            write_to_folder(
                values.groupBy(level, "geohash").agg(entry), "fills", ["level"], folder
            )
        )

    def fixed_defaults(self) -> Enrichment:
        """Impute temperature, and impute categories from the cell's mode or else a fixed default.

        Lanes are left unchanged. Also adds the ``missing_`` flags and ``temperature_from``.
        """
        imputed = {
            name: f"coalesce({name}, _geo_{name}, '{default}')"
            for name, default in DEFAULT_CATEGORIES.items()
        }
        return Enrichment(self._lookups(), imputed | _temperature() | missing_flags())

    def global_defaults(self) -> Enrichment:
        """Like `fixed_defaults`, but try the global mode before the default, and impute lanes."""
        imputed = {
            name: f"coalesce({name}, _geo_{name}, _global_{name}, '{default}')"
            for name, default in DEFAULT_CATEGORIES.items()
        }
        imputed["lanes"] = "coalesce(lanes, _global_lanes)"
        return Enrichment(self._lookups(), imputed | _temperature() | missing_flags())

    def _lookups(self) -> list[Lookup]:
        table = self.folder.read_table()

        def build_lookup(
            level: str, join_keys: Mapping[str, str], **columns: str
        ) -> Lookup:
            columns |= {f"_{level}_{name}": f"entry.{name}" for name in ATTRIBUTES}
            size_bytes = (self.folder / f"level={level}").size_bytes()
            return Lookup(
                table.filter(f"level = '{level}'"), size_bytes, join_keys, columns
            )

        hourly_sql = "if(temperature IS NULL, try_element_at(entry.temperature_by_hour, hour), NULL)"
        return [
            build_lookup(
                "geo", identity_key_map("geohash"), _geo_hour_temperature=hourly_sql
            ),
            build_lookup("global", {}),
        ]


def _temperature() -> dict[str, str]:
    """Return SQL that imputes temperature from the cell-hour, cell or global median, in order."""
    medians = ", ".join(
        f"_{grain}_temperature" for grain in MEDIAN_GRAINS["temperature"]
    )
    source_sql = """
        CASE WHEN temperature IS NOT NULL THEN 'given'
             WHEN _geo_hour_temperature IS NOT NULL THEN 'geo_hour'
             WHEN _geo_temperature IS NOT NULL THEN 'geo'
             ELSE 'global' END
    """
    return {
        "temperature": f"coalesce(temperature, {medians})",
        "temperature_from": source_sql,
    }


def _stack_grains(train: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Unpivot to one row per reading, attribute and grain, so one aggregation covers them all."""
    row_exprs = [
        f"'{attribute}', '{grain}', {_GRAIN_KEYS[grain]}, {attribute}"
        for attribute in grains
        for grain in grains[attribute]
    ]
    aliases = ", ".join([*_LABEL_COLUMNS, "value"])
    return repartition_to_cores(train).selectExpr(
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({aliases})"
    )


def _is_low_cardinality(train: DataFrame, columns: Sequence[str]) -> bool:
    if fits_one_task(train):
        return True
    return (
        max(train.agg(*map(F.approx_count_distinct, columns)).first())
        <= LOW_CARDINALITY_THRESHOLD
    )
