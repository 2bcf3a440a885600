"""Previous-day lags that reject duplicate lag keys instead of deduplicating or averaging them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.errors import DataCheckError
from slotcast.operators.lags import PREVIOUS_DAY_OFFSETS
from slotcast.operators.lookups import Enrichment, Lookup, enrich
from slotcast.operators.packing import pack, unpack_sql
from slotcast.operators.readings import POSITION_COLUMNS
from slotcast.sources.folders import Folder
from slotcast.sources.scratch import write_to_folder

LAG_COLUMNS = tuple(f"lag_{offset}" for offset in PREVIOUS_DAY_OFFSETS)
IS_REFUSED_SQL = "status = 'refused'"


@dataclass(frozen=True)
class StrictLags:
    """A lookup table of the reading count and demand per slot, for each cell and day in train."""

    folder: Folder

    @classmethod
    def fit(cls, train: DataFrame, folder: Folder | None = None) -> StrictLags:
        by_position = train.groupBy(*POSITION_COLUMNS)
        counts_df = by_position.agg(
            F.count("*").alias("n"), F.min("demand").alias("lag")
        )
        packed_df = pack(counts_df, ["geohash", "day_no"], "slot", ["n", "lag"])
        return cls(write_to_folder(packed_df, "matches", folder=folder))

    def review(self, df: DataFrame) -> DataFrame:
        """Add ``status``, ``n_repeated``, ``max_matches``, ``repeated_slot`` and `LAG_COLUMNS`.

        If any offset matches multiple readings, the status is 'refused' and all lags are null.
        Otherwise it is 'ok', and each lag is the matching reading's demand, or null if unmatched.
        """
        lookup_exprs = {}
        for k in PREVIOUS_DAY_OFFSETS:
            lookup_exprs[f"_n_{k}"] = f"coalesce({unpack_sql(f'slot - {k}', 'n')}, 0)"
            lookup_exprs[f"_lag_{k}"] = unpack_sql(f"slot - {k}", "lag")

        def format_per_offset(template: str, separator: str = ", ") -> str:
            return separator.join(template.format(k=k) for k in PREVIOUS_DAY_OFFSETS)

        columns = {
            "status": "if(_most > 1, 'refused', 'ok')",
            "n_repeated": format_per_offset("int(_n_{k} > 1)", " + "),
            "max_matches": "_most",
            "repeated_slot": f"coalesce({format_per_offset('if(_n_{k} > 1, slot - {k}, NULL)')})",
            **{name: f"if(_most > 1, NULL, _{name})" for name in LAG_COLUMNS},
        }
        lookup = Lookup.stored(
            self.folder, {"geohash": "geohash", "day_no": "day_no - 1"}, lookup_exprs
        )
        helper_columns = {"_most": f"greatest({format_per_offset('_n_{k}')})"}
        return enrich(df, Enrichment([lookup], columns, helper_columns))

    def look_up(self, df: DataFrame) -> DataFrame:
        """Run `review` and eagerly raise `DataCheckError` if any row is rejected.

        Duplicate keys in train are allowed as long as no row matches them.
        """
        validated_df = self.review(df)
        rejected_row = (
            validated_df.filter(IS_REFUSED_SQL)
            .select("geohash", "day_no", "repeated_slot")
            .first()
        )
        if rejected_row:
            key = f"geohash {rejected_row.geohash!r}, day {rejected_row.day_no - 1}"
            raise DataCheckError(
                f"a lag key repeats in train: {key}, slot {rejected_row.repeated_slot}"
            )
        return validated_df

    def sort_out(self, df: DataFrame, folder: Folder) -> DataFrame:
        """Publish the ``quarantine`` and ``lags`` tables to ``folder`` and return their union."""

        def write_tables(staging: Folder) -> None:
            validated_df = write_to_folder(self.review(df), "reviewed").read_table()
            (staging / "quarantine").write_table(validated_df.filter(IS_REFUSED_SQL))
            accepted_df = validated_df.filter(f"NOT {IS_REFUSED_SQL}").select(
                *df.columns
            )
            (staging / "lags").write_table(self.look_up(accepted_df))

        published = folder.publish(write_tables)
        return (
            (published / "lags")
            .read_table()
            .unionByName((published / "quarantine").read_table())
        )
