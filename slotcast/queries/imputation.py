"""Jobs that impute missing attributes. Imputers are fitted only on observed train values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.attributes import missing_flags
from slotcast.operators.imputation import Imputer, typical_values
from slotcast.operators.lookups import enrich
from slotcast.queries.data import ROW_KEY, read_prepared_rows, read_prepared_train
from slotcast.sources.scratch import materialize


def imputation_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the imputation modes and exact medians, so later batches need not refit."""
    return materialize(
        typical_values(read_prepared_train(spark, data_dir)), "typical_values"
    )


def impute_fixed_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute road type, weather and temperature per cell, falling back to default categories."""
    imputer = Imputer.fit(read_prepared_train(spark, data_dir))
    imputed_df = enrich(read_prepared_rows(spark, data_dir), imputer.fixed_defaults())
    return imputed_df.select(
        *ROW_KEY, "road_type", "weather", "temperature", "temperature_from"
    )


def impute_global_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all four attributes from per-cell or global train values, and flag missing values."""
    imputer = Imputer.fit(read_prepared_train(spark, data_dir))
    imputed_df = enrich(read_prepared_rows(spark, data_dir), imputer.global_defaults())
    return imputed_df.select(
        *ROW_KEY, "road_type", "weather", "lanes", "temperature", *missing_flags()
    )


def impute_temperature_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute temperature with approximate medians, which need one shuffle and no sort."""
    medians_df = typical_values(
        read_prepared_train(spark, data_dir), ["temperature"], exact=False
    )
    imputed_df = enrich(
        read_prepared_rows(spark, data_dir),
        Imputer.from_values(medians_df).fixed_defaults(),
    )
    return imputed_df.select(*ROW_KEY, "temperature", "temperature_from")
