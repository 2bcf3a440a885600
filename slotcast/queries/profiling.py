"""Data profiling for the readings: row counts, completeness and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.frames import union_all
from slotcast.functions.attributes import area_prefixes
from slotcast.operators import profiles
from slotcast.operators.readings import prepare_readings
from slotcast.queries.data import read_prepared_train
from slotcast.sources.tables import read_table, get_table_path


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column, row and cell counts, slot range and null counts per table and day."""

    def profile_table(origin: str) -> DataFrame:
        raw_df = spark.read.parquet(get_table_path(data_dir, f"demand_{origin}"))
        daily_profile = profiles.profile_days(prepare_readings(raw_df))
        n_columns_expr = f"{len(raw_df.columns)} AS n_columns"
        return daily_profile.selectExpr(
            f"'{origin}' AS origin", "day_no", n_columns_expr, "* EXCEPT (day_no)"
        )

    return union_all(map(profile_table, ("train", "test")))


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the target distribution of the validation day with that of the training days."""
    return profiles.profile_holdout(read_table(spark, data_dir, "demand_train"))


def repeated_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate (cell, day, slot) keys, which lags must average, with their demand spread."""
    return profiles.find_duplicate_readings(read_prepared_train(spark, data_dir))


def slot_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slot gaps per cell and day, which make an n-row window span more than n slots."""
    return profiles.find_slot_gaps(read_prepared_train(spark, data_dir))


def demand_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate demand quantiles per district and hour, since means hide the skew."""
    train = read_prepared_train(spark, data_dir).withColumn(
        "q4", F.expr(area_prefixes()["q4"])
    )
    return profiles.compute_demand_quantiles(train, ["q4", "hour"])
