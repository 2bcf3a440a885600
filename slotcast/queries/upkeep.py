"""Incremental updates to stored tables. Each job creates its own table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.readings import latest_day
from slotcast.plans.history import ReadingHistory
from slotcast.plans.upkeep import EncodedTable, LagTable, StatisticsTable, TrainTable
from slotcast.queries.data import ROW_KEY, get_output_folder, read_train_and_test
from slotcast.sources.tables import TRAIN_COLUMNS, read_table


def train_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's late readings and corrections into train and return each row's outcome."""
    merged = _create_train_table(spark, data_dir).merge(
        read_table(spark, data_dir, "demand_feed")
    )
    return merged.read().select(*TRAIN_COLUMNS, "outcome", "message_id")


def reading_history(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Return every version of each reading (SCD Type 2), with validity period and previous demand.

    The feed is applied in ``n_batches`` batches that cover equal time intervals.
    """
    history = ReadingHistory(get_output_folder(spark, "history"))
    history.create(read_table(spark, data_dir, "demand_train"))
    feed = read_table(spark, data_dir, "demand_feed")
    sent_epoch = F.unix_seconds("sent_at")
    min_epoch, max_epoch = feed.agg(F.min(sent_epoch), F.max(sent_epoch)).first()
    if min_epoch is not None:
        batch_seconds = (max_epoch - min_epoch) // n_batches + 1
        for start in range(min_epoch, max_epoch + 1, batch_seconds):
            history.absorb(
                feed.filter(sent_epoch.between(start, start + batch_seconds - 1))
            )
    version_columns = ("version_no", "message_id", "valid_from", "valid_to")
    value_columns = ("geohash", "day_no", "time_text", "demand", "previous_demand")
    return history.read().select("row_id", *version_columns, *value_columns)


def encode_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set without the last train day, then refresh incrementally from that day."""
    train, test = read_train_and_test(spark, data_dir)
    is_latest_day = F.col("day_no") == latest_day(train)
    encoded_table = EncodedTable(get_output_folder(spark, "encoded")).create(
        test, train.filter(~is_latest_day)
    )
    stale_df = encoded_table.read().selectExpr("row_id", "geo_mean AS old_geo_mean")
    refreshed_df = encoded_table.add_readings(train.filter(is_latest_day)).read()
    return refreshed_df.select("row_id", "geo_mean", "slot_mean", "geo_slot_mean").join(
        stale_df, "row_id"
    )


def encode_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-key statistics after backfilling the feed's late readings and corrections."""
    stats_table = StatisticsTable(
        get_output_folder(spark, "statistics"), _create_train_table(spark, data_dir)
    )
    stats_table.create().train.merge(read_table(spark, data_dir, "demand_feed"))
    stats_table.backfill()
    return stats_table.read()


def lag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill previous-day lags from the feed and return affected rows with old and new values."""
    lag_table = LagTable(
        get_output_folder(spark, "lags"), _create_train_table(spark, data_dir)
    )
    lag_table.create(read_table(spark, data_dir, "demand_test"))
    lag_table.train.merge(read_table(spark, data_dir, "demand_feed"))
    return lag_table.backfill().selectExpr(
        *ROW_KEY, "uncorrected_lag AS old_lag", "lag AS new_lag"
    )


def _create_train_table(spark: SparkSession, data_dir: str) -> TrainTable:
    train = read_table(spark, data_dir, "demand_train")
    return TrainTable(get_output_folder(spark, "train")).create(train)
