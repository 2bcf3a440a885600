"""The input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Schema of a row to forecast: a reading without the demand column.
TEST_COLUMNS = {
    "row_id": "bigint",
    "geohash": "string",
    "day_no": "bigint",
    "time_text": "string",
    "road_type": "string",
    "lanes": "double",
    "large_vehicles": "string",
    "landmarks": "string",
    "temperature": "double",
    "weather": "string",
}
TRAIN_COLUMNS = {**TEST_COLUMNS, "demand": "double"}

# Maps each reading column to its CSV header name.
CSV_NAMES = {
    "row_id": "Index",
    "geohash": "geohash",
    "day_no": "day",
    "time_text": "timestamp",
    "road_type": "RoadType",
    "lanes": "NumberofLanes",
    "large_vehicles": "LargeVehicles",
    "landmarks": "Landmarks",
    "temperature": "Temperature",
    "weather": "Weather",
    "demand": "demand",
}

TABLE_COLUMNS = {
    "demand_train": TRAIN_COLUMNS,
    "demand_test": TEST_COLUMNS,
    "demand_feed": {"message_id": "bigint", "sent_at": "timestamp", **TRAIN_COLUMNS},
    "demand_actuals": {"row_id": "bigint", "demand": "double"},
    "csv_files": {"file_id": "bigint", "file_kind": "string", "csv_text": "string"},
    "past_rows": {
        "past_id": "bigint",
        "split_name": "string",
        "geohash": "string",
        "day_no": "bigint",
        "time_text": "string",
        "road_type": "string",
        "weather": "string",
        "demand": "double",
    },
    "past_scores": {
        "past_id": "bigint",
        "model_name": "string",
        "fold_no": "bigint",
        "log_score": "double",
    },
    "past_submissions": {
        "entry_name": "string",
        "past_id": "bigint",
        "demand": "double",
    },
}


def build_schema_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or a folder) with its declared schema."""
    return spark.read.schema(build_schema_ddl(TABLE_COLUMNS[name])).parquet(
        get_table_path(data_dir, name)
    )
