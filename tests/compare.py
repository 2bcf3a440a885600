"""Helpers for comparing Spark results with DuckDB results and with each other."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.sources.tables import TABLE_COLUMNS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point error."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            rtol = 1e-6 if actual_col.type == pa.float32() else 1e-9
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=rtol,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            utc_col = table[index].cast(pa.timestamp("us", "UTC"))
            table = table.set_column(index, field.name, utc_col)
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def compute_r2(demand, prediction) -> float:
    demand = np.asarray(demand)
    return 1 - np.mean((demand - np.asarray(prediction)) ** 2) / demand.var()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df) -> int:
    """Count the Parquet rows scanned to compute ``df``. Leaves AQE disabled on its session."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    replanned_df = df.select("*")
    replanned_df.collect()
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(index) for index in range(leaves.size())]
    scans = [node for node in nodes if node.nodeName().startswith("Scan parquet")]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
