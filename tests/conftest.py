"""Spark session and test data fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pandas as pd
import pytest

from slotcast.session import build_session
from slotcast.sources.folders import Folder
from slotcast.sources.tables import get_table_path
from tests import made_up

# Query planning and compilation dominate runtime on tiny tables; these settings cut that overhead.
FAST_STARTUP_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", **FAST_STARTUP_SETTINGS}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_scale(spark):
    """A session with auto-broadcast disabled, so joins are salted and skewed groups are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def train(sample_dir) -> pd.DataFrame:
    """The sample training table, indexed by ``row_id``."""
    return (
        pd.read_parquet(get_table_path(sample_dir, "demand_train"))
        .set_index("row_id")
        .sort_index()
    )


@pytest.fixture(scope="session")
def cell_level(sample_dir, train) -> pd.Series:
    """The mean training demand of each sample test row's cell."""
    test_pdf = (
        pd.read_parquet(get_table_path(sample_dir, "demand_test"))
        .set_index("row_id")
        .sort_index()
    )
    return test_pdf.geohash.map(train.groupby("geohash").demand.mean())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """A temporary output path that does not exist yet."""
    return Folder(spark, str(tmp_path / "out"))
