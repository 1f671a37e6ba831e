"""Shared fixtures for the Spark session, test datasets and a per-test warehouse."""

from __future__ import annotations

import os
import uuid

import pytest

from tallyhouse.operators.skew import GROUP_LIMIT_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.jdbc import JdbcDatabase
from tallyhouse.sources.warehouse import Warehouse
from tests.awkward_bank import write_edge_case_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose time-zone-dependent behaviour.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the datasets")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}_")


@pytest.fixture
def database(spark):
    """Return an in-memory Derby database embedded in the Spark JVM."""
    return JdbcDatabase(spark, f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true")


@pytest.fixture
def small_groups(spark):
    """Lower the hot-key threshold to 20 rows so that small inputs exercise skew handling."""
    spark.conf.set(GROUP_LIMIT_SETTING, "20")
    yield
    spark.conf.unset(GROUP_LIMIT_SETTING)
