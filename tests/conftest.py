"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logwharf.sinks.hudi import HUDI_SETTINGS
from logwharf.sinks.micro_batches import StreamSettings
from logwharf.sources.payloads import FramedAvro
from tests.odd_tables import write_edge_case_tables
from tests.support import REGISTRY_ROWS, AppendableLog, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession with a non-UTC time zone to expose time-zone-dependent results."""
    session_dir = tmp_path_factory.mktemp("session")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
        **HUDI_SETTINGS,
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(session_dir / "shared"))
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Return a directory of small tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(data_dir)
    return data_dir


@pytest.fixture
def log(spark, tmp_path):
    return AppendableLog(spark, str(tmp_path / "log"))


@pytest.fixture
def framed(tmp_path):
    write_rows(tmp_path / "registry", "schema_registry", REGISTRY_ROWS)
    return FramedAvro(str(tmp_path / "registry"))


@pytest.fixture
def drain(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), drain=True)


@pytest.fixture
def path(tmp_path):
    """Return a temporary path for the table under test."""
    return str(tmp_path / "table")


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")
