import os
from pathlib import Path

import pytest

from tendermill.operators import joins
from tendermill.session import build_session
from tendermill.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time to expose dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    temp_warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    temp_warehouse.create()
    return temp_warehouse


@pytest.fixture
def session_with(spark):
    """Return a factory that creates isolated Spark sessions with config overrides."""

    def create_session(overrides: dict[str, str]):
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture
def scattered(session_with):
    """Return a session with AQE coalescing disabled, so small data is partitioned like large data."""
    return session_with(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def unbroadcast(scattered, monkeypatch):
    """Return a session with size-based broadcast joins disabled."""
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", -1)
    scattered.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return scattered
