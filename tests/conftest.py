"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from quotemill.session import TASK_ROWS_SETTING, build_session, overridden
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session with a large UTC offset to expose any dependence on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recorded_data() -> str:
    """Return the path to the recorded market dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small synthetic market dataset in which nearly half the rows are edge cases."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_market_data()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Treat every group of more than two rows as too large for one task."""
    with overridden(spark, {TASK_ROWS_SETTING: "2"}):
        yield
