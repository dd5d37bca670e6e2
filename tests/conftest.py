from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from custodymart.operators.ordered import HOT_GROUP_ROWS_CONF
from custodymart.session import build_session, settings
from tests.support.rough import write_dirty_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small dirty tables with nulls, ties, duplicates and hot keys."""
    return write_dirty_tables(tmp_path_factory.mktemp("rough"))


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a session that triggers skew handling on small groups and uses a time zone with daylight saving."""
    with settings(
        spark,
        {
            HOT_GROUP_ROWS_CONF: "6",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/Denver",
        },
    ):
        yield spark
