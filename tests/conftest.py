"""Shared fixtures for Spark sessions, input feeds and warehouses."""

import os
import uuid
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sojourn.operators import joins
from sojourn.session import session_builder
from sojourn.sources.scratch import CHECKPOINT_SETTING
from sojourn.sources.warehouse import Warehouse
from tests.made_up import generate_edge_case_feeds, write_feeds

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def cluster(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Start the shared Spark application, with a large UTC offset to expose time zone bugs."""
    session = (
        session_builder("sojourn-tests")
        .master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def spark(cluster: SparkSession) -> SparkSession:
    """Create a session per test so that configs and the current database do not leak."""
    return cluster.newSession()


@pytest.fixture
def large_data_spark(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> SparkSession:
    """Disable broadcast joins and partition coalescing to get the plans used for large data."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "tables"), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))
