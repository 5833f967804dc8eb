"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from aquifer.session import build_session
from aquifer.settings import (
    BROADCAST_BYTES,
    MAX_HOT_KEYS,
    MAX_TABLE_PARTS,
    SEGMENT_ROWS,
)
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_physical_plan, session_settings

settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# Thresholds low enough that a few hundred rows exercise the code paths meant for billions.
LARGE_TABLE_SETTINGS = {
    BROADCAST_BYTES.key: "0",
    MAX_HOT_KEYS.key: "2",
    SEGMENT_ROWS.key: "3",
    MAX_TABLE_PARTS.key: "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the provided dataset with about 10,000 observations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of the provided dataset with about 1,000 observations."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small synthetic tables with nulls, ties, duplicates and malformed values."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Run the test with large-table settings: groups are split into segments and broadcasting is disabled."""
    with session_settings(spark, LARGE_TABLE_SETTINGS):
        yield


@pytest.fixture
def checkpointed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each checkpointed DataFrame, since checkpointing truncates the lineage."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    return plans


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run the test once with default settings and once with :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(params=["delivered", "awkward"])
def tables(request) -> str:
    """Run the test on the provided dataset with default settings, then on the edge-case tables with large-table settings."""
    if request.param == "delivered":
        return request.getfixturevalue("data_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_dir")
