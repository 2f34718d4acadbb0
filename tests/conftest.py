"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from tests.building import configured, write_tables
from tests.odd_market import generate_edge_case_tables
from tickloom.session import (
    CHECKPOINT_DIR,
    MAX_BROADCAST_BYTES,
    MIN_SLICE_ROWS,
    build_session,
)
from tickloom.sources.catalog import SCHEMAS


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Lower the per-task and broadcast thresholds to force the large-table code paths."""
    with configured(spark, {MIN_SLICE_ROWS.key: "3", MAX_BROADCAST_BYTES.key: "0"}):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test against both the small-table and large-table code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))
