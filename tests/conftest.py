"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from plimsoll import settings
from plimsoll.session import build_session
from plimsoll.settings import overriding
from tests.support.rough_tables import write_edge_case_tables

# Low limits make a few thousand rows exercise the same code paths as cluster-scale data.
TINY_LIMITS = {
    settings.MIN_SLICE_ROWS.key: "8",
    settings.SPLIT_BYTES.key: "3000",
    settings.MAX_EDGES_PER_TASK.key: "40",
    settings.MAX_FIXES_PER_TASK.key: "60",
    settings.MAX_BROADCAST_BYTES.key: "0",
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="rough",
        help="comma-separated folders under TEST_DATA_DIR, or `rough`",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables", "rough").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a time zone far from UTC, to expose time zone dependence."""
    session = build_session(
        "local[4, 2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the sample data directory, for tests that need realistic vessel and weather data."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory):
    """Return a directory of the smallest sample tables with edge-case rows and hot keys added."""
    folder = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder)
    return str(folder)


@pytest.fixture
def tiny_limits(spark):
    with overriding(spark, TINY_LIMITS):
        yield


@pytest.fixture
def data_dir(request):
    """Return each data directory selected by `--tables`. The `rough` dataset also enables `tiny_limits`."""
    if request.param != "rough":
        return os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    request.getfixturevalue("tiny_limits")
    return request.getfixturevalue("rough_dir")
