"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tastegrid.session import build_session
from tests import made_up_tables
from tests.support import DataSet, session_settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of sample tables under TEST_DATA_DIR",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "4",
            # A large UTC offset and daylight saving expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # As on a cluster, workers cannot import the package from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # Reduce planning and compilation overhead, which dominates the suite's thousands of tiny jobs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "4m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins for all lookup tables."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample(request: pytest.FixtureRequest) -> DataSet:
    """The sample tables of the rating service."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return DataSet(
        os.path.join(
            os.environ["TEST_DATA_DIR"], request.config.getoption("scale", "sf0.01")
        )
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    """Small edge-case tables with nulls, ties, duplicates, hot keys and extreme ids."""
    return DataSet(
        made_up_tables.write(
            tmp_path_factory.mktemp("awkward"), made_up_tables.generate_edge_case_rows()
        )
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> DataSet:
    """Empty tables."""
    return DataSet(made_up_tables.write(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(params=["sample", "awkward"])
def data(request: pytest.FixtureRequest) -> DataSet:
    """The sample tables with broadcast joins, then the edge-case tables with the shuffle joins used at scale."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)
