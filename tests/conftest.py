"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slopefit.session import build_session, configured
from tests.tables import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # A large UTC offset and daylight saving expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample tables at a small scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with invalid values, hot keys and duplicates."""
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables(), files=3)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_data(spark: SparkSession, tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes tables passed by keyword and returns their new directory."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"data{next(counter)}", tables)


@pytest.fixture
def tiny_blocks(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so even small partitions span several batches."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield


@pytest.fixture
def no_automatic_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE so small tables are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, settings):
        yield
