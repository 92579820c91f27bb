"""Shared fixtures: a local Spark session and the landing folders used by several test modules."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymart.runtime import build_session
from tests.support.messy import MessyDataGenerator
from tests.support.rows import write_landing
from tests.support.spark import NO_BROADCASTS, setting

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # The tests run many short queries, so planning and compilation dominate the runtime.
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
        }
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, spark) -> Iterator[None]:
    """Run a test with both broadcast joins (small tables) and salted joins (large tables)."""
    with setting(spark, NO_BROADCASTS if request.param == "salted" else {}):
        yield


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_landing(
        tmp_path_factory.mktemp("messy"), **MessyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Return a landing folder path for a test's own input data."""
    return tmp_path / "landing"


@pytest.fixture
def target(tmp_path) -> str:
    """Return the root path of an empty warehouse."""
    return str(tmp_path / "warehouse")
