from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ripeness.operators.skew import MAX_GROUP_ROWS_SETTING
from ripeness.session import build_session
from tests.awkward_dump import write_edge_case_dump

# The tests run many tiny jobs, for which the JVM's optimising JIT compiler costs more time than it saves.
SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces the large-data code paths on small inputs, in a time zone far from UTC."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dump(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dump(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dump(tmp_path_factory.mktemp("awkward"))
