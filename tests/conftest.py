"""Shared fixtures for the Spark session and test inputs."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from apothecast.queries import data
from apothecast.session import BLOCK_ROWS, BROADCAST_BYTES, create_session
from apothecast.sources.inputs import table_path
from apothecast.sources.scratch import staged
from apothecast.sources.store import Store
from tests.awkward import make_edge_case_tables
from tests.helpers import get_sample_dir, write_input


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = create_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def large_scale(spark: SparkSession) -> Iterator[None]:
    """Force the large-scale code paths on small inputs: split large groups and never broadcast statistics."""
    spark.conf.set(BLOCK_ROWS, "40")
    spark.conf.set(BROADCAST_BYTES, "0")
    yield
    spark.conf.unset(BLOCK_ROWS)
    spark.conf.unset(BROADCAST_BYTES)


@pytest.fixture(params=["small", "large"])
def either_scale(request: pytest.FixtureRequest) -> None:
    if request.param == "large":
        request.getfixturevalue("large_scale")


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the smallest sample dataset."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with nulls, malformed values, duplicates and ties, and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    for table_name, rows in make_edge_case_tables().items():
        write_input(table_path(data_dir, table_name), table_name, rows)
    return data_dir


@pytest.fixture(scope="session")
def matrix(spark: SparkSession, sample: str) -> DataFrame:
    """Return the feature matrix for the sample records."""
    return staged(data.matrix(spark, sample))
