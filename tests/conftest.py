"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kinledger.session import build_session
from kinledger.sources.warehouse import Warehouse
from tests.odd_inputs import build_edge_case_tables
from tests.support import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Thousands of tiny queries run faster without the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "4",
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> Inputs:
    """Return the smallest provided dataset, sf0.001."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Inputs(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory, sample: Inputs
) -> Inputs:
    """Return hand-built tables that cover edge cases."""
    return Inputs(tmp_path_factory.mktemp("odd")).add(
        link_model=sample.rows("link_model"), **build_edge_case_tables()
    )


@pytest.fixture(params=["sample", "odd"])
def data(request: pytest.FixtureRequest) -> Inputs:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs(spark: SparkSession, tmp_path: Path) -> Inputs:
    """Return an empty directory for test-specific input tables."""
    return Inputs(tmp_path / "inputs")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Return an empty warehouse whose path contains a space."""
    return Warehouse(spark, str(tmp_path / f"out {tmp_path.name}"))
