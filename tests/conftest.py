"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from cursus import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="folder of TEST_DATA_DIR to use as the sample tables",
    )
    parser.addoption(
        "--awkward-seed",
        type=int,
        default=1,
        help="seed of the generated awkward tables",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    os.environ.setdefault(
        "SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    os.environ.setdefault("PYSPARK_SUBMIT_ARGS", "--driver-memory 4g pyspark-shell")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(spark_dir / "shared"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so small inputs run like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def test_data() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data, pytestconfig) -> str:
    return str(test_data / pytestconfig.getoption("--sample"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory, pytestconfig) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        **generate_edge_case_tables(pytestconfig.getoption("--awkward-seed"))
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)
