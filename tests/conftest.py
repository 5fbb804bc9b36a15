"""Fixtures for the shared Spark session and the datasets that every job is tested against."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from sluicebox.session import build_session
from tests.support.awkward import TableGenerator
from tests.support.data import DataFolder, append_rows


def pytest_addoption(parser):
    parser.addoption(
        "--data",
        default="sf0.001,awkward-1,empty",
        help="folders below TEST_DATA_DIR, 'awkward-<seed>' or 'empty', separated by commas",
    )


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data").split(",")
        metafunc.parametrize("data", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        # Use a non-UTC zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("sluicebox-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request, spark, tmp_path_factory) -> DataFolder:
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type not in ("awkward", "empty"):
        return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / request.param)
    data_dir = tmp_path_factory.mktemp(dataset_type)
    for table_name, rows in TableGenerator(int(seed or 0)).tables().items():
        for file_rows in (
            (rows[::2], rows[1::2]) if dataset_type == "awkward" else ([],)
        ):
            append_rows(data_dir, table_name, file_rows, columns=list(rows[0]))
    return DataFolder(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def cluster_like(settings):
    """Disable partition coalescing and automatic broadcast joins to mimic full-scale plans."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
