from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.comparison import connect_duckdb
from tripmart.session import build_session
from tripmart.sources.scratch import scratch_scope
from tripmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("tripmart-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(autouse=True)
def free_scratch_space() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the tests that need a dataset")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(data_root, tmp_path_factory) -> str:
    """Write the smallest dataset plus the edge-case rows from ``samples`` and return its path."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    return samples.write_dataset(
        dataset_dir, samples.edge_case_tables(), base=data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def duck(awkward_data):
    """Return a DuckDB connection with views over the ``awkward_data`` tables."""
    return connect_duckdb(awkward_data)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark options for one test. Teardown restores defaults, not previous values."""
    overridden_keys = []

    def set_option(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
