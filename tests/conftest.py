"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the directory containing the sample extracts."""

import os
from functools import cache
from pathlib import Path

import pytest

from tests.awkward_extract import write_edge_case_extract
from tests.support import SampleExtract
from vitalstrata.session import get_session
from vitalstrata.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with a time zone far from UTC to expose time zone dependencies."""
    session = get_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def open_extract(spark, data_dir, tmp_path_factory):
    """Return a function that loads an extract by name. ``TEST_EXTRACT`` overrides it in all end-to-end query tests."""

    @cache
    def load_extract(name: str) -> SampleExtract:
        if name == "awkward":
            return SampleExtract(
                write_edge_case_extract(spark, tmp_path_factory.mktemp(name))
            )
        return SampleExtract(data_dir / name)

    return lambda name: load_extract(os.environ.get("TEST_EXTRACT", name))


@pytest.fixture(scope="session")
def sample(open_extract) -> SampleExtract:
    return open_extract("sf0.01")


@pytest.fixture(scope="session")
def awkward(open_extract) -> SampleExtract:
    return open_extract("awkward")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
