"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path
from uuid import uuid4

import pytest

from aeromart import build_session, open_tables
from aeromart.session import using_settings
from tests import reshaping
from tests.awkward import EDGE_CASE_TABLES, DIRTY_TABLES
from tests.support import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "aeromart-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # The same plans run on several datasets, so cache generated code to compile it once.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Far from UTC, with DST transitions in the data's range. Results must not be affected.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Dataset with a few hand-written edge-case rows per table."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def untidy(tmp_path_factory) -> str:
    """The edge-case dataset with null keys and duplicate IDs added."""
    return write_tables(tmp_path_factory.mktemp("untidy"), **DIRTY_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def skewed(spark, small, tmp_path_factory) -> str:
    """Skewed dataset in which hot keys and duplicate rows account for a third of the data."""
    tables = reshaping.with_hot_keys(open_tables(spark, small), "Arrived")
    output_dir = str(tmp_path_factory.mktemp("skewed"))
    return reshaping.store(reshaping.with_hot_duplicates(tables), output_dir, files=3)


@pytest.fixture
def as_if_huge(spark):
    with using_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def database(spark, tmp_path) -> str:
    """Create an empty database in the session catalog and return its name."""
    name = f"airline_{uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tmp_path / name}'")
    return name
