"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from millrace.operators.ordered import MAX_GROUP_ROWS_SETTING
from millrace.session import build_session, session_settings
from millrace.sources.literals import literal_table
from tests.odd_rows import generate_edge_case_tables
from tests.support import load_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose results that wrongly depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        # Jobs on tiny tables finish long before the JVM's optimizing JIT compiler would pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, data_root, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables, each with edge-case rows appended."""
    edge_cases = generate_edge_case_tables()
    tables = {
        name: rows + edge_cases[name]
        for name, rows in load_rows(data_root / "sf0.001", *edge_cases).items()
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every source table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table(spark):
    """Return a DataFrame factory, called as ``table(schema, *rows)``."""
    return lambda schema, *rows: literal_table(spark, rows, schema)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tiny_group_limit(spark):
    """Treat every group with more than two rows as a hot key."""
    with session_settings(spark, {MAX_GROUP_ROWS_SETTING: "2"}):
        yield
