"""Test helpers for building small input tables and comparing results."""

import math
import shutil
from collections.abc import Iterable, Mapping, Sequence
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.schemas import SCHEMAS
from millrace.storage.files import SUPERSEDED_DIR

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure partway through a job."""


def write_table(path: Path, name: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file for the source table ``name``. Missing fields default to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``output_dir``. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_stream_folders(data_dir: str, output_dir: Path) -> str:
    """Copy each source table's file into its own directory for use as a streaming source."""
    for name in SCHEMAS:
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        shutil.copy(f"{data_dir}/{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


def load_rows(data_dir: str | Path, *names: str) -> dict[str, list[dict]]:
    """Load the rows of the given source tables, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in names
    }


def run_sql(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query and return its schema (using Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{pattern}'")
        duckdb_schema = connection.sql(f"DESCRIBE {query}").fetchall()
        columns = [
            (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in duckdb_schema
        ]
        return columns, connection.sql(query).fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [
        f"{value:+.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(
    result: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, in any order and within float tolerance."""
    actual = result.collect() if isinstance(result, DataFrame) else result
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, query)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_rows_equal(df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the non-superseded Parquet files under ``directory``. Rewritten files get new names."""
    return {
        file
        for file in Path(directory).rglob("part-*.parquet")
        if SUPERSEDED_DIR not in file.parts
    }


def fail_on_nth_call(
    monkeypatch, target: object, name: str, n: int, error: type = InjectedFailure
) -> None:
    """Patch ``target.name`` to raise ``error`` on the ``n``-th call; other calls run normally."""
    original = getattr(target, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) == n:
            raise error
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, failing_wrapper)
