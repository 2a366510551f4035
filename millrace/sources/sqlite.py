"""Parallel, read-only access to the tables of a SQLite file.

The file must be available at the same path on the driver and all executors, for example on a
shared volume, and must not change while it is being read.
"""

import logging
import sqlite3
import sys
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.errors import SourceError

log = logging.getLogger(__name__)

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# SQLite type affinity rules: the first substring that matches the declared type applies.
_AFFINITIES = (
    ("INT", pa.int64()),
    ("CHAR", pa.string()),
    ("CLOB", pa.string()),
    ("TEXT", pa.string()),
    ("BLOB", pa.binary()),
    ("REAL", pa.float64()),
    ("FLOA", pa.float64()),
    ("DOUB", pa.float64()),
)
_PARTITION_BYTES = 128 * 2**20
_FETCH_ROWS = 10_000


def list_tables(db_path: str) -> dict[str, dict[str, str]]:
    """Return ``{table: {column: declared_type}}`` for every table in the database."""
    if not Path(db_path).is_file():
        raise SourceError(f"there is no database at {db_path}")
    tables: dict[str, dict[str, str]] = {}
    with _connect(db_path) as connection:
        for table, column, declared_type in connection.execute(
            "SELECT t.name, c.name, c.type FROM sqlite_master t, pragma_table_info(t.name) c "
            "WHERE t.type = 'table' AND t.name NOT GLOB 'sqlite_*' ORDER BY t.name, c.cid"
        ):
            tables.setdefault(table, {})[column] = declared_type
    return tables


def read_sqlite_table(
    spark: SparkSession, db_path: str, table: str, num_partitions: int | None = None
) -> DataFrame:
    """Read a full table in parallel, range-partitioned by rowid.

    Every row has a unique rowid, so partitions neither overlap nor miss rows, regardless of the
    table's own keys. Columns with an unrecognized type are read as strings.
    """
    tables = list_tables(db_path)
    log.info("%s holds %s", db_path, tables)
    columns = tables.get(table)
    if columns is None:
        raise SourceError(f"there is no table {table} in {db_path}")
    if num_partitions is None:
        partitions_by_size = Path(db_path).stat().st_size // _PARTITION_BYTES
        num_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    schema = pa.schema(
        [(name, _arrow_type(declared_type)) for name, declared_type in columns.items()]
    )
    min_row_id, max_row_id = _row_id_bounds(db_path, table)
    reader = _PartitionReader(
        str(Path(db_path).resolve()),
        table,
        schema,
        min_row_id,
        max_row_id,
        num_partitions,
    )
    return spark.range(num_partitions, numPartitions=num_partitions).mapInArrow(
        reader.read, from_arrow_schema(schema)
    )


@dataclass(frozen=True)
class _PartitionReader:
    database: str
    table: str
    schema: pa.Schema
    first_row_id: int
    last_row_id: int
    pieces: int

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for partition_id in batch.column("id").to_pylist():
                yield from self._read_piece(partition_id)

    def _read_piece(self, partition_id: int) -> Iterator[pa.RecordBatch]:
        span = self.last_row_id - self.first_row_id + 1
        start, stop = (
            self.first_row_id + span * n // self.pieces
            for n in (partition_id, partition_id + 1)
        )
        if start == stop:
            return
        select_list = ", ".join(
            (
                f"CAST({_quote_identifier(f.name)} AS TEXT)"
                if f.type == pa.string()
                else _quote_identifier(f.name)
            )
            for f in self.schema
        )
        with _connect(self.database) as connection:
            cursor = connection.execute(
                f"SELECT {select_list} FROM {_quote_identifier(self.table)} WHERE _rowid_ BETWEEN ? AND ?",
                (start, stop - 1),
            )
            while rows := cursor.fetchmany(_FETCH_ROWS):
                # Cast instead of constructing with the target type, so lossy conversions raise.
                arrays = [
                    pa.array(v).cast(f.type) for v, f in zip(zip(*rows), self.schema)
                ]
                yield pa.record_batch(arrays, schema=self.schema)


def _row_id_bounds(db_path: str, table: str) -> tuple[int, int]:
    quoted_table = _quote_identifier(table)
    with _connect(db_path) as connection:
        try:
            min_row_id, max_row_id = connection.execute(
                f"SELECT (SELECT min(_rowid_) FROM {quoted_table}), (SELECT max(_rowid_) FROM {quoted_table})"
            ).fetchone()
        except sqlite3.OperationalError as error:
            raise SourceError(
                f"table {table} has no row ids to divide it by"
            ) from error
    return (0, 0) if min_row_id is None else (min_row_id, max_row_id)


def _connect(db_path: str) -> closing:
    return closing(
        sqlite3.connect(f"{Path(db_path).resolve().as_uri()}?mode=ro", uri=True)
    )


def _arrow_type(declared_type: str) -> pa.DataType:
    return next(
        (
            dtype
            for substring, dtype in _AFFINITIES
            if substring in declared_type.upper()
        ),
        pa.string(),
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
