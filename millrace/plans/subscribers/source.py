"""Read the three raw subscriber tables from a Parquet directory or a SQLite database."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sources.parquet import read_table, require_columns, table_path
from millrace.sources.schemas import SCHEMAS
from millrace.sources.sqlite import read_sqlite_table
from millrace.storage import files

_DATABASE_SUFFIXES = (".db", ".sqlite", ".sqlite3")


class SubscriberSource(NamedTuple):
    """The raw students table and its two raw dimension tables."""

    students: DataFrame
    courses: DataFrame
    student_jobs: DataFrame


def read_source(
    spark: SparkSession, location: str, student_table: str = "students"
) -> SubscriberSource:
    """Read the source tables with their declared schemas, raising on a missing table or column."""
    reader = _read_from_database if _is_database(location) else read_table
    table_names = (student_table, "courses", "student_jobs")
    return SubscriberSource(*[reader(spark, location, name) for name in table_names])


def list_source_paths(spark: SparkSession, location: str) -> list[str]:
    """List the source's files and directories, excluding unrelated paths in the same location."""
    if _is_database(location):
        # Committed changes may exist only in the write-ahead log.
        wal_path = f"{location}-wal"
        has_changes = (
            files.exists(spark, wal_path) and files.total_size(spark, wal_path) > 0
        )
        return [str(location), wal_path] if has_changes else [str(location)]
    return [table_path(location, name) for name in SubscriberSource._fields]


def _is_database(location: str) -> bool:
    return str(location).endswith(_DATABASE_SUFFIXES)


def _read_from_database(spark: SparkSession, database: str, name: str) -> DataFrame:
    df = read_sqlite_table(spark, database, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    require_columns(name, df.columns, schema.names)
    return df.select(*[F.col(field.name).cast(field.dataType) for field in schema])
