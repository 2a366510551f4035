"""Read source tables and write job outputs as Parquet."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.errors import SourceError
from millrace.sources.schemas import SCHEMAS
from millrace.storage import files


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a Parquet file or a folder of them."""
    return files.join(data_dir, f"{name}.parquet")


def contains_tables(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder containing Parquet source tables."""
    return files.glob_exists(spark, table_path(path, "*"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    Raises :class:`SourceError` if the table or a column is missing. Without this check, Spark
    would read a missing column as nulls.
    """
    path = table_path(data_dir, name)
    try:
        actual_cols = spark.read.parquet(path).columns
    except AnalysisException as error:
        raise SourceError(f"there is no table {name} in {data_dir}") from error
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    require_columns(name, actual_cols, df.columns)
    return df


def require_columns(
    table: str, actual_cols: Sequence[str], expected_cols: Sequence[str]
) -> None:
    """Raise :class:`SourceError` if any expected column is missing."""
    missing = [column for column in expected_cols if column not in actual_cols]
    if missing:
        raise SourceError(f"table {table} lacks the columns {', '.join(missing)}")


def write_output(df: DataFrame, folder: str) -> int:
    """Write ``df`` as Parquet, replacing the job's previous output, and return the row count.

    The previous output is preserved if the write fails.
    """
    observation = Observation()
    writer = df.observe(observation, F.count("*").alias("rows")).write.mode("append")
    files.replace_export(df.sparkSession, folder, writer.parquet)
    return observation.get["rows"]


def store(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` with :func:`write_output` and read it back."""
    write_output(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
