"""Data profiling for the raw subscriber tables, before any cleaning."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.parsing import parse_decimal
from millrace.operators.cleaning import (
    missing_column_names,
    split_missing,
    union_with_source,
)
from millrace.operators.duplicates import count_duplicates
from millrace.operators.profiling import exact_profile, count_null_patterns, profile
from millrace.operators.quantiles import find_outliers
from millrace.plans.subscribers.source import read_source
from millrace.sources.csv_files import load_csv, write_csv
from millrace.sources.parquet import read_table
from millrace.storage import files
from millrace.storage.scratch import materialize, new_scratch_path

_NUMERIC_STRING_COLUMNS = (
    "job_id",
    "num_course_taken",
    "current_career_path_id",
    "time_spent_hrs",
)


def _inspect_each_table(
    spark: SparkSession, data_dir: str, inspect: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = read_source(spark, data_dir)._asdict()
    return union_with_source(
        {name: inspect(df) for name, df in tables.items()}, "table_name"
    )


def subscriber_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table: column types, null and distinct counts, and duplicate rows."""
    return _inspect_each_table(spark, data_dir, exact_profile)


def source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each source table."""
    return _inspect_each_table(spark, data_dir, count_duplicates)


def student_null_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null percentage for each student column."""
    students = read_table(spark, data_dir, "students")
    return profile(students).select("column_name", "null_count", "null_pct")


def incomplete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct student rows with nulls in numeric columns, listing the affected columns."""
    incomplete_df, _ = split_missing(
        read_table(spark, data_dir, "students"), _NUMERIC_STRING_COLUMNS
    )
    missing_columns = missing_column_names(
        incomplete_df, _NUMERIC_STRING_COLUMNS
    ).alias("missing_columns")
    return incomplete_df.distinct().select(
        "uuid", "name", *_NUMERIC_STRING_COLUMNS, missing_columns
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null patterns across student columns to tell correlated from random missingness."""
    return count_null_patterns(read_table(spark, data_dir, "students").distinct())


def study_time_outliers(
    spark: SparkSession, data_dir: str, reach: float = 3.0
) -> DataFrame:
    """Find study times more than ``reach`` IQRs below Q1 or above Q3 for their career path."""
    students = read_table(spark, data_dir, "students").distinct()
    study_times = students.select(
        "uuid",
        parse_decimal("current_career_path_id").cast("long").alias("career_path_id"),
        parse_decimal("time_spent_hrs").alias("time_spent_hrs"),
    )
    non_null_df = materialize(
        study_times.dropna(subset=["career_path_id", "time_spent_hrs"])
    )
    return find_outliers(non_null_df, ["career_path_id"], "time_spent_hrs", reach)


def students_through_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Round-trip the raw students through CSV to show what a downstream consumer would read."""
    output_dir = output_dir or new_scratch_path(spark, "students-csv")
    students = read_table(spark, data_dir, "students")
    export_path = files.join(output_dir, "export")
    write_csv(students, export_path)
    return load_csv(
        spark, export_path, students.schema, files.join(output_dir, "loaded")
    )
