"""Individual mart transformation steps, for tracing a value or row through the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.cleaning import cast_numeric, fill_defaults, project
from millrace.operators.quality import check_no_nulls, check_row_count
from millrace.plans.subscribers import mart
from millrace.plans.subscribers.source import read_source
from millrace.sources.parquet import read_table


def distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw students; ``7`` and ``7.0`` still differ at this step."""
    return read_table(spark, data_dir, "students").distinct()


def student_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct student contact into address and email, flagging unreadable JSON."""
    contacts = read_table(spark, data_dir, "students").select("uuid", "contact_info")
    return mart.with_contact(contacts.distinct())


def student_number_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the students' numeric string columns, using the mart's column names and order."""
    return project(
        read_table(spark, data_dir, "students"),
        ["uuid", *mart.NUMBER_TYPES],
        rename={"current_career_path_id": "career_path_id"},
    )


def filled_number_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the students' numeric string columns with ``0``."""
    return fill_defaults(
        student_number_texts(spark, data_dir), dict.fromkeys(mart.NUMBER_TYPES, 0)
    )


def student_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the students' numeric string columns, keeping nulls and flagging unparseable rows."""
    return cast_numeric(
        student_number_texts(spark, data_dir), mart.NUMBER_TYPES, flag="rejected"
    )


def students_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cleaned students to their career path and job, leaving nulls for unmatched keys."""
    source = read_source(spark, data_dir)
    return mart.join_dimensions(mart.clean_students(source.students.distinct()), source)


def path_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours spent, hours required and completion flag for each mart row."""
    return mart.build_mart_df(read_source(spark, data_dir)).select(
        "uuid",
        "career_path_id",
        "time_spent_hrs",
        "hours_to_complete",
        "_completed_path",
    )


def mart_row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the dimension joins preserve the student row count."""
    source = read_source(spark, data_dir)
    students = mart.clean_students(source.students.distinct())
    return check_row_count(mart.enrich(students, source), students)


def mart_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the mart contains no nulls."""
    return check_no_nulls(mart.build_mart_df(read_source(spark, data_dir)))
