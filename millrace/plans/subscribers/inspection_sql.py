"""DuckDB SQL equivalents of the profiling jobs for the raw subscriber tables."""

from millrace.plans.sql_parts import parse_decimal, flat_columns, union_all

_TABLES = ("students", "courses", "student_jobs")
_NUMERIC_STRING_COLUMNS = (
    "job_id",
    "num_course_taken",
    "current_career_path_id",
    "time_spent_hrs",
)


def _null_column_names(columns) -> str:
    cases = ", ".join(
        f"CASE WHEN {column} IS NULL THEN '{column}' END" for column in columns
    )
    return f"concat_ws(',', {cases})"


SUBSCRIBER_SOURCE_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position}::BIGINT AS column_no,
        '{data_type}' AS data_type, count(*) AS row_count, count({column}) AS non_null_count,
        row_count - non_null_count AS null_count,
        100 * null_count / nullif(row_count, 0) AS null_pct,
        count(DISTINCT {column}) AS distinct_count,
        row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
    FROM {table}"""
    for table in _TABLES
    for position, (column, data_type) in enumerate(flat_columns(table).items(), start=1)
)

SOURCE_DUPLICATES = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows,
        row_count - distinct_rows AS duplicate_rows FROM {table} t"""
    for table in _TABLES
)

STUDENT_NULL_SHARES = f"""
SELECT column_name, null_count, null_pct FROM ({SUBSCRIBER_SOURCE_PROFILE})
WHERE table_name = 'students'"""

INCOMPLETE_STUDENTS = f"""
SELECT uuid, name, {", ".join(_NUMERIC_STRING_COLUMNS)}, {_null_column_names(_NUMERIC_STRING_COLUMNS)} AS missing_columns
FROM (SELECT DISTINCT * FROM students) WHERE missing_columns <> ''"""

MISSING_VALUE_PATTERNS = f"""
SELECT coalesce(nullif({_null_column_names(flat_columns("students"))}, ''), 'none') AS null_columns,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM (SELECT DISTINCT * FROM students) GROUP BY 1"""

STUDY_TIME_OUTLIERS = f"""
WITH times AS (
    SELECT uuid, trunc({parse_decimal("current_career_path_id")})::BIGINT AS career_path_id,
        {parse_decimal("time_spent_hrs")} AS time_spent_hrs
    FROM (SELECT DISTINCT * FROM students)),
quartiles AS (
    SELECT career_path_id, quantile_cont(time_spent_hrs, 0.25) AS q1,
        quantile_cont(time_spent_hrs, 0.75) AS q3
    FROM times GROUP BY 1)
SELECT * FROM times JOIN quartiles USING (career_path_id)
WHERE time_spent_hrs < q1 - 3 * (q3 - q1) OR time_spent_hrs > q3 + 3 * (q3 - q1)"""

STUDENTS_THROUGH_CSV = "SELECT uuid, {} FROM students".format(
    ", ".join(
        f"nullif({c}, '') AS {c}" for c in flat_columns("students") if c != "uuid"
    )
)
