"""DuckDB SQL equivalents of the mart build and its audit."""

from millrace.plans.sql_parts import parse_decimal, json_or_null, union_all

CONTACT = json_or_null("OBJECT", "contact_info")


def parse_decimal_null_as_zero(column: str) -> str:
    """Return SQL that parses a decimal string to a double: 0 if missing, null if invalid."""
    return parse_decimal(f"coalesce({column}, '0')")


def clean_students(table: str) -> str:
    """Return a subquery that deduplicates, flattens and casts students, dropping rejected rows."""
    return f"""(
    SELECT * FROM (
        SELECT uuid, name, dob, sex,
            {CONTACT} ->> 'mailing_address' AS mailing_address, {CONTACT} ->> 'email' AS email,
            trunc({parse_decimal_null_as_zero("job_id")})::BIGINT AS job_id,
            trunc({parse_decimal_null_as_zero("num_course_taken")})::BIGINT AS num_course_taken,
            trunc({parse_decimal_null_as_zero("current_career_path_id")})::BIGINT AS career_path_id,
            {parse_decimal_null_as_zero("time_spent_hrs")} AS time_spent_hrs
        FROM (SELECT DISTINCT * FROM {table}))
    WHERE job_id + num_course_taken + career_path_id + time_spent_hrs IS NOT NULL)"""


def build_mart_query(table: str) -> str:
    """Return a subquery that builds the mart from a student table."""
    return f"""(
    SELECT s.*, coalesce(c.career_path_name, 'Unknown') AS career_path_name,
        coalesce(c.hours_to_complete, 0) AS hours_to_complete,
        coalesce(j.job_category, 'Unknown') AS job_category,
            coalesce(j.avg_salary, 0) AS avg_salary,
        s.time_spent_hrs > coalesce(c.hours_to_complete, 0) AS _completed_path
    FROM {clean_students(table)} s
    LEFT JOIN (SELECT DISTINCT * FROM courses) c ON s.career_path_id = c.career_path_id
    LEFT JOIN (SELECT DISTINCT * FROM student_jobs) j ON s.job_id = j.job_id)"""


def _count_null_cells(table: str) -> str:
    return f"""(SELECT 6 * count(*) - count(uuid) - count(name) - count(dob) - count(sex)
        - count(mailing_address) - count(email) FROM {build_mart_query(table)})"""


def audit_checks(table: str, run_number: int) -> str:
    """Return a query that runs the four audit checks on the mart built from a student table."""
    distinct_rows = f"(SELECT DISTINCT * FROM {table})"
    accepted_count = f"(SELECT count(*) FROM {clean_students(table)})"
    return f"""
    SELECT '{table}' AS source_table, {run_number} AS turn, * FROM (
        SELECT 'row_count' AS check_name, (SELECT count(*) FROM {build_mart_query(table)}) AS observed,
            {accepted_count} AS expected
        UNION ALL SELECT 'no_nulls', {_count_null_cells(table)}, 0
        UNION ALL SELECT 'contact_json', count(*), 0 FROM {distinct_rows} WHERE {CONTACT} IS NULL
        UNION ALL SELECT 'numeric_text', count(*) - {accepted_count}, 0 FROM {distinct_rows})"""


SUBSCRIBER_MART = f"SELECT * FROM {build_mart_query('students')}"

SUBSCRIBER_AUDIT_AND_PUBLISH = f"""
WITH checks AS ({union_all([audit_checks("students_prior", 1), audit_checks("students", 2)])}),
judged AS (
    SELECT *, observed = expected AS passed,
        bool_and(observed = expected) OVER (PARTITION BY turn) AS published
    FROM checks)
SELECT * EXCLUDE (turn), coalesce((
    SELECT arg_max(e.observed, e.turn) FROM judged e
    WHERE e.published AND e.check_name = 'row_count' AND e.turn <= judged.turn), 0)
        AS production_rows
FROM judged"""
