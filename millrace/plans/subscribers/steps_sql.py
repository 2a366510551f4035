"""DuckDB SQL equivalents of the individual mart transformation steps."""

from millrace.plans.sql_parts import parse_decimal
from millrace.plans.subscribers.mart_sql import (
    CONTACT,
    audit_checks,
    clean_students,
    parse_decimal_null_as_zero,
    build_mart_query,
)

DISTINCT_STUDENTS = "SELECT DISTINCT * FROM students"

STUDENT_CONTACTS = f"""
SELECT DISTINCT uuid, contact_info, {CONTACT} ->> 'mailing_address' AS mailing_address,
    {CONTACT} ->> 'email' AS email, {CONTACT} IS NULL AS unreadable
FROM students"""

STUDENT_NUMBER_TEXTS = """
SELECT uuid, job_id, num_course_taken, current_career_path_id AS career_path_id, time_spent_hrs
FROM students"""

FILLED_NUMBER_TEXTS = f"""
SELECT uuid, coalesce(COLUMNS(* EXCLUDE (uuid)), '0') FROM ({STUDENT_NUMBER_TEXTS})"""

STUDENT_NUMBERS = f"""
SELECT uuid, trunc({parse_decimal("t.job_id")})::BIGINT AS job_id,
    trunc({parse_decimal("t.num_course_taken")})::BIGINT AS num_course_taken,
    trunc({parse_decimal("t.career_path_id")})::BIGINT AS career_path_id,
    {parse_decimal("t.time_spent_hrs")} AS time_spent_hrs,
    {parse_decimal_null_as_zero("t.job_id")} + {parse_decimal_null_as_zero("t.num_course_taken")}
        + {parse_decimal_null_as_zero("t.career_path_id")}
        + {parse_decimal_null_as_zero("t.time_spent_hrs")} IS NULL AS rejected
FROM ({STUDENT_NUMBER_TEXTS}) t"""

STUDENTS_WITH_DIMENSIONS = f"""
SELECT * FROM {clean_students("students")}
LEFT JOIN (SELECT DISTINCT * FROM courses) USING (career_path_id)
LEFT JOIN (SELECT DISTINCT * FROM student_jobs) USING (job_id)"""

PATH_COMPLETIONS = f"""
SELECT uuid, career_path_id, time_spent_hrs, hours_to_complete, _completed_path
FROM {build_mart_query("students")}"""

MART_ROW_COUNT_CHECK = f"""
SELECT check_name, observed, expected, observed = expected AS passed
FROM ({audit_checks("students", 1)}) WHERE check_name = 'row_count'"""

MART_NULL_CHECK = f"""
SELECT check_name, observed, expected, observed = expected AS passed
FROM ({audit_checks("students", 1)}) WHERE check_name = 'no_nulls'"""
