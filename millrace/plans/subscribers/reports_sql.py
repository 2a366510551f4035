"""DuckDB SQL equivalents of the subscriber reports."""

from millrace.plans.sql_parts import flat_columns, union_all
from millrace.plans.subscribers.mart_sql import clean_students, build_mart_query

_FIELDS = (
    "career_path_id dob email job_id mailing_address name num_course_taken sex time_spent_hrs"
).split()

PATH_COMPLETION_REPORT = union_all(
    f"""SELECT '{grain}' AS grain, {path_expr} AS career_path_name, {job_expr} AS job_category,
        count(*) AS row_count, count(DISTINCT uuid) AS subscribers,
        count(*) FILTER (_completed_path) AS completed, completed / row_count AS completion_rate,
        avg(time_spent_hrs) AS mean_hours, avg(avg_salary) AS mean_salary
    FROM {build_mart_query("students")} GROUP BY 1, 2, 3 HAVING count(*) > 0"""
    for grain, path_expr, job_expr in [
        ("path_job", "career_path_name", "job_category"),
        ("path", "career_path_name", "'All'"),
        ("job", "'All'", "job_category"),
        ("total", "'All'", "'All'"),
    ]
)

_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {field})) AS {field}" for field in _FIELDS
)
_DIFFERENCES = ", ".join(
    f"CASE WHEN p.{f} IS DISTINCT FROM c.{f} THEN '{f}' END" for f in _FIELDS
)

SUBSCRIBER_CHANGELOG = f"""
SELECT uuid,
    CASE WHEN p.uuid IS NULL THEN 'added' WHEN c.uuid IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(',', {_DIFFERENCES}) END AS changed_fields
FROM (SELECT uuid, {_VALUE_SETS} FROM {clean_students("students_prior")} GROUP BY uuid) p
FULL JOIN (SELECT uuid, {_VALUE_SETS} FROM {clean_students("students")} GROUP BY uuid) c
    USING (uuid)
WHERE uuid IS NOT NULL AND changed_fields IS DISTINCT FROM ''"""

SNAPSHOT_DRIFT = """
WITH snapshots AS (
    SELECT DISTINCT *, 1 AS earlier, 0 AS later FROM students_prior
    UNION ALL SELECT DISTINCT *, 0, 1 FROM students)
""" + union_all(
    f"""SELECT '{column}' AS column_name, sum(p * (v IS NULL)::INT) AS prior_null_share,
        sum(c * (v IS NULL)::INT) AS current_null_share,
        count(v) FILTER (coalesce(p, 0) = 0) AS new_values,
        count(v) FILTER (coalesce(c, 0) = 0) AS lost_values, sum(abs(p - c)) / 2 AS distance
    FROM (
        SELECT {column} AS v, sum(earlier) / nullif(sum(sum(earlier)) OVER (), 0) AS p,
            sum(later) / nullif(sum(sum(later)) OVER (), 0) AS c
        FROM snapshots GROUP BY 1)"""
    for column in flat_columns("students")
    if column != "uuid"
)
