"""DuckDB SQL equivalents of the run log reports."""

from millrace.plans.sql_parts import total

LINES = r"""(
    WITH split AS (
        SELECT DISTINCT log_id, line_no, line,
            regexp_extract(line, '(?s)^(\d\d/\d\d/\d{4} \d\d:\d\d:\d\d) - ([A-Z]+) - (.*)$',
                ['time', 'level', 'message']) AS part
        FROM run_logs)
    SELECT log_id, line_no, line, part.level AS log_level, part.message AS message,
        CASE WHEN part.time NOT LIKE '%/0000 %'
            THEN try_strptime(part.time, '%m/%d/%Y %H:%M:%S') END AS logged_at,
        try_cast(regexp_extract(part.message, '^Version (\d{1,18}): ', 1) AS BIGINT) AS version,
        regexp_replace(part.message, '^Version \d{1,18}: ', '') AS rest
    FROM split)"""


def _extract_number_after(label_pattern: str) -> str:
    return f"try_cast(regexp_extract(rest, '^{label_pattern}: ([0-9]{{1,18}})$', 1) AS BIGINT)"


_RUNS = f"""
SELECT log_id, version,
    CASE WHEN bool_or(log_level = 'ERROR') THEN 'failed'
        WHEN bool_or(rest = 'export finished') THEN 'rebuilt'
        WHEN bool_or(rest = 'source unchanged') THEN 'skipped' ELSE 'incomplete' END AS outcome,
    {total(_extract_number_after("duplicates in [^ ]+"))} AS duplicates,
    arg_max({_extract_number_after("rows before join")}, line_no) AS rows_before,
    arg_max({_extract_number_after("rows after join")}, line_no) AS rows_after, min(logged_at) AS started_at
FROM {LINES} WHERE logged_at IS NOT NULL AND version IS NOT NULL GROUP BY 1, 2"""

PARSE_RUN_LOGS = f"""
WITH events AS (SELECT * FROM {LINES} WHERE logged_at IS NOT NULL),
continued AS (
    SELECT e.log_id, e.line_no, count(*) AS extra_lines,
        string_agg(c.line, chr(10) ORDER BY c.line_no) AS detail
    FROM (SELECT * FROM {LINES} WHERE logged_at IS NULL) c
    ASOF JOIN events e ON c.log_id = e.log_id AND c.line_no > e.line_no GROUP BY 1, 2)
SELECT log_id, line_no, logged_at, log_level, version, rest AS message,
    coalesce(extra_lines, 0) AS extra_lines, detail
FROM events LEFT JOIN continued USING (log_id, line_no)"""

RUN_STATUS_FROM_LOGS = f"""
WITH events AS (SELECT * FROM {LINES} WHERE logged_at IS NOT NULL)
SELECT e.log_id, v.version, min(e.logged_at) AS started_at, max(e.logged_at) AS ended_at,
    count(*) AS line_count, count(*) FILTER (e.log_level = 'WARNING') AS warnings,
    count(*) FILTER (e.log_level = 'ERROR') AS errors,
    arg_min(e.message, e.line_no) FILTER (e.log_level = 'ERROR') AS first_error,
        errors = 0 AS passed
FROM events e ASOF JOIN (SELECT * FROM events WHERE version IS NOT NULL) v
    ON e.log_id = v.log_id AND e.line_no >= v.line_no
GROUP BY 1, 2"""

RUN_LEDGER = f"""
SELECT * EXCLUDE (started_at), CASE WHEN outcome = 'rebuilt' THEN rows_after
    - lag(rows_after) OVER (PARTITION BY log_id, outcome ORDER BY version) END AS row_growth
FROM ({_RUNS})"""

FAILURE_RECOVERY = f"""
WITH runs AS ({_RUNS})
SELECT f.log_id, f.version, f.started_at AS failed_at, r.version AS recovered_version,
    date_diff('second', f.started_at, r.started_at) AS recovery_seconds,
    (SELECT count(*) FROM runs s WHERE s.log_id = f.log_id AND s.outcome = 'skipped'
        AND s.version > f.version AND (r.version IS NULL OR s.version < r.version)) AS skipped_runs
FROM (SELECT * FROM runs WHERE outcome = 'failed') f
ASOF LEFT JOIN (SELECT * FROM runs WHERE outcome = 'rebuilt') r
    ON f.log_id = r.log_id AND f.version < r.version"""
