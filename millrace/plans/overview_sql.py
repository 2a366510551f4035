"""DuckDB SQL equivalents of the data quality checks and summary statistics across all tables."""

from millrace.plans.hockey.archive_sql import GOALIE_GAMES, SKATER_GAMES
from millrace.plans.overview import LARGE_TABLES, PRIMARY_KEYS
from millrace.plans.sql_parts import parse_decimal, flat_columns, total, union_all


def _get_measure_columns(table: str) -> list[str]:
    columns = flat_columns(table).items()
    return [
        name
        for name, dtype in columns
        if dtype == "bigint" and not name.endswith("_id")
    ]


CHECK_PRIMARY_KEYS = union_all(
    f"""SELECT '{table}' AS table_name, {total("n")} AS row_count,
        {total("CASE WHEN lacks_key THEN n END")} AS null_key_rows,
        count(*) FILTER (NOT lacks_key AND n > 1) AS repeated_keys,
        {total("CASE WHEN NOT lacks_key THEN n - 1 END")} AS extra_rows,
        null_key_rows = 0 AND repeated_keys = 0 AS passed
    FROM (
        SELECT {" OR ".join(f"{key} IS NULL" for key in keys)} AS lacks_key, count(*) AS n
        FROM (SELECT DISTINCT * FROM {table}) GROUP BY {", ".join(keys)})"""
    for table, keys in PRIMARY_KEYS.items()
)

DESCRIBE_NUMERIC = f"""
WITH skater_games_measures AS MATERIALIZED {SKATER_GAMES},
goalie_games_measures AS MATERIALIZED {GOALIE_GAMES},
students_measures AS (
    SELECT {parse_decimal("coalesce(num_course_taken, '0')")} AS num_course_taken,
        {parse_decimal("coalesce(time_spent_hrs, '0')")} AS time_spent_hrs
    FROM students)
""" + union_all(
    f"""SELECT '{table}' AS table_name, '{measure}' AS column_name, count(v) AS value_count,
        avg(v) AS mean, stddev_samp(v) AS std_dev, min(v) AS min_value,
        quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
        max(v) AS max_value
    FROM (SELECT {measure}::DOUBLE AS v FROM {table}_measures)"""
    for table, measures in {
        "skater_games": [*_get_measure_columns("skater_games"), "toi_in_seconds"],
        "goalie_games": [
            *_get_measure_columns("goalie_games"),
            "save_pctg",
            "toi_in_seconds",
        ],
        "students": ["num_course_taken", "time_spent_hrs"],
    }.items()
    for measure in measures
)

EXACT_DISTINCT_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_estimate
    FROM {table}"""
    for table in LARGE_TABLES
    for column in flat_columns(table)
)
