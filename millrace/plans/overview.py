"""Data quality checks and summary statistics across the subscriber and hockey tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.cleaning import cast_numeric, fill_defaults, union_with_source
from millrace.operators.ordered import Groups
from millrace.operators.profiling import approx_profile
from millrace.operators.quality import primary_key_report
from millrace.operators.quantiles import describe
from millrace.plans.hockey.archive import GAME_KEY, GOALIE, SKATER, read_games
from millrace.sources.parquet import read_table

# Natural keys repeat across loads in the landing tables, so their primary keys include loaded_at.
PRIMARY_KEYS = {
    "students": ("uuid",),
    "courses": ("career_path_id",),
    "student_jobs": ("job_id",),
    "teams": ("loaded_at", "franchise_id"),
    "players": ("loaded_at", "id"),
    "skater_games": ("loaded_at", *GAME_KEY),
    "goalie_games": ("loaded_at", *GAME_KEY),
}
LARGE_TABLES = ("students", "players", "skater_games", "goalie_games")


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each source table for null or duplicate keys, ignoring exact duplicate rows."""
    reports = {}
    for name, keys in PRIMARY_KEYS.items():
        df = read_table(spark, data_dir, name)
        if "record_id" in df.columns:
            # record_id is enough to identify exact duplicates, so prune the other columns.
            df = df.select("record_id", *keys)
        deduplicated = Groups.of(df, keys).transform(lambda rows: rows.distinct())
        reports[name] = primary_key_report(deduplicated.rows(), keys)
    return union_with_source(reports, "table_name")


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for each game and study measure."""
    tables = {}
    for role in (SKATER, GOALIE):
        games = read_games(spark, data_dir, role).select(*role.stats, "toi_in_seconds")
        tables[role.table] = games.select(
            *[name for name, dtype in games.dtypes if dtype != "string"]
        )

    study_columns = ("num_course_taken", "time_spent_hrs")
    students = fill_defaults(
        read_table(spark, data_dir, "students"), dict.fromkeys(study_columns, 0)
    )
    students = cast_numeric(
        students, dict.fromkeys(study_columns, "double"), flag="has_junk"
    )
    return describe({**tables, "students": students.select(*study_columns)})


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null and approximate distinct counts for the large tables' flat columns."""
    profiles = {}
    for name in LARGE_TABLES:
        df = read_table(spark, data_dir, name)
        flat_columns = [
            column for column, dtype in df.dtypes if dtype in ("bigint", "string")
        ]
        profiles[name] = approx_profile(df, flat_columns)
    return union_with_source(profiles, "table_name").select(
        "table_name", "column_name", "row_count", "null_count", "distinct_estimate"
    )
