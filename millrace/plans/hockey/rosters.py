"""Roster reports on player and team attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import equals_ignoring_case, label
from millrace.operators.changes import build_validity_periods
from millrace.operators.cleaning import (
    split_by,
    union_with_source,
    unwrap_nested_columns,
)
from millrace.operators.duplicates import latest_per_key
from millrace.operators.joins import filter_group_extremes, with_group_values
from millrace.operators.ordered import Groups
from millrace.operators.profiling import value_counts
from millrace.plans.hockey.archive import flat_teams, read_rosters
from millrace.sources.csv_files import read_csv, write_csv
from millrace.sources.parquet import read_table
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path

_PLAYER_IDENTITY_COLUMNS = ("season_id", "id", "first_name", "last_name")


def _is_goalie_from(country: str) -> Column:
    is_goalie = equals_ignoring_case("position_code", "G")
    return is_goalie & equals_ignoring_case("birth_country", country)


def tallest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's tallest players across all positions, including ties."""
    tallest = filter_group_extremes(
        read_rosters(spark, data_dir), "height_in_centimeters", ["season_id"]
    )
    return tallest.select(
        *_PLAYER_IDENTITY_COLUMNS,
        "position_code",
        "current_team",
        "height_in_centimeters"
    )


def goalies_from_country(
    spark: SparkSession, data_dir: str, country: str = "CAN"
) -> DataFrame:
    """Return roster entries for goalies born in ``country``, matching codes case-insensitively."""
    return read_rosters(spark, data_dir).filter(_is_goalie_from(country))


def oldest_goalies(
    spark: SparkSession, data_dir: str, country: str = "CAN"
) -> DataFrame:
    """Return each season's oldest goalies from ``country``, flagged if no player is older."""
    rosters = read_rosters(spark, data_dir)
    goalies = rosters.filter(_is_goalie_from(country))
    oldest = filter_group_extremes(goalies, "birth_date", ["season_id"], greatest=False)
    min_birth_dates = rosters.groupBy("season_id").agg(
        F.min("birth_date").alias("first_birth")
    )
    return with_group_values(oldest, min_birth_dates, ["season_id"]).selectExpr(
        *_PLAYER_IDENTITY_COLUMNS,
        "current_team",
        "birth_date",
        "birth_date = first_birth AS oldest_overall"
    )


def player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rostered player as a goalie or skater. Unknown positions count as skaters."""
    rosters = read_rosters(spark, data_dir).select("season_id", "id", "position_code")
    goalies, skaters = split_by(rosters, F.col("position_code") == "G")
    return union_with_source({"goalie": goalies, "skater": skaters}, "player_role")


def player_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each rostered player's chart label, ``First Last (TEAM)``; null if a name is missing."""
    chart_label = label("first_name", "last_name", "current_team")
    return read_rosters(spark, data_dir).select(
        "season_id", "id", chart_label.alias("label")
    )


def usual_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the default value of each player record's localized name and birthplace fields."""
    localized_columns = [
        "first_name",
        "last_name",
        "birth_city",
        "birth_state_province",
    ]
    players = read_table(spark, data_dir, "players").select(
        "record_id", "id", *localized_columns
    )
    return unwrap_nested_columns(players, localized_columns, "default")


def export_rosters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every season's roster as CSV, and return the rows read back from the files."""
    export_path = files.join(
        output_dir or new_scratch_path(spark, "rosters"), "rosters_csv"
    )
    rosters = read_rosters(spark, data_dir)
    write_csv(rosters, export_path)
    return read_csv(spark, export_path, rosters.schema)


def coded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records for each value of the categorical player and team fields."""

    def count_values(records: DataFrame, *fields: str) -> DataFrame:
        return value_counts(records.select("record_id", *fields).distinct(), fields)

    players, teams = (
        read_table(spark, data_dir, name) for name in ("players", "teams")
    )
    counts = count_values(
        players, "position_code", "shoots_catches", "birth_country", "current_team"
    ).union(count_values(flat_teams(teams), "conference", "division"))
    return counts.toDF("field_name", "field_value", "records")


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each player's team, position and number across loads."""
    players = Groups.of(read_table(spark, data_dir, "players"), ["id"])
    latest_per_load = players.transform(
        lambda df: latest_per_key(df, ["id", "loaded_at"], ["record_id"])
    )
    tracked_columns = ["current_team", "position_code", "sweater_number"]
    periods = build_validity_periods(latest_per_load, "loaded_at", tracked_columns)
    return periods.withColumnRenamed("versions", "loads")
