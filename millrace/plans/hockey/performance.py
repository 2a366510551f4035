"""Player performance reports that join game logs with roster data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.functions.parsing import parse_date
from millrace.functions.text import equals_ignoring_case
from millrace.functions.times import completed_years
from millrace.operators.cleaning import union_with_source
from millrace.operators.duplicates import latest_per_key
from millrace.operators.timeseries import as_of_join
from millrace.plans.hockey.archive import (
    GAME_KEY,
    GOALIE,
    GOALTENDING_STATS,
    LOAD_ORDER,
    MATCHUP_COLUMNS,
    PLAYER_COLUMNS,
    PLAYER_SEASON,
    SKATER,
    Role,
    latest_games,
    read_games,
    read_grouped_games,
    read_rosters,
    with_roster,
)
from millrace.session import run_concurrently
from millrace.sources.csv_files import write_csv
from millrace.sources.parquet import read_table, store
from millrace.storage import files
from millrace.storage.scratch import materialize, new_scratch_path

_AGE_BAND_YEARS = 5


def _performance_columns(*stats: str) -> list[str]:
    return [
        *GAME_KEY,
        "game_date",
        *MATCHUP_COLUMNS,
        *stats,
        "toi_in_seconds",
        *PLAYER_COLUMNS,
    ]


def player_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join games with season rosters, write Parquet and CSV per role, and return the union."""
    output_dir = output_dir or new_scratch_path(spark, "performance")
    rosters = materialize(read_rosters(spark, data_dir))

    def export(role: Role) -> tuple[str, DataFrame]:
        games = with_roster(
            read_grouped_games(spark, data_dir, role, *PLAYER_SEASON), rosters
        )
        table_dir = files.join(output_dir, f"{role.name}_performance")
        table = store(games.select(_performance_columns(*role.stats)), table_dir)
        write_csv(table, f"{table_dir}_csv")
        return role.name, table

    tables = dict(
        run_concurrently(spark, lambda: export(SKATER), lambda: export(GOALIE))
    )
    columns = _performance_columns(*SKATER.stats, *GOALTENDING_STATS)
    return union_with_source(tables, "player_role").select("player_role", *columns)


def goalie_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join goalie games with season rosters; unmatched goalies get null roster columns."""
    seasons = read_grouped_games(spark, data_dir, GOALIE, *PLAYER_SEASON)
    games = with_roster(seasons, read_rosters(spark, data_dir))
    return games.select(_performance_columns(*GOALIE.stats))


def games_of_nationals(
    spark: SparkSession, data_dir: str, country: str = "CAN"
) -> DataFrame:
    """Return the games of skaters whose birth country is ``country`` in any roster record."""
    players = read_table(spark, data_dir, "players")
    nationals = players.filter(equals_ignoring_case("birth_country", country))
    records = read_table(spark, data_dir, SKATER.table)
    # If this join requires a shuffle, the deduplication below reuses its partitioning.
    matched = records.join(
        nationals.select(F.col("id").alias("player_id")), "player_id", "semi"
    )
    return latest_games(matched).select(
        *GAME_KEY, "game_date", "team_abbrev", "goals", "assists", "points"
    )


def performance_as_of_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each skater game with the player's latest roster entry as of the game date."""
    entries = read_table(spark, data_dir, "players").selectExpr(
        "id AS player_id",
        "CAST(loaded_at AS date) AS game_date",
        "loaded_at AS roster_loaded_at",
        "current_team AS roster_team",
        "position_code",
        *LOAD_ORDER,
    )
    snapshots = latest_per_key(entries, ["player_id", "game_date"], LOAD_ORDER).drop(
        *LOAD_ORDER
    )
    games = read_games(spark, data_dir, SKATER).select(
        *GAME_KEY, "game_date", "team_abbrev"
    )
    records = read_table(spark, data_dir, SKATER.table)
    joined = as_of_join(
        games, snapshots, ["player_id"], "game_date", sized_like=records
    )
    return joined.withColumn(
        "team_matches", F.col("roster_team") == F.col("team_abbrev")
    )


def scoring_by_player_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring by season, position, birth country and age band.

    Age is calculated at the game date; ``age_band`` is -1 if unknown.
    """
    rosters = read_rosters(spark, data_dir).withColumns(
        {
            "position_code": F.upper("position_code"),
            "birth_country": F.upper("birth_country"),
            "birth_date": parse_date("birth_date"),
        }
    )
    age = completed_years("birth_date", "game_date")
    return (
        with_roster(
            read_grouped_games(spark, data_dir, SKATER, *PLAYER_SEASON), rosters
        )
        .withColumn("age_band", age - age % _AGE_BAND_YEARS)
        .fillna(
            {"position_code": "Unknown", "birth_country": "Unknown", "age_band": -1}
        )
        .groupBy("season_id", "position_code", "birth_country", "age_band")
        .agg(
            F.count_distinct("player_id").alias("player_count"),
            F.count("*").alias("appearances"),
            total("goals").alias("goals"),
            total("points").alias("points"),
            (total("points") / F.count("*")).alias("points_per_game"),
        )
    )
