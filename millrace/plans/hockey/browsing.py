"""Exploratory queries for game tables that are too large to inspect directly."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_date, parse_duration
from millrace.functions.sketches import distinct_sketch
from millrace.operators import quantiles
from millrace.operators.aggregates import bounds, group_aggregates
from millrace.operators.cleaning import union_with_source
from millrace.operators.ordered import with_global_row_number
from millrace.operators.profiling import profile
from millrace.operators.ranking import head_tail, sample_rows
from millrace.plans.hockey.archive import (
    GOALIE,
    GOALTENDING_STATS,
    LOAD_ORDER,
    SKATER,
    read_games,
    typed_games,
)
from millrace.sources.parquet import read_table


def all_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both raw game tables, dropping nicknames and the derived save percentage."""
    tables = {
        role.table: read_table(spark, data_dir, role.table) for role in (SKATER, GOALIE)
    }
    columns = ["source_table", *tables[SKATER.table].columns, *GOALTENDING_STATS]
    records = union_with_source(tables, "source_table").select(columns)
    return records.drop("common_name", "opponent_common_name", "save_pctg")


def archive_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive table's row count and column positions, types and non-null counts."""
    names = ("teams", "players", SKATER.table, GOALIE.table)
    profiles = {name: profile(read_table(spark, data_dir, name)) for name in names}
    return union_with_source(profiles, "table_name").drop("null_count", "null_pct")


def first_and_last_records(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the first and last ``n`` skater records in load order."""
    columns = ["record_id", "loaded_at", "game_id", "player_id", "game_date", "points"]
    records = read_table(spark, data_dir, SKATER.table).select(columns)
    return head_tail(records, n, LOAD_ORDER).select("table_end", "place", *columns)


def sample_records(
    spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of ``n`` skater records, deterministic for a given ``seed``."""
    columns = ["record_id", "game_id", "player_id", "team_abbrev", "points"]
    records = read_table(spark, data_dir, SKATER.table).select(columns)
    return sample_rows(records, n, ["record_id"], seed)


def numbered_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to skater games, ordered by player and date (nulls last)."""
    games = read_games(spark, data_dir, SKATER).select(
        "player_id", "game_date", "game_id", "season_id", "team_abbrev", "points"
    )
    order_by = ["player_id", F.asc_nulls_last("game_date"), "game_id", "season_id"]
    return with_global_row_number(games, order_by, "row_no").select(
        "row_no", *games.columns
    )


def ice_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater record's time on ice, raw and in seconds (null if unparseable)."""
    records = read_table(spark, data_dir, SKATER.table)
    return records.select(
        "record_id", "toi", parse_duration("toi").alias("toi_in_seconds")
    )


def game_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater record's raw date string and parsed date (null if invalid)."""
    return read_table(spark, data_dir, SKATER.table).select(
        "record_id",
        F.col("game_date").alias("date_text"),
        parse_date("game_date").alias("game_date"),
    )


def goalie_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max date and save percentage of all goalie games, e.g. for chart axes."""
    return bounds(read_games(spark, data_dir, GOALIE), ["game_date", "save_pctg"])


def team_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of points, shots, shifts and ice time per team and season."""
    games = read_games(spark, data_dir, SKATER).dropna(subset=["team_abbrev"])
    measures = ["points", "shots", "shifts", "toi_in_seconds"]
    return quantiles.approx_describe(games, ["season_id", "team_abbrev"], measures)


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct skaters for each game day, its trailing 28 days and the season to date.

    Records are aggregated into one HyperLogLog sketch per day; longer windows merge the sketches.
    """
    records = typed_games(read_table(spark, data_dir, SKATER.table))
    daily_sketches = group_aggregates(
        records, ["season_id", "game_date"], sketch=distinct_sketch("player_id")
    )
    season_window = Window.partitionBy("season_id").orderBy(F.unix_date("game_date"))

    def estimate_distinct_players(frame_start: int) -> Column:
        window = season_window.rangeBetween(frame_start, Window.currentRow)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "season_id",
        "game_date",
        estimate_distinct_players(Window.currentRow).alias("players_day"),
        estimate_distinct_players(-27).alias("players_28_days"),
        estimate_distinct_players(Window.unboundedPreceding).alias("players_to_date"),
    )
