"""Skater scoring: totals, leaderboards and streaks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.functions.text import label
from millrace.operators.aggregates import (
    first_non_null,
    group_aggregates,
    group_sum,
    last_non_null,
)
from millrace.operators.joins import with_group_aggregates, with_group_values
from millrace.operators.ranking import top_k
from millrace.operators.timeseries import daily_top_k, find_streaks, totals_to_date
from millrace.plans.hockey.archive import (
    GAME_KEY,
    PLAYER_SEASON,
    SKATER,
    read_games,
    read_grouped_games,
    read_rosters,
    inner_join_rosters,
    with_real_date,
)
from millrace.storage.scratch import materialize

SCORING_STATS = ("goals", "assists", "points")


def top_scorers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each season's top ``k`` scorers by points, with a chart label.

    Scorers are grouped by name and current team, as on the chart, so teammates with the same name
    are aggregated together.
    """
    scorer_key = ["first_name", "last_name", "current_team"]
    seasons = read_grouped_games(spark, data_dir, SKATER, *PLAYER_SEASON)
    player_totals = seasons.transform(group_sum, PLAYER_SEASON, SCORING_STATS).rows()
    enriched_totals = inner_join_rosters(player_totals, read_rosters(spark, data_dir))
    scorers = group_sum(enriched_totals, ["season_id", *scorer_key], SCORING_STATS)
    leaders = top_k(scorers, k, [F.desc("points"), *scorer_key], ["season_id"])
    return leaders.select(
        "season_id",
        "place",
        *scorer_key,
        *SCORING_STATS,
        label(*scorer_key).alias("label"),
    )


def best_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the archive's top ``k`` single-game performances, ranked by points, then goals."""
    order_by = [F.desc_nulls_last("points"), F.desc_nulls_last("goals"), *GAME_KEY]
    games = read_games(spark, data_dir, SKATER).select(*GAME_KEY, *SCORING_STATS)
    return top_k(games, k, order_by).select("place", *games.columns)


def team_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each team's goals, assists and points per season."""
    return group_sum(
        read_games(spark, data_dir, SKATER), ["season_id", "team_abbrev"], SCORING_STATS
    )


def skater_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skater's season totals, shooting rate and points per 60 minutes.

    Points per 60 minutes excludes games with a null time on ice.
    """
    totals = read_grouped_games(spark, data_dir, SKATER, *PLAYER_SEASON).transform(
        group_sum,
        PLAYER_SEASON,
        [*SCORING_STATS, "plus_minus", "shots", "pim", "toi_in_seconds"],
        games=F.count("*"),
        timed_points=total(F.when(F.isnotnull("toi_in_seconds"), F.col("points"))),
    )
    rates = {
        "shooting_rate": F.try_divide("goals", "shots"),
        "points_per_60": F.try_divide(F.col("timed_points") * 3600.0, "toi_in_seconds"),
    }
    return totals.rows().withColumns(rates).drop("timed_points")


def team_scoring_leaders(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` scorers per team and season, with their share of the team's points."""
    team_key = ["season_id", "team_abbrev"]
    seasons = read_grouped_games(spark, data_dir, SKATER, *PLAYER_SEASON)
    totals = seasons.transform(group_sum, [*team_key, "player_id"], ["goals", "points"])
    players = materialize(totals.rows())
    leaders = top_k(
        players, k, [F.desc("points"), F.desc("goals"), "player_id"], team_key
    )
    team_points = players.groupBy(*team_key).agg(F.sum("points").alias("team_points"))
    return with_group_values(leaders, team_points, team_key).select(
        *team_key,
        "place",
        "player_id",
        "goals",
        "points",
        "team_points",
        F.try_divide("points", "team_points").alias("points_share"),
    )


def _select_dated_points(games: DataFrame) -> DataFrame:
    return with_real_date(games).select(*GAME_KEY, "game_date", "points")


def point_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's longest point streak per season, choosing the earliest on a tie."""
    seasons = read_grouped_games(spark, data_dir, SKATER, *PLAYER_SEASON).transform(
        _select_dated_points
    )
    scoring_games = find_streaks(seasons, ["game_date", "game_id"], F.col("points") > 0)
    streak = F.struct(
        F.count("*").alias("streak_games"),
        F.sum("points").alias("streak_points"),
        F.min("game_date").alias("start_date"),
        F.max("game_date").alias("end_date"),
    )
    longest_streak = F.max_by(
        "streak", F.struct("streak.streak_games", -F.col("streak_id"))
    )
    return (
        scoring_games.groupBy(*PLAYER_SEASON, "streak_id")
        .agg(streak.alias("streak"))
        .groupBy(*PLAYER_SEASON)
        .agg(longest_streak.alias("longest"), F.count("*").alias("streak_count"))
        .select(*PLAYER_SEASON, "longest.*", "streak_count")
    )


def points_race(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the cumulative scoring leaderboard after every game day of each season."""
    seasons = read_grouped_games(spark, data_dir, SKATER, *PLAYER_SEASON).transform(
        _select_dated_points
    )
    running_totals = seasons.transform(
        totals_to_date,
        PLAYER_SEASON,
        "game_date",
        including_day=True,
        games_to_date=F.lit(1),
        points_to_date=F.col("points"),
    )
    order_by = [F.desc("points_to_date"), "player_id"]
    leaders = daily_top_k(
        running_totals.rows(), ["season_id"], "player_id", "game_date", order_by, k
    )
    return leaders.select(
        "season_id",
        "game_date",
        "place",
        "player_id",
        "games_to_date",
        "points_to_date",
    )


def skater_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's first and last game date and team, with the archive's date range."""
    order_by = ["game_date", "game_id", "season_id"]
    players = read_grouped_games(spark, data_dir, SKATER, "player_id").transform(
        with_real_date
    )
    careers = players.transform(
        group_aggregates,
        ["player_id"],
        games=F.count("*"),
        first_date=F.min("game_date"),
        last_date=F.max("game_date"),
        first_team=first_non_null("team_abbrev", order_by),
        last_team=last_non_null("team_abbrev", order_by),
    )
    return with_group_aggregates(
        materialize(careers.rows()),
        by=[],
        archive_first_date=F.min("first_date"),
        archive_last_date=F.max("last_date"),
    )
