"""Team reports: standings, home/road splits, calendars and strength ratings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.operators.aggregates import group_aggregates, group_sum
from millrace.operators.duplicates import latest_per_key
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import count_preceding_rows
from millrace.operators.ratings import compute_margin_ratings
from millrace.operators.timeseries import densify_calendar
from millrace.plans.hockey.archive import (
    GOALIE,
    LOAD_ORDER,
    SKATER,
    flat_teams,
    read_games,
    read_grouped_games,
)
from millrace.sources.parquet import read_table
from millrace.storage.scratch import materialize

_TEAM_SEASON = ("season_id", "team_abbrev")

# Goalie decisions, best first: win, overtime loss, loss.
_DECISIONS = {"W": "wins", "O": "ot_losses", "L": "losses"}

_AVERAGE_RATING = 100
_PRIOR_GAMES = 5


def _aggregate_team_games(
    spark: SparkSession, data_dir: str, *extra_keys: str
) -> DataFrame:
    """Sum skater goals and shots by team, game and ``extra_keys``, excluding null keys."""
    games = read_grouped_games(spark, data_dir, SKATER, "game_id")
    keys = [*_TEAM_SEASON, "game_id", *extra_keys]
    return games.transform(group_sum, keys, ["goals", "shots"]).rows()


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's division standings from goalie decisions.

    A win is worth two points and an overtime loss one. Wins break ties; other ties share a rank.
    """
    decision_rank = F.array_position(F.lit(list(_DECISIONS)), F.col("decision"))
    decisions = read_games(spark, data_dir, GOALIE).filter(decision_rank > 0)
    results = group_aggregates(
        decisions, [*_TEAM_SEASON, "game_id"], result=F.min(decision_rank)
    )
    counts = {
        name: F.count_if(F.col("result") == n)
        for n, name in enumerate(_DECISIONS.values(), 1)
    }
    records = group_aggregates(results, _TEAM_SEASON, **counts)

    teams = latest_per_key(
        flat_teams(read_table(spark, data_dir, "teams")), ["abbr"], LOAD_ORDER
    )
    standings = lookup_join(
        records, teams.select("abbr", "division"), {"team_abbrev": "abbr"}
    ).selectExpr(
        *_TEAM_SEASON,
        "coalesce(division, 'Unknown') AS division",
        *counts,
        "2 * wins + ot_losses AS standing_points",
    )
    partition_by = ["season_id", "division"]
    order_by = ["standing_points", "wins"]
    ranked = count_preceding_rows(
        materialize(standings), partition_by, order_by, "ahead", descending=True
    )
    return ranked.selectExpr(*standings.columns, "ahead + 1 AS division_rank")


def home_road_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's games, goals and shots into separate home and road columns."""

    def build_split_aggregates(prefix: str, flag: str) -> list[Column]:
        in_split = F.col("home_road_flag") == flag
        games = F.count_if(in_split)
        goals = total(F.when(in_split, F.col("goals")))
        return [
            games.alias(f"{prefix}_games"),
            goals.alias(f"{prefix}_goals"),
            total(F.when(in_split, F.col("shots"))).alias(f"{prefix}_shots"),
            F.try_divide(goals, games).alias(f"{prefix}_goals_per_game"),
        ]

    team_games = _aggregate_team_games(spark, data_dir, "home_road_flag")
    team_games = team_games.filter(F.col("home_road_flag").isin("H", "R"))
    return team_games.groupBy(*_TEAM_SEASON).agg(
        *build_split_aggregates("home", "H"), *build_split_aggregates("road", "R")
    )


def team_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return games and goals per team for every day of the season; goals are null on days off."""
    team_games = _aggregate_team_games(spark, data_dir, "game_date")
    daily = group_sum(
        team_games, [*_TEAM_SEASON, "game_date"], ["goals"], games=F.count("*")
    )
    calendar = densify_calendar(
        materialize(daily), _TEAM_SEASON, "game_date", ["season_id"]
    )
    return calendar.fillna({"games": 0})


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each season's teams by opponent-adjusted goal margin; 100 is average.

    Only games with exactly two teams count. A prior of five draws regularizes the ratings of teams
    with few games.
    """
    scores = _aggregate_team_games(spark, data_dir)
    score = F.struct("team_abbrev", "goals")
    games = scores.groupBy("season_id", "game_id").agg(
        F.count("*").alias("teams"),
        F.min(score).alias("one"),
        F.max(score).alias("other"),
    )

    def build_result(team: str, opponent: str) -> Column:
        return F.struct(
            F.col(f"{team}.team_abbrev"),
            F.col(f"{opponent}.team_abbrev").alias("opponent"),
            (F.col(f"{team}.goals") - F.col(f"{opponent}.goals")).alias("goal_margin"),
        )

    result_per_team = F.inline(
        F.array(build_result("one", "other"), build_result("other", "one"))
    )
    results = games.filter("teams = 2").select("season_id", result_per_team)
    ratings = compute_margin_ratings(
        results, ["season_id"], "team_abbrev", "opponent", "goal_margin", _PRIOR_GAMES
    )
    return ratings.withColumn("rating", F.col("rating") + _AVERAGE_RATING)
