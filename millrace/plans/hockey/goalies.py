"""Goalie save percentage reports: per game, aggregated, ranked and over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import pooled_success_rate, success_rate, total
from millrace.functions.text import label
from millrace.operators.aggregates import group_aggregates, qualification_threshold
from millrace.operators.cleaning import union_by_name
from millrace.operators.joins import (
    filter_above_threshold,
    lookup_join,
    semi_join,
    with_group_values,
)
from millrace.operators.ordered import count_preceding_rows
from millrace.operators.ranking import top_k
from millrace.operators.timeseries import (
    densify_calendar,
    interpolate_gaps,
    rolling_mean,
)
from millrace.plans.hockey.archive import (
    GAME_KEY,
    GOALIE,
    PLAYER_SEASON,
    group_games,
    latest_games,
    read_games,
    read_grouped_games,
    read_rosters,
    inner_join_rosters,
    with_real_date,
)
from millrace.sources.parquet import read_table
from millrace.storage.scratch import materialize

# To qualify for ranking, games played must exceed this share of mean goalie appearances per team.
QUALIFYING_SHARE = 0.35
ROLLING_WINDOW_GAMES = 5

_GOALIE_DAY = (*PLAYER_SEASON, "game_date")
_FACED_SHOTS = "goals_against IS NOT NULL AND shots_against > 0"


def with_save_pct(games: DataFrame) -> DataFrame:
    """Add ``save_pct`` from each row's shots and goals against; null if no shots were faced."""
    return games.withColumn("save_pct", success_rate("goals_against", "shots_against"))


def game_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the save percentage for each goalie and game."""
    games = read_games(spark, data_dir, GOALIE)
    return with_save_pct(games.select(*GAME_KEY, "shots_against", "goals_against"))


def team_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's save percentage per season, pooled over all shots its goalies faced."""
    return group_aggregates(
        read_games(spark, data_dir, GOALIE),
        ["season_id", "team_abbrev"],
        save_pct=pooled_success_rate("goals_against", "shots_against"),
    )


def goalie_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games, games with a date, and shots and goals against per goalie and season."""
    records = read_table(spark, data_dir, GOALIE.table)
    return group_aggregates(
        latest_games(records),
        PLAYER_SEASON,
        games_played=F.count("*"),
        dated_games=F.count("game_date"),
        shots_against=total("shots_against"),
        goals_against=total("goals_against"),
    )


def _read_totals_with_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    rosters = read_rosters(spark, data_dir).select(
        "season_id",
        "id",
        "current_team",
        label("first_name", "last_name", "current_team").alias("label"),
    )
    return inner_join_rosters(goalie_season_totals(spark, data_dir), rosters)


def _compute_min_games(totals: DataFrame) -> DataFrame:
    return qualification_threshold(
        totals,
        "current_team",
        F.sum("dated_games"),
        QUALIFYING_SHARE,
        "min_games",
        ["season_id"],
    )


def _get_qualified_goalies(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = materialize(_read_totals_with_roster(spark, data_dir))
    return filter_above_threshold(
        totals, "games_played", _compute_min_games(totals), ["season_id"]
    )


def _get_save_pct_leaders(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    order_by = [F.desc_nulls_last("save_pct"), "player_id"]
    return top_k(
        with_save_pct(_get_qualified_goalies(spark, data_dir)),
        k,
        order_by,
        ["season_id"],
    )


def qualifying_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's games-played threshold that a goalie must exceed to be ranked."""
    return _compute_min_games(_read_totals_with_roster(spark, data_dir))


def qualified_goalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rostered goalies who exceed the games-played threshold."""
    return _get_qualified_goalies(spark, data_dir).select(
        *PLAYER_SEASON, "games_played", "min_games"
    )


def qualified_rate_leaders(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each season's top ``k`` qualified goalies by pooled save percentage."""
    return _get_save_pct_leaders(spark, data_dir, k).select(
        "season_id",
        "place",
        "player_id",
        "games_played",
        "shots_against",
        "goals_against",
        "save_pct",
        "min_games",
    )


def _compute_rolling_save_pct(records: DataFrame) -> DataFrame:
    def compute_game_save_pct(games: DataFrame) -> DataFrame:
        game_rates = with_save_pct(with_real_date(games))
        return game_rates.select(*PLAYER_SEASON, "game_id", "game_date", "save_pct")

    seasons = group_games(records, PLAYER_SEASON).transform(compute_game_save_pct)
    rolling = rolling_mean(
        seasons, ["game_date", "game_id"], "save_pct", ROLLING_WINDOW_GAMES
    )
    return rolling.withColumnsRenamed(
        {"rolling_count": "rates_in_window", "rolling_mean": "rolling_save_pct"}
    )


def rolling_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated goalie game with the unweighted five-game rolling mean of ``save_pct``."""
    return _compute_rolling_save_pct(read_table(spark, data_dir, GOALIE.table))


def rolling_rate_trend(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Interpolate the top ``k`` goalies' rolling save percentage onto a shared daily calendar."""
    leaders = _get_save_pct_leaders(spark, data_dir, k).withColumnRenamed(
        "save_pct", "season_save_pct"
    )
    leaders = materialize(leaders.select(*PLAYER_SEASON, "season_save_pct", "label"))
    records = semi_join(
        read_table(spark, data_dir, GOALIE.table), leaders, PLAYER_SEASON
    )

    latest_rate = F.max_by("rolling_save_pct", "game_id").alias("rolling_save_pct")
    game_days = materialize(
        _compute_rolling_save_pct(records).groupBy(*_GOALIE_DAY).agg(latest_rate)
    )
    played = game_days.select(*_GOALIE_DAY, F.lit(True).alias("played"))
    calendar_input = union_by_name([played, leaders.select(*PLAYER_SEASON)])
    calendar = densify_calendar(
        calendar_input, PLAYER_SEASON, "game_date", within=["season_id"]
    )
    daily_rates = interpolate_gaps(
        game_days, PLAYER_SEASON, "game_date", "rolling_save_pct"
    )
    trend = lookup_join(
        calendar.fillna({"played": False}),
        daily_rates.drop("interpolated"),
        _GOALIE_DAY,
    )
    return lookup_join(trend, leaders, PLAYER_SEASON)


def daily_save_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily save percentage between each goalie's first and last game of a season."""
    seasons = read_grouped_games(spark, data_dir, GOALIE, *PLAYER_SEASON)
    games = with_real_date(seasons.rows()).filter(_FACED_SHOTS)
    latest_rate = F.max_by("save_pct", "game_id").alias("save_pct")
    game_days = with_save_pct(games).groupBy(*_GOALIE_DAY).agg(latest_rate)
    return interpolate_gaps(game_days, PLAYER_SEASON, "game_date", "save_pct")


def goalie_vs_league_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each goalie's pooled save percentage with the league's, per season.

    ``share_below`` is the fraction of goalies with a lower save percentage.
    ``expected_goals`` is what an average goalie would have conceded on the same shots.
    """
    pooled_rate = pooled_success_rate("goals_against", "shots_against")
    goalies = group_aggregates(
        read_games(spark, data_dir, GOALIE).filter(_FACED_SHOTS),
        PLAYER_SEASON,
        games=F.count("*"),
        shots_against=total("shots_against"),
        goals_against=total("goals_against"),
        save_pct=pooled_rate,
    )
    goalies = materialize(goalies)
    league_stats = group_aggregates(
        goalies, ["season_id"], league_save_pct=pooled_rate, size=F.count("*")
    )
    ranked = count_preceding_rows(goalies, ["season_id"], ["save_pct"], "below")
    return with_group_values(ranked, league_stats, ["season_id"]).selectExpr(
        *goalies.columns,
        "league_save_pct",
        "shots_against * (1 - league_save_pct) AS expected_goals",
        "below / size AS share_below",
    )
