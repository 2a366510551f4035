"""Forecasting models and playing style clustering.

Forecasts are trained on prior seasons, with features aggregated over prior dates only. This
prevents data leakage: nothing on or after a game's date can affect its forecast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.learning.clustering import fit_clusters
from millrace.learning.regression import fit_linear_model
from millrace.operators.aggregates import group_aggregates
from millrace.operators.duplicates import filter_unique_key_rows
from millrace.operators.joins import lookup_join
from millrace.operators.timeseries import totals_to_date
from millrace.plans.hockey.archive import (
    GOALIE,
    PLAYER_SEASON,
    SKATER,
    read_games,
    read_grouped_games,
    with_real_date,
)
from millrace.storage.scratch import materialize

# Smooth form features with this many average games, so new players and teams start at the mean.
_SKATER_PRIOR_GAMES = 8
_TEAM_PRIOR_GAMES = 12

_STYLE_STATS = ("goals", "assists", "shots", "pim")


def _is_latest_season(games: DataFrame) -> Column:
    """Return a predicate that matches rows in the latest season of ``games``."""
    [(season_id,)] = games.agg(F.max("season_id")).collect()
    return F.col("season_id") == F.lit(season_id)


def skater_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skater's predicted and actual points for every game of the latest season.

    Fits a linear model on home ice and the skater's prior per-game points, shots and ice time.
    """
    games = with_real_date(read_games(spark, data_dir, SKATER)).dropna(
        subset=["points"]
    )
    stats = ("points", "shots", "toi_in_seconds")
    at_home = F.col("home_road_flag").eqNullSafe("H").cast("int").alias("at_home")
    games = materialize(
        games.select(*PLAYER_SEASON, "game_id", "game_date", at_home, *stats)
    )
    is_latest = _is_latest_season(games)
    train_df = games.filter(~is_latest)
    [means] = train_df.agg(
        *[F.coalesce(F.avg(s), F.lit(0.0)).alias(s) for s in stats]
    ).collect()

    def with_form_features(df: DataFrame, history: DataFrame) -> DataFrame:
        measures = {f"sum_{stat}": F.col(stat) for stat in stats}
        measures |= {f"games_{stat}": F.isnotnull(stat).cast("int") for stat in stats}
        prior_totals = totals_to_date(
            history, ["player_id"], "game_date", False, **measures
        )
        form_cols = [
            _shrunk_deviation_from_mean(stat, means[stat]).alias(f"form_{stat}")
            for stat in stats
        ]
        return lookup_join(
            df,
            prior_totals.select("player_id", "game_date", *form_cols),
            ["player_id", "game_date"],
        )

    features = ["at_home", *[f"form_{stat}" for stat in stats]]
    prediction = fit_linear_model(
        with_form_features(train_df, train_df),
        features,
        "points",
        "gaussian",
        fallback=F.col("form_points"),
    )
    expected_points = F.greatest(prediction, F.lit(0.0)).alias("expected_points")
    return with_form_features(games.filter(is_latest), games).select(
        "game_id", "player_id", "game_date", "points", expected_points
    )


def _shrunk_deviation_from_mean(stat: str, prior_mean: float) -> Column:
    game_count = F.col(f"games_{stat}")
    return (F.col(f"sum_{stat}") - game_count * prior_mean) / (
        game_count + _SKATER_PRIOR_GAMES
    )


def game_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home win probability and actual result for each game of the latest season.

    Fits a logistic regression on the differences in the teams' prior win, goal and shot margins.
    """
    records = with_real_date(read_games(spark, data_dir, GOALIE)).selectExpr(
        "season_id",
        "game_id",
        "game_date",
        "team_abbrev",
        "opponent_abbrev",
        "home_road_flag",
        "CASE WHEN decision = 'W' THEN 1 WHEN decision IN ('L', 'O') THEN -1 END AS wins",
        "-goals_against AS goals",
        "-shots_against AS shots",
    )
    records = materialize(records.dropna(subset=["team_abbrev", "opponent_abbrev"]))
    home_results = records.filter(
        "home_road_flag = 'H' AND wins IS NOT NULL"
    ).selectExpr(
        "season_id",
        "game_id",
        "game_date",
        "team_abbrev AS home_team",
        "opponent_abbrev AS road_team",
        "wins = 1 AS home_won",
    )
    games = materialize(filter_unique_key_rows(home_results, ["season_id", "game_id"]))
    is_latest = _is_latest_season(games)

    margins = ("wins", "goals", "shots")
    train_df = _with_team_margin_diffs(
        games.filter(~is_latest), records.filter(~is_latest), margins
    )
    prediction = fit_linear_model(
        train_df, margins, "home_won", "binomial", fallback=0.5
    )
    return _with_team_margin_diffs(games.filter(is_latest), records, margins).select(
        *games.drop("season_id").columns, prediction.alias("home_win_probability")
    )


def _with_team_margin_diffs(
    games: DataFrame, records: DataFrame, margins: tuple[str, ...]
) -> DataFrame:
    """Add the home-minus-road difference in each margin's smoothed average over prior games."""

    def select_margins(team_column: str, sign: int) -> DataFrame:
        signed_margins = [(F.col(margin) * sign).alias(margin) for margin in margins]
        return records.select(
            F.col(team_column).alias("team"), "game_date", *signed_margins
        )

    # Both goalies in a game record a decision, so each team counts two decisions per game.
    prior_totals = totals_to_date(
        select_margins("team_abbrev", 1).union(select_margins("opponent_abbrev", -1)),
        ["team"],
        "game_date",
        including_day=False,
        decisions=F.abs("wins"),
        **{margin: F.col(margin) for margin in margins},
    )
    smoothed_count = F.col("decisions") / 2 + _TEAM_PRIOR_GAMES
    means = F.struct(
        *[(F.col(margin) / smoothed_count).alias(margin) for margin in margins]
    )
    team_form = prior_totals.select("team", "game_date", means)
    for venue in ("home", "road"):
        join_keys = [f"{venue}_team", "game_date"]
        games = lookup_join(games, team_form.toDF(*join_keys, venue), join_keys)
    return games.withColumns(
        {m: F.col(f"home.{m}") - F.col(f"road.{m}") for m in margins}
    )


def skater_style_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 5, min_games: int = 10
) -> DataFrame:
    """Cluster skater seasons into playing styles based on per-game stats."""
    rates = {f"{stat}_per_game": total(stat) / F.count("*") for stat in _STYLE_STATS}
    seasons = read_grouped_games(spark, data_dir, SKATER, *PLAYER_SEASON).transform(
        group_aggregates, PLAYER_SEASON, games=F.count("*"), **rates
    )
    qualified = materialize(seasons.rows().filter(F.col("games") >= min_games))
    return qualified.withColumn(
        "style_id", fit_clusters(qualified, PLAYER_SEASON, list(rates), num_clusters)
    )
