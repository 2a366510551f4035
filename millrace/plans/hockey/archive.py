"""The archive of ingested records, and the cleaned views that the other modules build on.

Loads overlap and include corrections, so a team, player or game can have many records. The most
recently loaded record takes precedence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import SourceError
from millrace.functions.measures import nan_to_null
from millrace.functions.parsing import parse_date, parse_duration
from millrace.operators.cleaning import split_by, unwrap_nested_columns
from millrace.operators.duplicates import latest_per_key
from millrace.operators.joins import join_one_to_one
from millrace.operators.ordered import Groups
from millrace.sources.parquet import read_table

LOAD_ORDER = ("loaded_at", "record_id")

# Keys for a player's game in the archive, a player's game in the warehouse, and a player's season.
GAME_KEY = ("game_id", "player_id", "season_id")
DAY_KEY = ("game_date", "game_id", "player_id")
PLAYER_SEASON = ("season_id", "player_id")
_ROSTER_KEYS = {"season_id": "season_id", "player_id": "id"}

MATCHUP_COLUMNS = ("team_abbrev", "opponent_abbrev", "home_road_flag")
PLAYER_COLUMNS = (
    "id",
    "headshot",
    "first_name",
    "last_name",
    "sweater_number",
    "position_code",
    "shoots_catches",
    "height_in_centimeters",
    "weight_in_kilograms",
    "birth_date",
    "birth_country",
    "current_team",
)
SKATER_STATS = (
    "goals",
    "assists",
    "points",
    "plus_minus",
    "power_play_goals",
    "power_play_points",
    "game_winning_goals",
    "ot_goals",
    "shots",
    "shifts",
    "shorthanded_goals",
    "shorthanded_points",
    "pim",
)
GOALTENDING_STATS = (
    "games_started",
    "decision",
    "shots_against",
    "goals_against",
    "save_pctg",
    "shutouts",
)


@dataclass(frozen=True)
class Role:
    """A player role (skater or goalie) with its archive table, base stats and stats added later."""

    name: str
    table: str
    stats: tuple[str, ...]
    newer_stats: tuple[str, ...]

    @property
    def game_columns(self) -> tuple[str, ...]:
        """The columns of a typed game record in the warehouse."""
        return (*DAY_KEY, "season_id", *MATCHUP_COLUMNS, *self.stats, "toi_in_seconds")


SKATER = Role("skater", "skater_games", SKATER_STATS, ("hits",))
GOALIE = Role(
    "goalie",
    "goalie_games",
    ("goals", "assists", *GOALTENDING_STATS, "pim"),
    ("saves",),
)


def typed_games(games: DataFrame) -> DataFrame:
    """Parse ``game_date`` and add ``toi_in_seconds``. Unparseable values and NaN become null."""
    columns = {
        "game_date": parse_date("game_date"),
        "toi_in_seconds": parse_duration("toi"),
    }
    if "save_pctg" in games.columns:
        columns["save_pctg"] = nan_to_null("save_pctg")
    return games.withColumns(columns)


def split_by_date_validity(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into typed rows with a valid date and raw rows without one."""
    valid, invalid = split_by(records, parse_date("game_date").isNotNull())
    return typed_games(valid), invalid


def latest_games(records: DataFrame) -> DataFrame:
    """Return the latest record for each player and game, without converting types."""
    return latest_per_key(records, GAME_KEY, LOAD_ORDER)


def with_real_date(games: DataFrame) -> DataFrame:
    """Filter typed games to those with a valid date."""
    return games.filter(F.col("game_date").isNotNull())


def read_games(spark: SparkSession, data_dir: str, role: Role) -> DataFrame:
    """Read a role's games, deduplicated to one typed row per player and game."""
    return typed_games(latest_games(read_table(spark, data_dir, role.table)))


def group_games(records: DataFrame, keys: Sequence[str]) -> Groups:
    """Return one typed row per player and game, grouped by a subset of ``GAME_KEY``.

    Deduplication and later per-group operations share a single shuffle. Types are converted
    first to reduce the shuffle size.
    """
    return Groups.of(typed_games(records), keys).transform(latest_games)


def read_grouped_games(
    spark: SparkSession, data_dir: str, role: Role, *keys: str
) -> Groups:
    """Read a full archive table and apply :func:`group_games`."""
    return group_games(read_table(spark, data_dir, role.table), keys)


def read_team_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``team_abbr`` of every team record. Raise :class:`SourceError` if there are none."""
    teams = read_table(spark, data_dir, "teams").select(
        F.col("abbr").alias("team_abbr")
    )
    if teams.isEmpty():
        raise SourceError(f"there are no teams in {data_dir}")
    return teams


def flat_teams(records: DataFrame) -> DataFrame:
    """Flatten conference and division to their names and rename ``franchise_id`` to ``id``."""
    flattened = unwrap_nested_columns(records, ["conference", "division"], "name")
    return flattened.withColumnRenamed("franchise_id", "id")


def flat_players(records: DataFrame) -> DataFrame:
    """Flatten player names to their default spelling."""
    return unwrap_nested_columns(records, ["first_name", "last_name"], "default")


def read_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest flattened record for each player and season."""
    players = flat_players(read_table(spark, data_dir, "players"))
    latest = latest_per_key(players, ["season_id", "id"], LOAD_ORDER)
    return latest.select("season_id", *PLAYER_COLUMNS)


def with_roster(grouped_games: Groups, rosters: DataFrame) -> DataFrame:
    """Left join games grouped by ``PLAYER_SEASON`` to the player's roster entry for that season."""
    return grouped_games.attach(rosters, _ROSTER_KEYS)


def inner_join_rosters(totals: DataFrame, rosters: DataFrame) -> DataFrame:
    """Inner join ``totals``, which must have one row per player and season, to the rosters."""
    return join_one_to_one(totals, rosters, _ROSTER_KEYS, "inner")
