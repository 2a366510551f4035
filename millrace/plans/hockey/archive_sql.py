"""Cleaned views of the archive, as DuckDB subqueries for the other ``*_sql`` modules."""

from millrace.plans.hockey import archive
from millrace.plans.sql_parts import latest_per_key, parse_date, seconds

GAME_KEY = "game_id, player_id, season_id"
MATCHUP = ", ".join(archive.MATCHUP_COLUMNS)
SKATER_STATS = ", ".join(archive.SKATER.stats)
GOALIE_STATS = ", ".join(archive.GOALIE.stats)
PLAYER_COLUMNS = ", ".join(archive.PLAYER_COLUMNS)
PLAYER_LABEL = "first_name || ' ' || last_name || ' (' || current_team || ')'"


def cast_game_records(relation: str) -> str:
    """Build a subquery that parses ``game_date`` and adds the time on ice in seconds."""
    return f"""(SELECT * REPLACE ({parse_date("game_date")} AS game_date),
        {seconds("toi")} AS toi_in_seconds FROM {relation})"""


# Detect NaN by string match: DuckDB evaluates isnan from Parquet statistics, which exclude NaN.
GOALIE_RECORDS = """(
    SELECT * REPLACE (CASE WHEN save_pctg::VARCHAR NOT LIKE '%nan' THEN save_pctg END AS save_pctg)
    FROM goalie_games)"""
RAW_SKATER_GAMES = latest_per_key("skater_games", GAME_KEY)
RAW_GOALIE_GAMES = latest_per_key(GOALIE_RECORDS, GAME_KEY)
SKATER_GAMES = cast_game_records(RAW_SKATER_GAMES)
GOALIE_GAMES = cast_game_records(RAW_GOALIE_GAMES)
DATED_SKATER_GAMES = f"(SELECT * FROM {SKATER_GAMES} WHERE game_date IS NOT NULL)"
DATED_GOALIE_GAMES = f"(SELECT * FROM {GOALIE_GAMES} WHERE game_date IS NOT NULL)"

FLAT_PLAYERS = """(SELECT * REPLACE (first_name['default'] AS first_name,
    last_name['default'] AS last_name) FROM players)"""
ROSTERS = f"""(SELECT season_id, id AS player_id, {PLAYER_COLUMNS}
    FROM {latest_per_key(FLAT_PLAYERS, "season_id, id")})"""
