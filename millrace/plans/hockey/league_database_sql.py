"""DuckDB SQL equivalents of the league database tables and load report."""

from millrace.plans.hockey.archive_sql import (
    GAME_KEY,
    GOALIE_GAMES,
    MATCHUP,
    SKATER_GAMES,
)
from millrace.plans.sql_parts import latest_per_key, total, union_all

TEAM_DIMENSION = f"""
SELECT franchise_id AS id, abbr, name, logo, conference.name AS conference,
    division.name AS division
FROM {latest_per_key("teams", "franchise_id")} WHERE franchise_id IS NOT NULL"""

GOALIE_LOG_TABLE = f"""
SELECT {GAME_KEY}, game_date, {MATCHUP}, toi_in_seconds, goals, assists, pim, games_started,
    decision, shots_against, goals_against, save_pctg, shutouts
FROM {GOALIE_GAMES}"""

_NO_TOTALS = "NULL::BIGINT AS total_goals, NULL::BIGINT AS total_toi_seconds"
_TOTALS = f"{total('goals')}, {total('toi_in_seconds')}"

LEAGUE_DATABASE_LOAD = union_all(
    f"""SELECT '{name}' AS table_name, records, rejected,
        records - rejected - stored_rows AS replaced, contents.*
    FROM (SELECT count(DISTINCT record_id) AS records,
            count(DISTINCT record_id) FILTER ({key} IS NULL) AS rejected FROM {source})
    POSITIONAL JOIN (SELECT count(*) AS stored_rows, count(DISTINCT {team_column}) AS team_codes, {totals}
            FROM {target}) contents"""
    for name, source, key, target, team_column, totals in [
        (
            "teams_info",
            "teams",
            "franchise_id",
            f"({TEAM_DIMENSION})",
            "abbr",
            _NO_TOTALS,
        ),
        (
            "players_info",
            "players",
            "id",
            latest_per_key("players", "id"),
            "current_team",
            _NO_TOTALS,
        ),
        (
            "skaters_game_logs",
            "skater_games",
            "game_id",
            SKATER_GAMES,
            "team_abbrev",
            _TOTALS,
        ),
        (
            "goalies_game_logs",
            "goalie_games",
            "game_id",
            GOALIE_GAMES,
            "team_abbrev",
            _TOTALS,
        ),
    ]
)
