"""DuckDB SQL equivalents of the production tables built by the season ingest."""

from millrace.plans.hockey.archive_sql import (
    GOALIE_STATS,
    MATCHUP,
    PLAYER_COLUMNS,
    SKATER_STATS,
    cast_game_records,
)
from millrace.plans.hockey.responses_sql import ROSTER_ENTRIES, explode_raw_game_entries


def _build_production_query(stat_columns: str, role_filter: str) -> str:
    return f"""
    WITH roster AS (
        SELECT run_at, id AS player_id, {PLAYER_COLUMNS} FROM {ROSTER_ENTRIES}
        WHERE season_id = 20242025 AND current_team IN (SELECT abbr FROM teams)
        QUALIFY row_number() OVER (
            PARTITION BY run_at, id ORDER BY response_id DESC, entry_no DESC) = 1)
    SELECT game_date, game_id, player_id, season_id, {MATCHUP}, {stat_columns}, toi_in_seconds,
        {PLAYER_COLUMNS}
    FROM {cast_game_records(explode_raw_game_entries())} JOIN roster USING (run_at, player_id)
    WHERE season_id = 20242025 AND game_type = 2 AND {role_filter}
        AND game_date IS NOT NULL AND game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_date, game_id, player_id
        ORDER BY run_at DESC, response_id DESC, entry_no DESC) = 1"""


SKATER_SEASON_INGEST = _build_production_query(
    f"{SKATER_STATS}, hits", "position_code IS DISTINCT FROM 'G'"
)

GOALIE_SEASON_INGEST = _build_production_query(
    f"{GOALIE_STATS}, saves", "position_code = 'G'"
)
