"""DuckDB SQL equivalents of the warehouse jobs."""

from millrace.plans.hockey.archive_sql import (
    DATED_GOALIE_GAMES,
    MATCHUP,
    SKATER_STATS,
    cast_game_records,
)
from millrace.plans.sql_parts import latest_per_key

WAREHOUSE_LOAD = f"""
SELECT game_date, game_id, player_id, season_id, {MATCHUP}, {SKATER_STATS}, toi_in_seconds,
    strftime(loaded_at, '%Y-%m-%d-%H-%M-%S') AS batch_id
FROM {latest_per_key(cast_game_records("skater_games"), "game_date, game_id, player_id")} WHERE game_date IS NOT NULL"""

STAGE_WITH_RETENTION = """
WITH landed AS (
    SELECT 'skater_games' AS name, loaded_at FROM skater_games
    UNION ALL SELECT 'goalie_games', loaded_at FROM goalie_games),
batches AS (
    SELECT name, date_trunc('second', loaded_at) AS staged_at, count(*) AS staged_rows,
        max(max(loaded_at)) OVER () AS now
    FROM landed GROUP BY 1, 2)
SELECT name || strftime(staged_at, '_%Y-%m-%d-%H-%M-%S') AS batch_name, staged_at,
    staged_at + INTERVAL 5 DAY AS expires_at, staged_rows, expires_at > now AS live,
    CASE WHEN live THEN staged_rows ELSE 0 END AS readable_rows
FROM batches"""

GOALIE_GAMES_BY_DAY = f"""
SELECT game_date, count(*) AS row_count, min(game_id) AS first_game_id, max(game_id) AS last_game_id
FROM {DATED_GOALIE_GAMES} GROUP BY 1"""
