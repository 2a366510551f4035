"""DuckDB SQL equivalents of the player performance reports."""

from millrace.plans.hockey.archive_sql import (
    GAME_KEY,
    GOALIE_GAMES,
    GOALIE_STATS,
    MATCHUP,
    PLAYER_COLUMNS,
    RAW_SKATER_GAMES,
    ROSTERS,
    SKATER_GAMES,
    SKATER_STATS,
)
from millrace.plans.sql_parts import parse_date, total, totals

PLAYER_PERFORMANCE = f"""
SELECT player_role, {GAME_KEY}, game_date, {MATCHUP}, {SKATER_STATS}, games_started, decision,
    shots_against, goals_against, save_pctg, shutouts, toi_in_seconds, {PLAYER_COLUMNS}
FROM (
    SELECT 'skater' AS player_role, * FROM {SKATER_GAMES}
    UNION ALL BY NAME SELECT 'goalie' AS player_role, * FROM {GOALIE_GAMES})
LEFT JOIN {ROSTERS} USING (season_id, player_id)"""

GOALIE_PERFORMANCE = f"""
SELECT {GAME_KEY}, game_date, {MATCHUP}, {GOALIE_STATS}, toi_in_seconds, {PLAYER_COLUMNS}
FROM {GOALIE_GAMES} LEFT JOIN {ROSTERS} USING (season_id, player_id)"""

GAMES_OF_NATIONALS = f"""
SELECT {GAME_KEY}, game_date, team_abbrev, goals, assists, points FROM {RAW_SKATER_GAMES}
WHERE player_id IN (SELECT id FROM players WHERE upper(birth_country) = 'CAN')"""

PERFORMANCE_AS_OF_ROSTER = f"""
SELECT game_id, player_id, g.season_id, game_date, team_abbrev, p.loaded_at AS roster_loaded_at,
    current_team AS roster_team, position_code, current_team = team_abbrev AS team_matches
FROM {SKATER_GAMES} g LEFT JOIN players p ON id = player_id AND p.loaded_at::DATE <= game_date
QUALIFY row_number() OVER (
    PARTITION BY g.record_id ORDER BY p.loaded_at DESC, p.record_id DESC) = 1"""

SCORING_BY_PLAYER_ATTRIBUTES = f"""
WITH aged AS (
    SELECT *, {parse_date("birth_date")} AS born,
        CASE WHEN born <= game_date THEN year(game_date) - year(born)
            - (strftime(game_date, '%m%d') < strftime(born, '%m%d'))::INT END AS age
    FROM {SKATER_GAMES} LEFT JOIN {ROSTERS} USING (season_id, player_id))
SELECT season_id, coalesce(upper(position_code), 'Unknown') AS position_code,
    coalesce(upper(birth_country), 'Unknown') AS birth_country,
    coalesce(age // 5 * 5, -1) AS age_band, count(DISTINCT player_id) AS player_count,
    count(*) AS appearances, {totals("goals", "points")},
    {total("points")} / count(*) AS points_per_game
FROM aged GROUP BY 1, 2, 3, 4"""
