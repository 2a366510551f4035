"""DuckDB SQL for the scoring reports."""

from millrace.plans.hockey.archive_sql import (
    DATED_SKATER_GAMES,
    GAME_KEY,
    PLAYER_LABEL,
    ROSTERS,
    SKATER_GAMES,
)
from millrace.plans.sql_parts import total, totals

SCORING_TOTALS = totals("goals", "assists", "points")

TOP_SCORERS = f"""
SELECT season_id, row_number() OVER (
        PARTITION BY season_id ORDER BY points DESC, first_name, last_name, current_team) AS place,
    * EXCLUDE (season_id), {PLAYER_LABEL} AS label
FROM (
    SELECT season_id, first_name, last_name, current_team, {SCORING_TOTALS}
    FROM {SKATER_GAMES} JOIN {ROSTERS} USING (season_id, player_id)
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL)
QUALIFY place <= 10"""

BEST_GAMES = f"""
SELECT row_number() OVER (ORDER BY points DESC NULLS LAST, goals DESC NULLS LAST, {GAME_KEY})
    AS place,
    {GAME_KEY}, goals, assists, points
FROM {SKATER_GAMES} QUALIFY place <= 10"""

TEAM_SCORING = f"""
SELECT season_id, team_abbrev, {SCORING_TOTALS} FROM {SKATER_GAMES}
WHERE team_abbrev IS NOT NULL GROUP BY ALL"""

SKATER_SEASON_TOTALS = f"""
SELECT season_id, player_id, count(*) AS games, {SCORING_TOTALS},
    {totals("plus_minus", "shots", "pim", "toi_in_seconds")},
    {total("goals")} / nullif(sum(shots), 0) AS shooting_rate,
    3600 * {total("CASE WHEN toi_in_seconds IS NOT NULL THEN points END")}
        / nullif(sum(toi_in_seconds), 0) AS points_per_60
FROM {SKATER_GAMES} GROUP BY 1, 2"""

TEAM_SCORING_LEADERS = f"""
SELECT season_id, team_abbrev,
    row_number() OVER (team ORDER BY points DESC, goals DESC, player_id) AS place, player_id, goals,
    points, (sum(points) OVER team)::BIGINT AS team_points,
    points / nullif(team_points, 0) AS points_share
FROM (
    SELECT season_id, team_abbrev, player_id, {SCORING_TOTALS} FROM {SKATER_GAMES}
    WHERE team_abbrev IS NOT NULL GROUP BY ALL)
WINDOW team AS (PARTITION BY season_id, team_abbrev) QUALIFY place <= 3"""

POINT_STREAKS = f"""
WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY season_id, player_id ORDER BY game_date, game_id)
        - row_number() OVER (PARTITION BY season_id, player_id, points > 0
            ORDER BY game_date, game_id) AS island
    FROM {DATED_SKATER_GAMES})
SELECT season_id, player_id, count(*) AS streak_games, {total("points")} AS streak_points,
    min(game_date) AS start_date, max(game_date) AS end_date, count(*) OVER player AS streak_count
FROM games WHERE points > 0 GROUP BY season_id, player_id, island
WINDOW player AS (PARTITION BY season_id, player_id)
QUALIFY row_number() OVER (player ORDER BY streak_games DESC, island) = 1"""

POINTS_RACE = f"""
WITH games AS (SELECT * FROM {DATED_SKATER_GAMES})
SELECT d.season_id, d.game_date, row_number() OVER (
        PARTITION BY d.season_id, d.game_date ORDER BY {total("points")} DESC, player_id) AS place,
    player_id, count(*) AS games_to_date, {total("points")} AS points_to_date
FROM (SELECT DISTINCT season_id, game_date FROM games) d
JOIN games g ON g.season_id = d.season_id AND g.game_date <= d.game_date
GROUP BY d.season_id, d.game_date, player_id QUALIFY place <= 10"""

SKATER_CAREERS = f"""
SELECT player_id, count(*) AS games, min(game_date) AS first_date, max(game_date) AS last_date,
    any_value(team_abbrev ORDER BY game_date, game_id, season_id) AS first_team,
    any_value(team_abbrev ORDER BY game_date DESC, game_id DESC, season_id DESC) AS last_team,
    min(first_date) OVER () AS archive_first_date, max(last_date) OVER () AS archive_last_date
FROM {DATED_SKATER_GAMES} GROUP BY 1"""
