"""DuckDB SQL equivalents of the team reports."""

from millrace.plans.hockey.archive_sql import (
    DATED_SKATER_GAMES,
    GOALIE_GAMES,
    SKATER_GAMES,
)
from millrace.plans.sql_parts import latest_per_key, total, totals


def _build_split_aggregates(prefix: str, flag: str) -> str:
    filter_clause = f"FILTER (home_road_flag = '{flag}')"
    return f"""count(DISTINCT game_id) {filter_clause} AS {prefix}_games,
        coalesce(sum(goals) {filter_clause}, 0)::BIGINT AS {prefix}_goals,
        coalesce(sum(shots) {filter_clause}, 0)::BIGINT AS {prefix}_shots,
        {prefix}_goals / nullif({prefix}_games, 0) AS {prefix}_goals_per_game"""


TEAM_STANDINGS = f"""
WITH results AS (
    SELECT season_id, team_abbrev, arg_min(decision, strpos('WOL', decision)) AS result
    FROM {GOALIE_GAMES} WHERE team_abbrev IS NOT NULL AND decision IN ('W', 'O', 'L')
    GROUP BY season_id, team_abbrev, game_id),
records AS (
    SELECT season_id, team_abbrev, coalesce(t.division.name, 'Unknown') AS division,
        count(*) FILTER (result = 'W') AS wins, count(*) FILTER (result = 'O') AS ot_losses,
        count(*) FILTER (result = 'L') AS losses, 2 * wins + ot_losses AS standing_points
    FROM results LEFT JOIN {latest_per_key("teams", "abbr")} t ON abbr = team_abbrev GROUP BY 1, 2, 3)
SELECT *, rank() OVER (
    PARTITION BY season_id, division ORDER BY standing_points DESC, wins DESC) AS division_rank
FROM records"""

HOME_ROAD_SPLITS = f"""
SELECT season_id, team_abbrev, {_build_split_aggregates("home", "H")}, {_build_split_aggregates("road", "R")} FROM {SKATER_GAMES}
WHERE team_abbrev IS NOT NULL AND home_road_flag IN ('H', 'R') GROUP BY 1, 2"""

TEAM_CALENDAR = f"""
WITH daily AS (
    SELECT season_id, team_abbrev, game_date, count(DISTINCT game_id) AS games, {totals("goals")}
    FROM {DATED_SKATER_GAMES} WHERE team_abbrev IS NOT NULL GROUP BY 1, 2, 3),
days AS (
    SELECT season_id,
        unnest(generate_series(min(game_date), max(game_date), INTERVAL 1 DAY))::DATE AS game_date
    FROM daily GROUP BY season_id)
SELECT season_id, team_abbrev, game_date, coalesce(games, 0) AS games, goals
FROM (SELECT DISTINCT season_id, team_abbrev FROM daily) JOIN days USING (season_id)
LEFT JOIN daily USING (season_id, team_abbrev, game_date)"""

# Input to the strength ratings: one row per team per game.
GAME_MARGINS = f"""
WITH scores AS (
    SELECT season_id, game_id, team_abbrev, {total("goals")} AS goals FROM {SKATER_GAMES}
    WHERE team_abbrev IS NOT NULL GROUP BY 1, 2, 3
    QUALIFY count(*) OVER (PARTITION BY season_id, game_id) = 2)
SELECT season_id, a.team_abbrev, b.team_abbrev AS opponent, a.goals - b.goals AS margin
FROM scores a JOIN scores b USING (season_id, game_id) WHERE a.team_abbrev <> b.team_abbrev"""
