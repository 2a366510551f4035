"""DuckDB reference queries for the archive audits."""

from millrace.plans.hockey.archive import SKATER_STATS
from millrace.plans.hockey.archive_sql import GAME_KEY, GOALIE_GAMES, SKATER_GAMES
from millrace.plans.sql_parts import (
    latest_per_key,
    parse_date,
    seconds,
    total,
    union_all,
)

GAME_RECORD_VALIDATION = f"""
SELECT DISTINCT record_id, game_id, player_id, game_date, toi, concat_ws(',',
    CASE WHEN {parse_date("game_date")} IS NULL THEN 'bad_date' END,
    CASE WHEN {seconds("toi")} IS NULL THEN 'bad_toi' END,
    CASE WHEN team_abbrev IS NULL THEN 'no_team' END,
    CASE WHEN points <> goals + assists THEN 'points_sum' END,
    CASE WHEN goals > shots THEN 'goals_over_shots' END,
    CASE WHEN goals < 0 OR assists < 0 OR shots < 0 OR pim < 0 THEN 'negative_count' END) AS reasons
FROM skater_games WHERE reasons <> ''"""

ORPHAN_REFERENCES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {column}::VARCHAR AS orphan_value,
        count(DISTINCT record_id) AS orphan_records, min(loaded_at) AS first_loaded_at
    FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({parent_query}) GROUP BY 3"""
    for table in ("skater_games", "goalie_games")
    for column, parent_query in [
        ("team_abbrev", "SELECT abbr FROM teams"),
        ("player_id", "SELECT id FROM players"),
    ]
)

LOAD_MERGE_AUDIT = f"""
WITH versions AS (
    SELECT loaded_at, {parse_date("game_date")} AS played_on,
        json_array(game_date, toi, goals, assists, points, shots, pim) AS content,
        lag(content) OVER (PARTITION BY {GAME_KEY} ORDER BY loaded_at) AS earlier
    FROM {latest_per_key("skater_games", f"loaded_at, {GAME_KEY}")})
SELECT loaded_at, raw_rows, count(*) FILTER (earlier IS NULL) AS inserted,
    count(*) FILTER (earlier <> content) AS updated,
        count(*) FILTER (earlier = content) AS unchanged,
    count(*) FILTER (earlier IS NULL AND loaded_at::DATE - played_on > 7) AS late_inserts
FROM versions
JOIN (SELECT loaded_at, count(*) AS raw_rows FROM skater_games GROUP BY 1) USING (loaded_at)
GROUP BY 1, 2"""

STAT_CORRECTIONS = union_all(
    f"""SELECT record_id, '{stat}' AS stat_name, {GAME_KEY}, loaded_at,
        lag({stat}) OVER versions AS old_value, {stat} AS new_value
    FROM (SELECT DISTINCT ON (record_id) * FROM skater_games)
    WINDOW versions AS (PARTITION BY {GAME_KEY} ORDER BY loaded_at, record_id)
    QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value"""
    for stat in SKATER_STATS
)

GOAL_RECONCILIATION = f"""
SELECT season_id, game_id, team, goals_scored, goals_charged,
    CASE WHEN goals_scored IS NULL THEN 'no_skaters' WHEN goals_charged IS NULL THEN 'no_goalies'
        WHEN goals_scored > goals_charged THEN 'more_scored' ELSE 'more_charged' END AS finding
FROM (
    SELECT season_id, game_id, team_abbrev AS team, {total("goals")} AS goals_scored
    FROM {SKATER_GAMES} GROUP BY ALL)
FULL JOIN (
    SELECT season_id, game_id, opponent_abbrev AS team, {total("goals_against")} AS goals_charged
    FROM {GOALIE_GAMES} GROUP BY ALL) USING (season_id, game_id, team)
WHERE team IS NOT NULL AND goals_scored IS DISTINCT FROM goals_charged"""
