"""DuckDB reference queries for the exploratory views of the game tables."""

from millrace.plans.hockey.archive_sql import (
    GOALIE_GAMES,
    GOALIE_RECORDS,
    MATCHUP,
    SKATER_GAMES,
    SKATER_STATS,
    cast_game_records,
)
from millrace.plans.sql_parts import all_columns, parse_date, seconds, union_all

ALL_GAME_RECORDS = f"""
SELECT source_table, record_id, loaded_at, player_id, season_id, game_id, game_date, {MATCHUP}, toi,
    {SKATER_STATS}, games_started, decision, shots_against, goals_against, shutouts
FROM (
    SELECT 'skater_games' AS source_table, * FROM skater_games
    UNION ALL BY NAME SELECT 'goalie_games' AS source_table, * FROM goalie_games)"""

ARCHIVE_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position}::BIGINT AS column_no,
        '{data_type}' AS data_type, count(*) AS row_count, count({column}) AS non_null_count
    FROM {GOALIE_RECORDS if table == "goalie_games" else table}"""
    for table in ("teams", "players", "skater_games", "goalie_games")
    for position, (column, data_type) in enumerate(all_columns(table).items(), start=1)
)

FIRST_AND_LAST_RECORDS = union_all(
    f"""SELECT '{table_end}' AS table_end,
        row_number() OVER (ORDER BY loaded_at {direction}, record_id {direction}) AS place, *
    FROM (SELECT DISTINCT record_id, loaded_at, game_id, player_id, game_date, points
    FROM skater_games)
    QUALIFY place <= 10"""
    for table_end, direction in [("head", "ASC"), ("tail", "DESC")]
)

NUMBERED_GAMES = f"""
SELECT row_number() OVER (ORDER BY player_id, game_date NULLS LAST, game_id, season_id) AS row_no,
    player_id, game_date, game_id, season_id, team_abbrev, points
FROM {SKATER_GAMES}"""

ICE_TIMES = (
    f"SELECT record_id, toi, {seconds('toi')} AS toi_in_seconds FROM skater_games"
)

GAME_DATES = f"""
SELECT record_id, game_date AS date_text, {parse_date("game_date")} AS game_date FROM skater_games"""

GOALIE_BOUNDS = f"""
SELECT min(game_date) AS min_game_date, max(game_date) AS max_game_date,
    min(save_pctg) AS min_save_pctg, max(save_pctg) AS max_save_pctg
FROM {GOALIE_GAMES}"""

# The sorted input values for each row of the approximate team quartiles.
TEAM_MEASURE_VALUES = union_all(
    f"""SELECT season_id, team_abbrev, '{measure}' AS column_name, list_sort(list({measure}))
    FROM {SKATER_GAMES} WHERE team_abbrev IS NOT NULL AND {measure} IS NOT NULL GROUP BY 1, 2"""
    for measure in ("points", "shots", "shifts", "toi_in_seconds")
)

EXACT_ACTIVE_PLAYERS = f"""
WITH games AS (SELECT DISTINCT season_id, game_date, player_id FROM {cast_game_records("skater_games")})
SELECT d.season_id, d.game_date,
    count(DISTINCT player_id) FILTER (g.game_date = d.game_date) AS players_day,
    count(DISTINCT player_id) FILTER (d.game_date - g.game_date < 28) AS players_28_days,
    count(DISTINCT player_id) AS players_to_date
FROM (SELECT DISTINCT season_id, game_date FROM games) d
JOIN games g ON g.season_id = d.season_id AND g.game_date <= d.game_date GROUP BY 1, 2"""
