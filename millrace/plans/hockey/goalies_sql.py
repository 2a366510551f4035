"""DuckDB SQL equivalents of the goalie reports."""

from millrace.plans.hockey.archive_sql import (
    DATED_GOALIE_GAMES,
    GAME_KEY,
    GOALIE_GAMES,
    PLAYER_LABEL,
    RAW_GOALIE_GAMES,
    ROSTERS,
)
from millrace.plans.sql_parts import total, totals

SAVE_PCT = "1 - goals_against / nullif(shots_against, 0)"
_AGAINST_TOTALS = totals("shots_against", "goals_against")
_DATE_SERIES = (
    "unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS game_date"
)

# Linearly interpolate the rate for each date in `grid` from the nearest rows in `known`.
_INTERPOLATED_RATES = """(
    SELECT g.*, CASE WHEN a.game_date = b.game_date THEN a.rate
        ELSE a.rate + (b.rate - a.rate) * (g.game_date - a.game_date) / (b.game_date - a.game_date)
        END AS rate, a.game_date <> b.game_date AS interpolated
    FROM grid g
    ASOF LEFT JOIN known a
        ON g.season_id = a.season_id AND g.player_id = a.player_id AND g.game_date >= a.game_date
    ASOF LEFT JOIN known b
        ON g.season_id = b.season_id AND g.player_id = b.player_id
            AND g.game_date <= b.game_date)"""

GAME_SAVE_RATES = f"""
SELECT {GAME_KEY}, shots_against, goals_against, {SAVE_PCT} AS save_pct FROM {GOALIE_GAMES}"""

TEAM_SAVE_RATES = f"""
SELECT season_id, team_abbrev,
    1 - {total("goals_against")} / nullif(sum(shots_against), 0) AS save_pct
FROM {GOALIE_GAMES} WHERE team_abbrev IS NOT NULL GROUP BY 1, 2"""

GOALIE_SEASON_TOTALS = f"""
SELECT season_id, player_id, count(*) AS games_played, count(game_date) AS dated_games, {_AGAINST_TOTALS}
FROM {RAW_GOALIE_GAMES} GROUP BY 1, 2"""

QUALIFYING_GAMES = f"""
SELECT season_id, round_even(avg(appearances) * 0.35::DOUBLE, 0)::BIGINT AS min_games
FROM (
    SELECT season_id, count(game_date) AS appearances
    FROM {RAW_GOALIE_GAMES} JOIN {ROSTERS} USING (season_id, player_id)
    GROUP BY season_id, current_team)
GROUP BY 1"""

_QUALIFIED = f"""(
    SELECT * FROM ({GOALIE_SEASON_TOTALS}) JOIN {ROSTERS} USING (season_id, player_id)
    JOIN ({QUALIFYING_GAMES}) USING (season_id) WHERE games_played > min_games)"""

QUALIFIED_GOALIES = (
    f"SELECT season_id, player_id, games_played, min_games FROM {_QUALIFIED}"
)

QUALIFIED_RATE_LEADERS = f"""
SELECT season_id, row_number() OVER (
        PARTITION BY season_id ORDER BY {SAVE_PCT} DESC NULLS LAST, player_id) AS place,
    player_id, games_played, shots_against, goals_against, {SAVE_PCT} AS save_pct, min_games
FROM {_QUALIFIED} QUALIFY place <= 5"""

ROLLING_SAVE_RATES = f"""
SELECT season_id, player_id, game_id, game_date, {SAVE_PCT} AS save_pct,
    count(save_pct) OVER recent AS rates_in_window, avg(save_pct) OVER recent AS rolling_save_pct
FROM {DATED_GOALIE_GAMES}
WINDOW recent AS (PARTITION BY season_id, player_id ORDER BY game_date, game_id ROWS 4 PRECEDING)"""

ROLLING_RATE_TREND = f"""
WITH leaders AS ({QUALIFIED_RATE_LEADERS}),
game_days AS (
    SELECT season_id, player_id, game_date, last(rolling_save_pct ORDER BY game_id) AS rate
    FROM ({ROLLING_SAVE_RATES}) SEMI JOIN leaders USING (season_id, player_id) GROUP BY ALL),
known AS (SELECT * FROM game_days WHERE rate IS NOT NULL),
grid AS (
    SELECT season_id, player_id, save_pct, {_DATE_SERIES} FROM leaders JOIN (
        SELECT season_id, min(game_date) AS first_day, max(game_date) AS last_day
        FROM game_days GROUP BY 1) USING (season_id))
SELECT season_id, player_id, game_date, d.game_date IS NOT NULL AS played,
    line.rate AS rolling_save_pct, save_pct AS season_save_pct, {PLAYER_LABEL} AS label
FROM {_INTERPOLATED_RATES} line LEFT JOIN game_days d USING (season_id, player_id, game_date)
JOIN {ROSTERS} USING (season_id, player_id)"""

DAILY_SAVE_RATES = f"""
WITH known AS (
    SELECT season_id, player_id, game_date, arg_max({SAVE_PCT}, game_id) AS rate
    FROM {DATED_GOALIE_GAMES} WHERE goals_against IS NOT NULL AND shots_against > 0 GROUP BY ALL),
grid AS (
    SELECT season_id, player_id, {_DATE_SERIES} FROM (
        SELECT season_id, player_id, min(game_date) AS first_day, max(game_date) AS last_day
        FROM known GROUP BY ALL))
SELECT season_id, player_id, game_date, rate AS save_pct, interpolated FROM {_INTERPOLATED_RATES}"""

GOALIE_VS_LEAGUE_AVERAGE = f"""
SELECT *, {SAVE_PCT} AS save_pct,
    1 - sum(goals_against) OVER season / sum(shots_against) OVER season AS league_save_pct,
    shots_against * (1 - league_save_pct) AS expected_goals,
    (rank() OVER (season ORDER BY save_pct) - 1) / count(*) OVER season AS share_below
FROM (
    SELECT season_id, player_id, count(*) AS games, {_AGAINST_TOTALS} FROM {GOALIE_GAMES}
    WHERE goals_against IS NOT NULL AND shots_against > 0 GROUP BY 1, 2)
WINDOW season AS (PARTITION BY season_id)"""
