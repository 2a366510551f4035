"""DuckDB reference queries for each streaming job's output after all input is processed."""

from millrace.plans.hockey.archive_sql import (
    DATED_GOALIE_GAMES,
    GOALIE_RECORDS,
    GOALIE_STATS,
    MATCHUP,
    SKATER_GAMES,
    cast_game_records,
)
from millrace.plans.hockey.goalies_sql import SAVE_PCT
from millrace.plans.hockey.responses_sql import (
    GAME_ARRAY,
    ROSTER_ENTRIES,
    explode_raw_game_entries,
)
from millrace.plans.hockey.scoring_sql import SCORING_TOTALS
from millrace.plans.runlogs.runs_sql import LINES
from millrace.plans.sql_parts import parse_decimal, latest_per_key
from millrace.plans.words.vocabulary_sql import WORDS

STREAM_INCREMENTAL_UPSERT = f"""
SELECT game_date, game_id, player_id, season_id, {MATCHUP}, {GOALIE_STATS}, toi_in_seconds,
    loaded_at, record_id
FROM {latest_per_key(cast_game_records(GOALIE_RECORDS), "game_date, game_id, player_id")} WHERE game_date IS NOT NULL"""

STREAM_TOP_SCORERS = f"""
SELECT season_id, row_number() OVER (PARTITION BY season_id ORDER BY points DESC, player_id)
    AS place,
    * EXCLUDE (season_id)
FROM (SELECT season_id, player_id, count(*) AS games, {SCORING_TOTALS} FROM {SKATER_GAMES} GROUP BY 1, 2)
QUALIFY place <= 10"""

STREAM_GOALIE_FORM = f"""
SELECT season_id, player_id, count(*) AS games, min(game_date) FILTER (recent) AS form_start,
    max(game_date) AS form_end, avg({SAVE_PCT}) FILTER (recent) AS form_save_pct
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY season_id, player_id ORDER BY game_date DESC, game_id DESC) <= 5 AS recent
    FROM {DATED_GOALIE_GAMES})
GROUP BY 1, 2"""

STREAM_RESPONSE_INGEST = f"""
SELECT response_id, player_id::BIGINT AS player_id,
    CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
        WHEN {GAME_ARRAY} IS NULL THEN 'unreadable' WHEN games IS NULL THEN 'empty'
        ELSE 'loaded' END AS outcome,
    coalesce(games, 0) AS games_stored, coalesce(flagged, 0) AS flagged_games
FROM (SELECT DISTINCT * FROM gamelog_responses) LEFT JOIN (
    SELECT response_id, count(DISTINCT entry_no) AS games,
        count(DISTINCT entry_no) FILTER (game_date IS NULL OR toi_in_seconds IS NULL) AS flagged
    FROM {cast_game_records(explode_raw_game_entries())} GROUP BY 1) USING (response_id)"""

STREAM_FETCH_COMPLETENESS = f"""
SELECT run_at, player_id, team_abbr, coalesce(attempts, 0) AS attempts
FROM (
    SELECT run_at, id AS player_id, min(current_team) AS team_abbr FROM {ROSTER_ENTRIES}
    WHERE season_id = 20242025 GROUP BY 1, 2)
LEFT JOIN (
    SELECT run_at, player_id::BIGINT AS player_id, count(DISTINCT response_id) AS attempts,
        bool_or(http_status = 200 AND {GAME_ARRAY} IS NOT NULL) AS good
    FROM gamelog_responses WHERE season_id = '20242025' AND game_type = 2 GROUP BY 1, 2)
    USING (run_at, player_id)
WHERE good IS NOT TRUE"""

STREAM_FETCH_HEALTH = """
SELECT window_start, count(*) AS requests, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
    failures / requests AS failure_rate, requests / 600 AS requests_per_second
FROM (
    SELECT DISTINCT response_id, http_status,
        time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM gamelog_responses)
GROUP BY 1"""

STREAM_SUBSCRIBER_PROGRESS = f"""
SELECT career_path_id, coalesce(career_path_name, 'Unknown') AS career_path_name,
    count(*) AS row_count, count(*) FILTER (spent > coalesce(hours_to_complete, 0)) AS completed,
    sum(spent) AS total_hours
FROM (
    SELECT trunc({parse_decimal("coalesce(current_career_path_id, '0')")})::BIGINT AS career_path_id,
        {parse_decimal("coalesce(time_spent_hrs, '0')")} AS spent
    FROM (SELECT DISTINCT * FROM students))
LEFT JOIN (SELECT DISTINCT * FROM courses) USING (career_path_id)
WHERE career_path_id IS NOT NULL AND spent IS NOT NULL GROUP BY 1, 2"""

STREAM_ERROR_INCIDENTS = f"""
WITH errors AS (
    SELECT *, logged_at > lag(logged_at) OVER (PARTITION BY log_id ORDER BY logged_at)
        + INTERVAL 24 HOUR AS starts_anew
    FROM {LINES} WHERE log_level = 'ERROR' AND logged_at IS NOT NULL)
SELECT log_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS errors,
    first(message ORDER BY logged_at, line_no) AS first_message
FROM (
    SELECT *, count(*) FILTER (starts_anew)
        OVER (PARTITION BY log_id ORDER BY logged_at) AS incident
    FROM errors)
GROUP BY log_id, incident"""

STREAM_VOCABULARY = f"""
SELECT word, length(word) AS word_length, min(doc_id) AS first_doc_id FROM {WORDS} GROUP BY word"""
