"""DuckDB SQL for parsing the stats API's responses."""

from millrace.plans.hockey.archive_sql import MATCHUP, PLAYER_COLUMNS, cast_game_records
from millrace.plans.hockey.responses import ALL_STATS, to_json_key
from millrace.plans.sql_parts import json_or_null

GAME_ARRAY = json_or_null("ARRAY", "body")
_ROSTER_OBJECT = json_or_null("OBJECT", "body")
_STATS = ", ".join(ALL_STATS)


def _fields(data_type: str, columns) -> str:
    return ", ".join(
        f"(entry ->> '{to_json_key(c)}')::{data_type} AS {c}" for c in columns
    )


def _extract_default_name(column: str) -> str:
    key = to_json_key(column)
    return f"""CASE WHEN json_type(entry, '{key}') = 'OBJECT' THEN entry ->> '$.{key}.default'
        ELSE entry ->> '{key}' END AS {column}"""


ROSTER_ENTRIES = f"""(
    SELECT response_id, run_at, season_id::BIGINT AS season_id, team_abbr AS current_team, entry_no,
        entry, {_fields("BIGINT", ["id", "sweater_number"])},
        {_fields("BIGINT", ["height_in_centimeters", "weight_in_kilograms"])},
        {_fields("VARCHAR", ["headshot", "position_code", "shoots_catches"])},
        {_fields("VARCHAR", ["birth_date", "birth_country"])},
        {_extract_default_name("first_name")}, {_extract_default_name("last_name")}
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM (
            SELECT * EXCLUDE (body), flatten(json_extract({_ROSTER_OBJECT},
                ['$.forwards', '$.defensemen', '$.goalies'])::JSON[][]) AS entries
            FROM roster_responses WHERE http_status = 200))
    WHERE id IS NOT NULL)"""

_READABLE_LOGS = f"""(
    SELECT * EXCLUDE (body), {GAME_ARRAY}::JSON::JSON[] AS entries
    FROM gamelog_responses WHERE http_status = 200 AND entries IS NOT NULL)"""


def explode_raw_game_entries(responses: str = _READABLE_LOGS) -> str:
    """Build a subquery with one row per game in the valid responses, preserving raw values."""
    return f"""(
    SELECT response_id, run_at, player_id::BIGINT AS player_id, season_id::BIGINT AS season_id,
        game_type, entry_no, entry,
        {_fields("BIGINT", sorted({"game_id", *ALL_STATS} - {"decision", "save_pctg"}))},
        {_fields("VARCHAR", ["game_date", *MATCHUP.split(", "), "decision", "toi"])},
        {_fields("DOUBLE", ["save_pctg"])}
    FROM (
        SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM {responses}))"""


_LATEST_LOGS = f"""(SELECT * FROM {_READABLE_LOGS} QUALIFY row_number() OVER (
    PARTITION BY player_id, season_id, game_type ORDER BY run_at DESC, response_id DESC) = 1)"""

ROSTER_DIMENSION = f"""
SELECT run_at, season_id, {PLAYER_COLUMNS} FROM {ROSTER_ENTRIES}
QUALIFY row_number() OVER (
    PARTITION BY run_at, season_id, current_team, id ORDER BY response_id DESC,
        entry_no DESC) = 1"""

GAME_LOG_FACTS = f"""
SELECT response_id, entry_no, player_id, season_id, game_type, game_id, game_date, {MATCHUP},
    {_STATS}, toi_in_seconds, game_date IS NULL OR toi_in_seconds IS NULL AS flagged
FROM {cast_game_records(explode_raw_game_entries(_LATEST_LOGS))}"""

GAMES_AS_SENT = f"""
SELECT response_id, entry_no, game_id, {_STATS}, game_date, {MATCHUP}, toi,
    nullif((entry -> 'commonName')::VARCHAR, 'null') AS common_name,
    nullif((entry -> 'opponentCommonName')::VARCHAR, 'null') AS opponent_common_name
FROM {explode_raw_game_entries()}"""

GAMES_BY_REQUEST = f"""
SELECT response_id, entry_no, game_id, player_id, season_id, game_type FROM {explode_raw_game_entries()}"""

ROSTER_LISTINGS = (
    f"SELECT response_id, entry_no, {PLAYER_COLUMNS} FROM {ROSTER_ENTRIES}"
)

FETCH_TIMES = """
SELECT response_id, strftime(run_at, '%Y-%m-%d-%H-%M-%S') AS batch_id,
    replace(strftime(fetched_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS fetched_at_iso,
    date_trunc('second', run_at) + INTERVAL 5 DAY AS expires_at
FROM gamelog_responses"""

RESPONSE_SCHEMA_DRIFT = f"""
WITH objects AS (
    SELECT run_at, unnest(entries) AS entry FROM (SELECT DISTINCT * FROM {_READABLE_LOGS})),
cells AS (
    SELECT run_at, field_name, json_type(entry, field_name) AS kind,
        try_cast(entry ->> field_name AS DOUBLE) AS number
    FROM (SELECT *, unnest(json_keys(entry)) AS field_name FROM objects)),
fields AS (
    SELECT run_at, field_name, count(*) AS entries,
        CASE WHEN bool_or(kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'STRING'
            WHEN bool_and(number = floor(number)) THEN 'INT64' ELSE 'FLOAT' END AS warehouse_type,
        min(run_at) OVER (PARTITION BY field_name) AS first_run_at
    FROM cells WHERE kind <> 'NULL' GROUP BY 1, 2)
SELECT *, first_run_at = run_at AND run_at > min(run_at) OVER () AS is_new FROM fields"""
