"""DuckDB SQL for the roster reports."""

from millrace.plans.hockey.archive_sql import PLAYER_LABEL, PLAYER_COLUMNS, ROSTERS
from millrace.plans.sql_parts import latest_per_key, union_all

_CANADIAN_GOALIE = "upper(birth_country) = 'CAN' AND upper(position_code) = 'G'"
_NUMBER_COLUMNS = (
    "id",
    "sweater_number",
    "height_in_centimeters",
    "weight_in_kilograms",
)
_TEXT_COLUMNS = [
    name for name in PLAYER_COLUMNS.split(", ") if name not in _NUMBER_COLUMNS
]

TALLEST_PLAYERS = f"""
SELECT season_id, id, first_name, last_name, position_code, current_team, height_in_centimeters
FROM {ROSTERS}
QUALIFY height_in_centimeters = max(height_in_centimeters) OVER (PARTITION BY season_id)"""

GOALIES_FROM_COUNTRY = (
    f"SELECT season_id, {PLAYER_COLUMNS} FROM {ROSTERS} WHERE {_CANADIAN_GOALIE}"
)

OLDEST_GOALIES = f"""
SELECT season_id, id, first_name, last_name, current_team, birth_date,
    birth_date = min(birth_date) OVER season AS oldest_overall
FROM {ROSTERS} WINDOW season AS (PARTITION BY season_id)
QUALIFY {_CANADIAN_GOALIE} AND birth_date = min(birth_date) FILTER ({_CANADIAN_GOALIE})
    OVER season"""

PLAYER_ROLES = f"""
SELECT CASE WHEN position_code = 'G' THEN 'goalie' ELSE 'skater' END AS player_role, season_id, id,
    position_code
FROM {ROSTERS}"""

PLAYER_LABELS = f"SELECT season_id, id, {PLAYER_LABEL} AS label FROM {ROSTERS}"

USUAL_SPELLINGS = """
SELECT record_id, id, first_name['default'] AS first_name, last_name['default'] AS last_name,
    birth_city['default'] AS birth_city, birth_state_province['default'] AS birth_state_province
FROM players"""

EXPORT_ROSTERS = f"""
SELECT * EXCLUDE (player_id) REPLACE ({", ".join(f"nullif({c}, '') AS {c}" for c in _TEXT_COLUMNS)})
FROM {ROSTERS}"""

CODED_VALUES = union_all(
    f"""SELECT '{field.removesuffix(".name")}' AS field_name, {field} AS field_value,
        count(DISTINCT record_id) AS records FROM {table} GROUP BY 2"""
    for table, field in [
        ("players", "position_code"),
        ("players", "shoots_catches"),
        ("players", "birth_country"),
        ("players", "current_team"),
        ("teams", "conference.name"),
        ("teams", "division.name"),
    ]
)

ROSTER_HISTORY = f"""
WITH loads AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at) - row_number() OVER (
        PARTITION BY id, current_team, position_code, sweater_number ORDER BY loaded_at) AS island
    FROM {latest_per_key("players", "id, loaded_at")})
SELECT id, row_number() OVER periods AS period_no, current_team, position_code, sweater_number,
    min(loaded_at) AS valid_from, lead(min(loaded_at)) OVER periods AS valid_to, count(*) AS loads
FROM loads GROUP BY id, current_team, position_code, sweater_number, island
WINDOW periods AS (PARTITION BY id ORDER BY min(loaded_at))"""
