"""DuckDB SQL for the unpivoted contents of both production tables after a season sync."""

from millrace.plans.hockey.archive_sql import cast_game_records
from millrace.plans.hockey.responses_sql import ROSTER_ENTRIES, explode_raw_game_entries
from millrace.plans.hockey.sync import EXCLUDED_FIELDS, NAME_FIELDS

SEASON_WAREHOUSE_SYNC = f"""
WITH roster AS (
    SELECT run_at, id AS player_id, entry AS player, first_name, last_name, current_team,
        CASE WHEN position_code = 'G' THEN 'goalie' ELSE 'skater' END AS player_role
    FROM {ROSTER_ENTRIES}
    WHERE season_id = 20242025 AND current_team IN (SELECT abbr FROM teams)
    QUALIFY row_number() OVER (
        PARTITION BY run_at, id ORDER BY response_id DESC, entry_no DESC) = 1),
kept AS MATERIALIZED (
    SELECT player_role, date_trunc('second', run_at) AS run, game_date, game_id, player_id,
        [entry, player, json_object('currentTeam', current_team, 'seasonId', season_id,
            'toiInSeconds', toi_in_seconds, 'firstName', first_name, 'lastName', last_name)
        ] AS parts
    FROM {cast_game_records(explode_raw_game_entries())} JOIN roster USING (run_at, player_id)
    WHERE season_id = 20242025 AND game_type = 2 AND game_date IS NOT NULL AND game_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_role, run, game_date, game_id, player_id
        ORDER BY run_at DESC, response_id DESC, entry_no DESC) = 1),
cells AS MATERIALIZED (
    SELECT * EXCLUDE (parts, part, place), json_type(part, '/' || column_name) AS kind,
        part ->> ('/' || column_name) AS value
    FROM (
        SELECT *, unnest(json_keys(part)) AS column_name
        FROM (SELECT *, unnest(parts) AS part, unnest([1, 2, 3]) AS place FROM kept))
    WHERE kind <> 'NULL' AND column_name NOT IN {(*EXCLUDED_FIELDS, "gameDate", "gameId")}
        AND (place = 3 OR column_name NOT IN {NAME_FIELDS})),
staged AS (
    SELECT player_role, run, column_name, first_value(
        CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'INT64'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'FLOAT' ELSE 'STRING' END
    ) OVER (PARTITION BY player_role, column_name ORDER BY run) AS warehouse_type
    FROM cells GROUP BY 1, 2, 3),
writers AS (
    SELECT player_role, game_date, game_id, player_id, column_name, warehouse_type, max(run) AS run
    FROM kept JOIN staged USING (player_role, run) GROUP BY ALL)
SELECT player_role, game_date::TIMESTAMP AS game_date, game_id, player_id, column_name,
    warehouse_type,
    CASE WHEN warehouse_type = 'INT64' THEN value::BIGINT END AS int_value,
    CASE WHEN warehouse_type = 'FLOAT' THEN value::DOUBLE END AS float_value,
    CASE WHEN warehouse_type = 'STRING' THEN value END AS text_value
FROM writers JOIN cells USING (player_role, run, game_date, game_id, player_id, column_name)"""
