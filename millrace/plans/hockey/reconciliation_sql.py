"""DuckDB SQL for reconciling the warehouse with the league database."""

from millrace.plans.hockey import archive
from millrace.plans.hockey.archive_sql import GAME_KEY, SKATER_GAMES
from millrace.plans.hockey.warehouse_sql import WAREHOUSE_LOAD
from millrace.plans.sql_parts import total

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN bool_or(p.{name} IS DISTINCT FROM g.{name} AND batch_id NOTNULL) THEN '{name}' END"
    for name in sorted(set(archive.SKATER.game_columns) - set(archive.GAME_KEY))
)

WAREHOUSE_RECONCILIATION = f"""
SELECT {GAME_KEY}, game_date,
    CASE WHEN warehouse_rows = 0 THEN 'missing' WHEN warehouse_rows > 1 THEN 'doubled'
        WHEN differing_columns IS NOT NULL THEN 'differs' END AS finding,
    warehouse_rows, differing_columns, surplus_points
FROM (
    SELECT {GAME_KEY}, g.game_date, count(batch_id) AS warehouse_rows,
        nullif(concat_ws(',', {_DIFFERING_COLUMNS}), '') AS differing_columns,
        {total("p.points")} - coalesce(max(g.points), 0) AS surplus_points
    FROM {SKATER_GAMES} g LEFT JOIN ({WAREHOUSE_LOAD}) p USING ({GAME_KEY}) GROUP BY 1, 2, 3, 4)
WHERE finding IS NOT NULL"""
