"""Reconcile the warehouse with the league database.

The warehouse key for a skater's game includes the game date; the league database key does not. As
a result, a game without a valid date is missing from the warehouse, and a game whose date was
corrected is duplicated there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.measures import total, zero_if_null
from millrace.functions.text import concat_matching_names
from millrace.operators.cleaning import tag_rows
from millrace.operators.ordered import Groups
from millrace.plans.hockey.archive import GAME_KEY, SKATER
from millrace.plans.hockey.league_database import SKATER_LOGS
from millrace.plans.hockey.warehouse import production_table, warehouse_load
from millrace.session import run_concurrently
from millrace.sources.parquet import read_table
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.tables.stored import PartitionedTable

_COMPARED_COLUMNS = sorted(set(SKATER.game_columns) - set(GAME_KEY))


def reconcile_games(
    spark: SparkSession, production_dir: str, game_logs_dir: str
) -> DataFrame:
    """Return the games in the league table that do not match the production table.

    ``finding`` is ``missing``, ``doubled`` or ``differs``. ``differing_columns`` lists the columns
    that differ in any of the game's ``warehouse_rows``, and ``surplus_points`` is production points
    minus league points. Neither table is modified.
    """
    production = PartitionedTable(spark, production_dir, "game_date").read()
    game_logs = PartitionedTable(spark, game_logs_dir, SKATER_LOGS.partition_by).read()
    combined = tag_rows(game_logs.select(*SKATER.game_columns), is_stored=False).union(
        tag_rows(production.select(*SKATER.game_columns), is_stored=True)
    )
    # Both tables are clustered by game, and a game's rows compress far better shuffled together.
    return Groups.of(combined, ["game_id"]).transform(_find_discrepancies).rows()


def _find_discrepancies(both: DataFrame) -> DataFrame:
    """Compare each league row with the production rows that have the same key."""
    values = F.struct(*_COMPARED_COLUMNS)
    is_stored = F.col("is_stored")
    # A game has at most one production row per day, so this window has no hot keys.
    league_values = F.first(F.when(~is_stored, values), True).over(
        Window.partitionBy(*GAME_KEY)
    )
    aligned = both.withColumns(
        {"logged": league_values, "stored": F.when(is_stored, values)}
    )
    pairs = aligned.filter(F.isnotnull("logged")).select(
        *GAME_KEY, "logged.*", "stored"
    )
    mismatch_flags = {
        name: F.bool_or(
            F.isnotnull("stored") & ~F.col("stored")[name].eqNullSafe(F.col(name))
        )
        for name in _COMPARED_COLUMNS
    }
    games = pairs.groupBy(*GAME_KEY, "game_date").agg(
        F.count("stored").alias("warehouse_rows"),
        F.nullif(concat_matching_names(mismatch_flags), F.lit("")).alias(
            "differing_columns"
        ),
        (total("stored.points") - zero_if_null(F.max("points"))).alias(
            "surplus_points"
        ),
    )
    finding = (
        F.when(F.col("warehouse_rows") == 0, "missing")
        .when(F.col("warehouse_rows") > 1, "doubled")
        .when(F.isnotnull("differing_columns"), "differs")
    )
    detail_columns = ("warehouse_rows", "differing_columns", "surplus_points")
    findings = games.select(
        *GAME_KEY, "game_date", finding.alias("finding"), *detail_columns
    )
    return findings.dropna(subset="finding")


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the warehouse and the league's skater game logs, and return their discrepancies."""
    output_dir = output_dir or new_scratch_path(spark, "reconciliation")
    warehouse_dir, league_dir = (
        files.join(output_dir, name) for name in ("warehouse", "league")
    )
    _, game_logs = run_concurrently(
        spark,
        partial(warehouse_load, spark, data_dir, warehouse_dir),
        partial(
            SKATER_LOGS.load, read_table(spark, data_dir, SKATER.table), league_dir
        ),
    )
    production = production_table(spark, warehouse_dir, SKATER.table)
    return reconcile_games(spark, production.folder, game_logs.folder)
