"""Data quality audits of the archive: invalid records, orphans, corrections and reconciliation."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.parsing import parse_date, parse_duration
from millrace.operators.aggregates import group_aggregates, group_sum
from millrace.operators.changes import unpivot_changed_values, with_previous_version
from millrace.operators.cleaning import union_with_source
from millrace.operators.duplicates import latest_per_key
from millrace.operators.ordered import Groups
from millrace.operators.quality import find_orphans, split_valid_invalid
from millrace.plans.hockey.archive import (
    GAME_KEY,
    GOALIE,
    LOAD_ORDER,
    SKATER,
    Role,
    read_grouped_games,
)
from millrace.session import run_concurrently
from millrace.sources.parquet import read_table, store, write_output
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

_AUDITED_VALUES = ("game_date", "toi", "goals", "assists", "points", "shots", "pim")


def game_record_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid skater records, and quarantine and return invalid ones with their reasons."""
    failure_conditions = {
        "bad_date": parse_date("game_date").isNull(),
        "bad_toi": parse_duration("toi").isNull(),
        "no_team": F.col("team_abbrev").isNull(),
        "points_sum": F.col("points") != F.col("goals") + F.col("assists"),
        "goals_over_shots": F.col("goals") > F.col("shots"),
        "negative_count": F.least("goals", "assists", "shots", "pim") < 0,
    }
    # Duplicates validate identically, so splitting first lets each record be shuffled only once.
    valid, invalid = (
        latest_per_key(df, ["record_id"], ["loaded_at"])
        for df in split_valid_invalid(
            read_table(spark, data_dir, SKATER.table), failure_conditions
        )
    )
    output_dir = output_dir or new_scratch_path(spark, "validation")
    valid_count, quarantine = run_concurrently(
        spark,
        lambda: write_output(valid, files.join(output_dir, "sound_records")),
        lambda: store(invalid, files.join(output_dir, "quarantine")),
    )
    log.info("%d records are sound", valid_count)
    return quarantine.select(
        "record_id", "game_id", "player_id", "game_date", "toi", "reasons"
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team codes and player ids in game records that are missing from their parent tables."""
    tables = {
        role.table: read_table(spark, data_dir, role.table) for role in (SKATER, GOALIE)
    }
    games = union_with_source(tables, "table_name")
    foreign_keys = {"team_abbrev": ("teams", "abbr"), "player_id": ("players", "id")}
    orphans = {
        column: find_orphans(
            games, column, read_table(spark, data_dir, parent), key
        ).select(
            "table_name",
            F.col(column).cast("string").alias("orphan_value"),
            *LOAD_ORDER
        )
        for column, (parent, key) in foreign_keys.items()
    }
    return group_aggregates(
        union_with_source(orphans, "column_name"),
        ["table_name", "column_name", "orphan_value"],
        orphan_records=F.count_distinct("record_id"),
        first_loaded_at=F.min("loaded_at"),
    )


def load_merge_audit(
    spark: SparkSession, data_dir: str, late_after_days: int = 7
) -> DataFrame:
    """Count the inserted, updated, unchanged and late-arriving skater games in each load."""
    records = read_table(spark, data_dir, SKATER.table)
    games = Groups.of(
        records.select(*GAME_KEY, *LOAD_ORDER, *_AUDITED_VALUES), GAME_KEY
    )
    dedup_keys = [*GAME_KEY, "loaded_at"]
    latest_per_load = games.transform(
        lambda df: latest_per_key(df, dedup_keys, ["record_id"])
    )
    versions = with_previous_version(latest_per_load, ["loaded_at"], _AUDITED_VALUES)
    is_insert = F.isnull("previous")
    is_unchanged = F.col("previous") == F.struct(*_AUDITED_VALUES)
    delay_days = F.datediff(F.col("loaded_at").cast("date"), parse_date("game_date"))
    merge_counts = versions.groupBy("loaded_at").agg(
        F.count_if(is_insert).alias("inserted"),
        F.count_if(~is_unchanged).alias("updated"),
        F.count_if(is_unchanged).alias("unchanged"),
        F.count_if(is_insert & (delay_days > late_after_days)).alias("late_inserts"),
    )
    raw_counts = records.groupBy("loaded_at").agg(F.count("*").alias("raw_rows"))
    return raw_counts.join(merge_counts, "loaded_at")


def stat_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every skater statistic changed by a later record, with its old and new values."""
    records = read_table(spark, data_dir, SKATER.table)
    games = Groups.of(records.select(*GAME_KEY, *LOAD_ORDER, *SKATER.stats), GAME_KEY)
    # Duplicates are adjacent in version order, so both steps share one sort.
    deduplicated = games.transform(
        latest_per_key, [*GAME_KEY, *LOAD_ORDER], ["record_id"]
    )
    versions = with_previous_version(deduplicated, LOAD_ORDER, SKATER.stats)
    return unpivot_changed_values(
        versions, [*GAME_KEY, *LOAD_ORDER], "stat_name"
    ).select("record_id", "stat_name", *GAME_KEY, "loaded_at", "old_value", "new_value")


def goal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games where a team's skater goals differ from the opposing goalies' goals against."""

    def sum_team_goals(
        role: Role, team_column: str, goals_column: str, alias: str
    ) -> DataFrame:
        games = read_grouped_games(spark, data_dir, role, "game_id")
        sums = games.transform(
            group_sum, ["season_id", "game_id", team_column], [goals_column]
        )
        return sums.rows().withColumnsRenamed(
            {team_column: "team", goals_column: alias}
        )

    skaters = sum_team_goals(SKATER, "team_abbrev", "goals", "goals_scored")
    goalies = sum_team_goals(
        GOALIE, "opponent_abbrev", "goals_against", "goals_charged"
    )
    totals = skaters.join(goalies, ["season_id", "game_id", "team"], "full_outer")
    scored = F.col("goals_scored")
    charged = F.col("goals_charged")
    finding = (
        F.when(scored.isNull(), "no_skaters")
        .when(charged.isNull(), "no_goalies")
        .when(scored > charged, "more_scored")
        .when(scored < charged, "more_charged")
    )
    return totals.withColumn("finding", finding).dropna(subset=["finding"])
