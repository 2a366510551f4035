"""The league database: four tables with explicit schemas and one row per primary key."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.operators.cleaning import split_missing, union_with_source
from millrace.operators.joins import with_group_values
from millrace.plans.hockey.archive import (
    GAME_KEY,
    LOAD_ORDER,
    flat_players,
    flat_teams,
    typed_games,
)
from millrace.session import run_concurrently
from millrace.sources.parquet import read_table, write_output
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.tables.loading import replace_into
from millrace.tables.stored import PartitionedTable, SnapshotTable, StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LeagueTable:
    """A table definition, including the transformation applied to its ``source`` records."""

    name: str
    source: str
    schema: str
    key: tuple[str, ...]
    flatten: Callable[[DataFrame], DataFrame]
    team_column: str
    partition_by: str | None = None

    def load(self, records: DataFrame, database_dir: str) -> StoredTable:
        """Create the table if it does not exist and upsert the latest record for each key.

        Records with a null key are dropped. Foreign keys to teams and players are not enforced.
        """
        spark = records.sparkSession
        table_dir = files.join(database_dir, self.name)
        if self.partition_by is None:
            table = SnapshotTable(spark, table_dir)
        else:
            table = PartitionedTable(
                spark, table_dir, self.partition_by, self.key[:1], coarse=True
            )
        table.declare(self.schema)
        _, valid_records = split_missing(self.flatten(records), self.key)
        replace_into(table, valid_records, self.key, LOAD_ORDER, table.schema().names)
        return table


_GAME_COLUMNS = """
    game_id bigint, player_id bigint, season_id bigint, game_date date, team_abbrev string,
    opponent_abbrev string, home_road_flag string, toi_in_seconds bigint, goals bigint,
    assists bigint, pim bigint
"""

TEAMS = LeagueTable(
    name="teams_info",
    source="teams",
    schema="id bigint, abbr string, name string, logo string, conference string, division string",
    key=("id",),
    flatten=flat_teams,
    team_column="abbr",
)
PLAYERS = LeagueTable(
    name="players_info",
    source="players",
    schema="""
        id bigint, headshot string, first_name string, last_name string, sweater_number bigint,
        position_code string, shoots_catches string, height_in_centimeters bigint,
        weight_in_kilograms bigint, birth_date string, birth_country string, current_team string,
        record_id bigint
    """,
    key=("id",),
    flatten=flat_players,
    team_column="current_team",
)
SKATER_LOGS = LeagueTable(
    name="skaters_game_logs",
    source="skater_games",
    schema=f"""
        {_GAME_COLUMNS}, points bigint, plus_minus bigint, power_play_goals bigint,
        power_play_points bigint, game_winning_goals bigint, ot_goals bigint, shots bigint,
        shifts bigint, shorthanded_goals bigint, shorthanded_points bigint
    """,
    key=GAME_KEY,
    flatten=typed_games,
    team_column="team_abbrev",
    partition_by="season_id",
)
GOALIE_LOGS = LeagueTable(
    name="goalies_game_logs",
    source="goalie_games",
    schema=f"""
        {_GAME_COLUMNS}, games_started bigint, decision string, shots_against bigint,
        goals_against bigint, save_pctg double, shutouts bigint
    """,
    key=GAME_KEY,
    flatten=typed_games,
    team_column="team_abbrev",
    partition_by="season_id",
)


def league_database_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all four tables and return source and target metrics for each."""
    output_dir = output_dir or new_scratch_path(spark, "league")

    def load_table(table: LeagueTable) -> tuple[str, DataFrame]:
        records = read_table(spark, data_dir, table.source)
        target_df = table.load(records, output_dir).read()
        log.info("%s has the columns %s", table.name, target_df.schema.simpleString())
        return table.name, _build_load_report(table, records, target_df)

    tasks = [
        partial(load_table, table)
        for table in (TEAMS, PLAYERS, SKATER_LOGS, GOALIE_LOGS)
    ]
    return union_with_source(dict(run_concurrently(spark, *tasks)), "table_name")


def _build_load_report(
    table: LeagueTable, records: DataFrame, target_df: DataFrame
) -> DataFrame:
    has_null_key = F.expr(" OR ".join(f"{column} IS NULL" for column in table.key))
    source_stats = (
        table.flatten(records)
        .select("record_id", has_null_key.alias("lacks_key"))
        .distinct()
    )
    source_stats = source_stats.agg(
        F.count("*").alias("records"), F.count_if("lacks_key").alias("rejected")
    )

    metrics = {
        "stored_rows": F.count("*"),
        "team_codes": F.count_distinct(table.team_column),
    }
    if "goals" in target_df.columns:
        metrics |= {
            "total_goals": total("goals"),
            "total_toi_seconds": total("toi_in_seconds"),
        }
    target_stats = target_df.agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return with_group_values(source_stats, target_stats).selectExpr(
        "records", "rejected", "records - rejected - stored_rows AS replaced", *metrics
    )


def team_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one flattened row per franchise and quarantine records with a null franchise ID."""
    output_dir = output_dir or new_scratch_path(spark, "league")
    records = read_table(spark, data_dir, TEAMS.source)
    rejected = records.filter(F.col("franchise_id").isNull()).distinct()
    rejected_count = write_output(
        rejected, files.join(output_dir, "rejected", TEAMS.name)
    )
    if rejected_count:
        log.warning(
            "%d team records without a franchise id were left out", rejected_count
        )
    return TEAMS.load(records, output_dir).read()


def goalie_log_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load only the goalie game log table and return its rows."""
    records = read_table(spark, data_dir, GOALIE_LOGS.source)
    return GOALIE_LOGS.load(
        records, output_dir or new_scratch_path(spark, "league")
    ).read()
