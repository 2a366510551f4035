"""Season ingest: load raw API responses into production tables via CSV exports and staging.

Each fetcher run is a full extract of the season. Its games are joined with that run's rosters,
then exported and staged as one batch. All pending batches are merged together.
"""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import batch_stamp
from millrace.operators.cleaning import split_missing, union_with_source
from millrace.operators.duplicates import latest_per_key
from millrace.operators.joins import lookup_join, semi_join
from millrace.plans.hockey import responses
from millrace.plans.hockey.archive import (
    DAY_KEY,
    GOALIE,
    MATCHUP_COLUMNS,
    PLAYER_COLUMNS,
    SKATER,
    Role,
    read_team_codes,
)
from millrace.plans.hockey.responses import CURRENT_SEASON, REGULAR_SEASON
from millrace.plans.hockey.season_feed import SeasonFeed
from millrace.plans.hockey.warehouse import quarantine_rows
from millrace.session import run_concurrently
from millrace.sources.parquet import read_table
from millrace.storage import files
from millrace.storage.scratch import cached, materialize, new_scratch_path
from millrace.tables.staging import in_batches

_ENTRY_ORDER = ("response_id", "entry_no")


def skater_season_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season_id: str = CURRENT_SEASON,
    game_type: int = REGULAR_SEASON,
) -> DataFrame:
    """Merge pending fetcher runs into the skater production table and return it."""
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    return SeasonIngest(spark, output_dir, [SKATER], season_id, game_type).run(
        data_dir
    )[SKATER]


def goalie_season_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season_id: str = CURRENT_SEASON,
    game_type: int = REGULAR_SEASON,
) -> DataFrame:
    """Merge pending fetcher runs into the goalie production table and return it."""
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    return SeasonIngest(spark, output_dir, [GOALIE], season_id, game_type).run(
        data_dir
    )[GOALIE]


class SeasonIngest:
    """Ingest one season and game type for the given ``roles`` into ``warehouse_dir``.

    Runs that are already merged are skipped. Regardless of the number of roles, each response
    body is parsed once and shuffled at most once, for the roster join.
    """

    table_suffix, key, whole_rows = "performance", DAY_KEY, True

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        roles: Sequence[Role],
        season_id: str,
        game_type: int,
    ):
        self.spark = spark
        self.season_id = season_id
        self.game_type = game_type
        feed_name = f"{season_id}_{game_type}"
        self.feeds = {
            role: SeasonFeed(
                spark,
                warehouse_dir,
                f"{role.name}_{self.table_suffix}",
                feed_name,
                self.key,
                self.whole_rows,
            )
            for role in roles
        }
        job_name = "_".join(
            [*(role.name for role in roles), self.table_suffix, feed_name]
        )
        self.failed_dir = files.join(warehouse_dir, "failed_answers", job_name)
        self.rejected_dir = files.join(warehouse_dir, "rejected", job_name)

    def run(self, data_dir: str) -> dict[Role, DataFrame]:
        """Merge the pending runs, and return each role's production table."""
        teams = read_team_codes(self.spark, data_dir)
        rosters, logs = (
            read_table(self.spark, data_dir, table_name)
            .filter(F.col("season_id") == self.season_id)
            .withColumn("batch_id", batch_stamp("run_at"))
            for table_name in ("roster_responses", "gamelog_responses")
        )
        rosters = semi_join(rosters, teams, ["team_abbr"])
        logs = logs.filter(F.col("game_type") == self.game_type)

        combined_responses = union_with_source(
            {"roster": rosters, "game_log": logs}, "request"
        )
        pending = {
            role: feed.merged.pending(
                combined_responses, "run_at", "request", "response_id"
            )
            for role, feed in self.feeds.items()
        }
        batch_ids = sorted(set().union(*pending.values()))
        rosters, logs = (
            df.filter(in_batches("run_at", batch_ids)) for df in (rosters, logs)
        )
        with cached(self._parse_rosters(rosters)) as parsed_rosters:
            matched_logs = lookup_join(
                logs, self._players(parsed_rosters), ["run_at", "player_id"], "inner"
            )
            parsed_logs = materialize(self._parse_logs(matched_logs), "batch_id")
            rejected, games = split_missing(self._game_entries(parsed_logs), DAY_KEY)
            failures = {
                request_type: responses.failed_answers(parsed_df).select(
                    *raw_df.columns, "failure"
                )
                for request_type, parsed_df, raw_df in (
                    ("roster", parsed_rosters, rosters),
                    ("game_log", parsed_logs, logs),
                )
            }
            run_concurrently(
                self.spark,
                partial(
                    self._report,
                    union_with_source(failures, "request"),
                    rejected,
                    batch_ids,
                ),
                *[
                    partial(self._load, role, games, pending[role])
                    for role in self.feeds
                ],
            )
        return {role: self._result(role, games) for role in self.feeds}

    def _players(self, parsed_rosters: DataFrame) -> DataFrame:
        """Select the latest roster entry per run and player, then filter to the requested roles."""
        entries = self._roster_entries(parsed_rosters)
        players = latest_per_key(entries, ["run_at", "id"], _ENTRY_ORDER)
        role_expr = F.when(F.col("position_code") == "G", GOALIE.name).otherwise(
            SKATER.name
        )
        players = players.withColumns(
            {"role": role_expr, "player_id": F.col("id").cast("string")}
        )
        return players.filter(role_expr.isin([role.name for role in self.feeds])).drop(
            *_ENTRY_ORDER
        )

    def _report(
        self, failures: DataFrame, rejected: DataFrame, batch_ids: Collection[str]
    ) -> None:
        quarantine_rows(
            "failed answers", failures.distinct(), self.failed_dir, batch_ids
        )
        rejected = latest_per_key(rejected, _ENTRY_ORDER, ["run_at"])
        quarantine_rows("games without a key", rejected, self.rejected_dir, batch_ids)

    def _load(self, role: Role, games: DataFrame, pending: dict[str, str]) -> None:
        if pending:
            games = games.filter(F.col("role") == role.name)
            deduplicated = latest_per_key(
                games, ["batch_id", *DAY_KEY], ["run_at", *_ENTRY_ORDER]
            )
            self.feeds[role].load(self._rows_by_run(role, deduplicated, pending))
            self.feeds[role].merged.record(pending)

    def _parse_rosters(self, rosters: DataFrame) -> DataFrame:
        return responses.parse_rosters(rosters)

    def _parse_logs(self, logs: DataFrame) -> DataFrame:
        return responses.parse_game_logs(logs)

    def _roster_entries(self, parsed_df: DataFrame) -> DataFrame:
        return responses.explode_roster_entries(parsed_df).select(
            "run_at", *_ENTRY_ORDER, *PLAYER_COLUMNS
        )

    def _game_entries(self, parsed_df: DataFrame) -> DataFrame:
        return responses.explode_game_entries(
            parsed_df, keep=["batch_id", "role", *PLAYER_COLUMNS]
        )

    def _rows_by_run(
        self, role: Role, games: DataFrame, batch_ids: Collection[str]
    ) -> dict[str, DataFrame]:
        """Return the rows to export per batch, omitting newer stats that are all null in it."""
        batches = {}
        for batch_id in batch_ids:
            batch_df = games.filter(F.col("batch_id") == batch_id)
            counts = batch_df.agg(*map(F.count, role.newer_stats)).first()
            populated_stats = [
                stat for stat, count in zip(role.newer_stats, counts) if count
            ]
            batches[batch_id] = batch_df.select(
                _get_output_columns(role, populated_stats)
            )
        return batches

    def _result(self, role: Role, games: DataFrame) -> DataFrame:
        """Read the production table, adding null columns for newer stats not yet ingested."""
        production = self.feeds[role].production
        production.declare(games.select(_get_output_columns(role, ())).schema)
        return production.read().to(
            games.select(_get_output_columns(role, role.newer_stats)).schema
        )


def _get_output_columns(role: Role, newer_stats: Sequence[str]) -> list[str]:
    stats = (*role.stats, *newer_stats, "toi_in_seconds")
    return [*DAY_KEY, "season_id", *MATCHUP_COLUMNS, *stats, *PLAYER_COLUMNS]
