"""Warehouse jobs that load day-partitioned production tables from expiring staging batches."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import zero_if_null
from millrace.functions.times import (
    batch_stamp,
    parse_batch_stamp,
    timestamp_ntz_literal,
    whole_seconds,
)
from millrace.operators.cleaning import union_with_source
from millrace.operators.duplicates import latest_per_key
from millrace.operators.joins import lookup_join
from millrace.plans.hockey.archive import (
    DAY_KEY,
    GOALIE,
    LOAD_ORDER,
    SKATER,
    read_games,
    split_by_date_validity,
    with_real_date,
)
from millrace.session import run_concurrently
from millrace.sources.parquet import read_table
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.tables.loading import merge_into
from millrace.tables.staging import (
    ProcessedFileTracker,
    MergedBatches,
    StagingTable,
    expiration_time,
    in_batches,
)
from millrace.tables.stored import PartitionedTable

log = logging.getLogger(__name__)

_STORED_COLUMNS = [*SKATER.game_columns, "batch_id"]


def production_table(
    spark: SparkSession,
    warehouse_dir: str,
    name: str,
    day: str = "game_date",
    game: str = "game_id",
) -> PartitionedTable:
    """Return a production games table, partitioned by ``day`` and clustered by ``game``."""
    path = files.join(warehouse_dir, "production", name)
    return PartitionedTable(spark, path, partition_by=day, cluster_by=[game])


def staging_table(
    spark: SparkSession, warehouse_dir: str, name: str, coarse: bool = False
) -> StagingTable:
    """Return the staging table for the production table ``name``."""
    return StagingTable(
        spark, files.join(warehouse_dir, "staging", name), coarse=coarse
    )


def merged_batches(spark: SparkSession, warehouse_dir: str, name: str) -> MergedBatches:
    """Return the tracker of batches merged into the production table ``name``."""
    return MergedBatches(spark, files.join(warehouse_dir, "merged", name))


def warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and merge all pending skater batches, and return the production table.

    The result is equivalent to merging the batches sequentially. To avoid rewriting each partition
    once per batch, the backlog is merged in one pass, followed by the latest batch. Rows store
    their batch ID, so a replayed or late-arriving batch never overwrites a newer one.
    Processing is incremental, starting from the earliest load time in any new or changed file.
    """
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    records = read_table(spark, data_dir, SKATER.table)
    production = production_table(spark, output_dir, SKATER.table)
    production.declare(_split_valid_rejected(records)[0].select(_STORED_COLUMNS).schema)

    file_tracker = ProcessedFileTracker(
        spark, files.join(output_dir, "handled_files", SKATER.table)
    )
    if new_files := file_tracker.new_in(records):
        paths = [files.to_literal_path(file["uri"]) for file in new_files]
        new_records = spark.read.schema(records.schema).parquet(*paths)
        min_loaded_at = new_records.agg(whole_seconds(F.min("loaded_at"))).first()[0]
        _load(
            records.filter(F.col("loaded_at") >= timestamp_ntz_literal(min_loaded_at)),
            production,
            output_dir,
        )
        file_tracker.record(new_files)
    return production.read()


def _split_valid_rejected(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split_by_date_validity(
        records.withColumn("batch_id", batch_stamp("loaded_at"))
    )


def _load(records: DataFrame, production: PartitionedTable, warehouse_dir: str) -> None:
    spark = records.sparkSession
    batch_tracker = merged_batches(spark, warehouse_dir, SKATER.table)
    pending = batch_tracker.pending(records, "loaded_at", "record_id")
    if not pending:
        return
    games, rejected = _split_valid_rejected(
        records.filter(in_batches("loaded_at", pending))
    )
    recent_records = records.filter(
        F.col("loaded_at") >= timestamp_ntz_literal(parse_batch_stamp(min(pending)))
    )
    games = games.select(*_STORED_COLUMNS, *LOAD_ORDER)
    rejected = latest_per_key(rejected, ["record_id"], LOAD_ORDER)
    staging = staging_table(spark, warehouse_dir, SKATER.table)
    quarantine_dir = files.join(warehouse_dir, "rejected", SKATER.table)
    run_concurrently(
        spark,
        lambda: staging.stage(games, "loaded_at", pending, source=recent_records),
        lambda: quarantine_rows("rejected records", rejected, quarantine_dir, pending),
    )
    staging.report(pending)

    *backlog, latest_batch_id = pending
    for batch_ids in filter(None, [backlog, [latest_batch_id]]):
        staged = staging.read(batch_ids)
        merge_into(
            production, staged, DAY_KEY, LOAD_ORDER, _STORED_COLUMNS, ["batch_id"]
        )
        batch_tracker.record({batch_id: pending[batch_id] for batch_id in batch_ids})
    staging.purge(now=parse_batch_stamp(latest_batch_id))


def quarantine_rows(
    description: str, rows: DataFrame, path: str, batch_ids: Iterable[str]
) -> None:
    """Overwrite the given batch partitions at ``path`` with ``rows``, warning if there are any."""
    table = PartitionedTable(rows.sparkSession, path, partition_by="batch_id")
    if count := table.replace_partitions(rows, batch_ids):
        log.warning("%d %s are listed in %s", count, description, path)


def stage_with_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all batches of both game tables, purge expired ones, and report on each batch.

    Expiration is evaluated as of the latest load, so the result is independent of wall-clock time.
    """
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    sources = {
        role.table: read_table(spark, data_dir, role.table) for role in (SKATER, GOALIE)
    }
    load_counts = (
        union_with_source(sources, "table").groupBy("table", "loaded_at").count()
    )
    [(as_of,)] = load_counts.agg(F.max("loaded_at")).collect()

    def stage_and_purge(name: str) -> tuple[str, DataFrame]:
        staging = staging_table(spark, output_dir, name)
        staging.stage(sources[name], "loaded_at", source=sources[name])
        if as_of is not None:
            staging.purge(as_of)
        live_batches = staging.read_live(as_of).groupBy("batch_id")
        return name, live_batches.agg(F.count("*").alias("readable_rows"))

    retained_counts = dict(
        run_concurrently(spark, *[partial(stage_and_purge, name) for name in sources])
    )
    batches = load_counts.groupBy(
        "table",
        batch_stamp("loaded_at").alias("batch_id"),
        whole_seconds("loaded_at").alias("staged_at"),
    ).agg(F.sum("count").alias("staged_rows"))
    expires_at = expiration_time("staged_at")
    return lookup_join(
        batches, union_with_source(retained_counts, "table"), ["table", "batch_id"]
    ).select(
        F.concat_ws("_", "table", "batch_id").alias("batch_name"),
        "staged_at",
        expires_at.alias("expires_at"),
        "staged_rows",
        (expires_at > timestamp_ntz_literal(as_of)).alias("live"),
        zero_if_null("readable_rows").alias("readable_rows"),
    )


def goalie_games_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write goalie games partitioned by day, and return each day's row count and game ID range.

    Only archived games with a valid date are written. If the table does not exist, it is created
    with their schema.
    """
    output_dir = output_dir or new_scratch_path(spark, "warehouse")
    games = with_real_date(read_games(spark, data_dir, GOALIE)).select(
        *GOALIE.game_columns
    )
    table = production_table(spark, output_dir, "goalie_games_by_day")
    table.replace_partitions(games, table.partitions())
    return (
        table.read()
        .groupBy("game_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("game_id").alias("first_game_id"),
            F.max("game_id").alias("last_game_id"),
        )
    )
