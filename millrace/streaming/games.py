"""Streaming jobs that incrementally update tables from game records and their corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import zero_if_null
from millrace.operators.joins import anti_join, lookup_join
from millrace.operators.ranking import top_k
from millrace.plans.hockey.archive import (
    DAY_KEY,
    GAME_KEY,
    GOALIE,
    LOAD_ORDER,
    PLAYER_SEASON,
    SKATER,
    split_by_date_validity,
    typed_games,
)
from millrace.plans.hockey.goalies import ROLLING_WINDOW_GAMES, with_save_pct
from millrace.plans.hockey.scoring import SCORING_STATS
from millrace.plans.hockey.warehouse import production_table
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.streaming.feeds import process_available_batches, read_stream
from millrace.streaming.sinks import BatchLog, ChangeLog, CorrectionLog, add_to_totals
from millrace.tables.loading import merge_into
from millrace.tables.stored import PartitionedTable

_PLAYER_GAME_KEYS = (*PLAYER_SEASON, "game_id")

_TOTALS_SCHEMA = """
    season_id bigint, player_id bigint, games bigint, goals bigint, assists bigint, points bigint
"""
_LEADERBOARD_SCHEMA = """
    season_id bigint, place bigint, player_id bigint, games bigint, goals bigint, assists bigint,
    points bigint
"""
_FORM_SCHEMA = """
    season_id bigint, player_id bigint, games bigint, form_start date, form_end date,
    form_save_pct double
"""


def stream_incremental_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming goalie records into the production table and return its contents.

    Rows keep their load time and record ID, so an older record never overwrites a newer one.
    """
    output_dir = output_dir or new_scratch_path(spark, "goalie-stream")
    records = read_stream(spark, data_dir, GOALIE.table)
    columns = [*GOALIE.game_columns, *LOAD_ORDER]
    target_table = production_table(spark, output_dir, GOALIE.table)
    target_table.declare(typed_games(records).select(columns).schema)
    rejected_table = BatchLog(spark, files.join(output_dir, "rejected", GOALIE.table))

    def merge_batch(batch: DataFrame, batch_no: int) -> None:
        valid_games, invalid_games = split_by_date_validity(batch)
        rejected_table.add(invalid_games, batch_no)
        merge_into(
            target_table, valid_games, DAY_KEY, LOAD_ORDER, columns, version=LOAD_ORDER
        )

    process_available_batches(records, merge_batch, output_dir)
    return target_table.read()


def stream_top_scorers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Maintain and return a leaderboard of the top ``k`` scorers per season.

    A correction is applied as a delta to the player's stored totals, so totals can decrease.
    Each batch ranks the existing leaders and the players it updates. It reads all of a season's
    totals only if one of its leaders has lost points or it has fewer than ``k`` leaders.
    """
    output_dir = output_dir or new_scratch_path(spark, "scorer-stream")
    columns = [*LOAD_ORDER, *GAME_KEY, *SCORING_STATS]
    records = read_stream(spark, data_dir, SKATER.table).select(columns)
    games_table = CorrectionLog(
        records, files.join(output_dir, "games"), GAME_KEY, LOAD_ORDER
    )
    totals_table = ChangeLog(spark, files.join(output_dir, "totals"), PLAYER_SEASON)
    totals_table.declare(_TOTALS_SCHEMA)
    leaderboard_table = PartitionedTable(
        spark, files.join(output_dir, "leaderboard"), "season_id"
    )
    leaderboard_table.declare(_LEADERBOARD_SCHEMA)

    def update_leaderboard(batch: DataFrame, batch_no: int) -> None:
        deltas = games_table.accept(batch, batch_no).select(
            *PLAYER_SEASON,
            F.isnull("replaced").cast("long").alias("games"),
            *[
                (zero_if_null(s) - zero_if_null(f"replaced.{s}")).alias(s)
                for s in SCORING_STATS
            ],
        )
        updated_totals = add_to_totals(totals_table, deltas, batch_no)
        leaders = leaderboard_table.read(
            leaderboard_table.touched_by(updated_totals)
        ).drop("place")
        totals_to_rerank = totals_table.before(
            batch_no + 1, _find_seasons_to_rerank(leaders, updated_totals, k)
        )
        unchanged_leaders = anti_join(leaders, updated_totals, PLAYER_SEASON)
        candidates = (
            unchanged_leaders.unionByName(updated_totals)
            .unionByName(totals_to_rerank)
            .distinct()
        )
        rank_order = [F.desc("points"), "player_id"]
        leaderboard_table.replace_partitions(
            top_k(candidates, k, rank_order, ["season_id"])
        )

    process_available_batches(records, update_leaderboard, output_dir)
    return leaderboard_table.read()


def _find_seasons_to_rerank(
    leaders: DataFrame, updated_totals: DataFrame, k: int
) -> DataFrame:
    """Return seasons that need a full rerank: fewer than ``k`` leaders kept or gained points."""
    updated_points = updated_totals.select(
        *PLAYER_SEASON, F.col("points").alias("points_now")
    )
    retained_count = F.count_if(
        F.coalesce("points_now", "points") >= F.col("points")
    ).alias("held")
    seasons = (
        lookup_join(leaders, updated_points, PLAYER_SEASON)
        .groupBy("season_id")
        .agg(retained_count)
    )
    return seasons.filter(F.col("held") < k).select("season_id")


def stream_goalie_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return each goalie's average save percentage over their last five games.

    A correction can move a game out of the window and an older one back in, so goalies affected
    by a batch are recomputed from their stored games for that season.
    """
    output_dir = output_dir or new_scratch_path(spark, "form-stream")
    records = with_save_pct(typed_games(read_stream(spark, data_dir, GOALIE.table)))
    save_pcts = records.select(*GAME_KEY, *LOAD_ORDER, "game_date", "save_pct")
    games_table = CorrectionLog(
        save_pcts, files.join(output_dir, "games"), _PLAYER_GAME_KEYS, LOAD_ORDER
    )
    form_table = ChangeLog(spark, files.join(output_dir, "form"), PLAYER_SEASON)
    form_table.declare(_FORM_SCHEMA)

    def update_form(batch: DataFrame, batch_no: int) -> None:
        changed_keys = games_table.accept(batch, batch_no).select(*PLAYER_SEASON)
        form_table.add(
            _compute_recent_form(games_table.before(batch_no + 1, changed_keys)),
            batch_no,
        )

    process_available_batches(save_pcts, update_form, output_dir)
    return form_table.read().filter("games > 0")


def _compute_recent_form(games: DataFrame) -> DataFrame:
    """Compute recent form per goalie and season; ``games`` is 0 if corrections null every date."""
    game_counts = games.groupBy(*PLAYER_SEASON).agg(F.count("game_date").alias("games"))
    newest_first = [F.desc("game_date"), F.desc("game_id")]
    recent_games = top_k(
        games.dropna(subset=["game_date"]),
        ROLLING_WINDOW_GAMES,
        newest_first,
        PLAYER_SEASON,
    )
    recent_form = recent_games.groupBy(*PLAYER_SEASON).agg(
        F.min("game_date").alias("form_start"),
        F.max("game_date").alias("form_end"),
        F.avg("save_pct").alias("form_save_pct"),
    )
    return lookup_join(game_counts, recent_form, PLAYER_SEASON)
