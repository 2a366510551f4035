"""Streaming jobs that ingest and monitor stats API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.cleaning import union_by_name
from millrace.operators.joins import lookup_join
from millrace.plans.hockey import responses
from millrace.plans.hockey.responses import CURRENT_SEASON, REGULAR_SEASON
from millrace.storage import files
from millrace.storage.scratch import cached, new_scratch_path
from millrace.streaming.feeds import (
    process_available_batches,
    deduplicate_stream,
    upsert_stream_aggregates,
    read_stream,
)
from millrace.streaming.sinks import BatchLog, ChangeLog

_WINDOW_SECONDS = 600
_SLIDE_SECONDS = 300

_INGEST_SUMMARY_SCHEMA = """
    response_id bigint, player_id bigint, outcome string, games_stored bigint, flagged_games bigint
"""


def stream_response_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append games from new responses, quarantine failures, and return a summary per response."""
    output_dir = output_dir or new_scratch_path(spark, "response-stream")
    games_table, failures_table = (
        BatchLog(spark, files.join(output_dir, name))
        for name in ("games", "failed_answers")
    )
    summary_table = ChangeLog(
        spark, files.join(output_dir, "receipts"), ["response_id"]
    )
    summary_table.declare(_INGEST_SUMMARY_SCHEMA)

    def ingest_batch(batch: DataFrame, batch_no: int) -> None:
        processed = summary_table.before(batch_no, batch.select("response_id"))
        new_responses = batch.dropDuplicates(["response_id"]).join(
            processed, "response_id", "anti"
        )
        with cached(responses.parse_game_logs(new_responses)) as parsed_responses:
            stored_games = games_table.add(
                responses.explode_game_entries(parsed_responses), batch_no
            )
            failures_table.add(responses.failed_answers(parsed_responses), batch_no)
            summary_table.add(
                _build_ingest_summary(parsed_responses, stored_games), batch_no
            )

    process_available_batches(
        read_stream(spark, data_dir, "gamelog_responses"), ingest_batch, output_dir
    )
    return summary_table.read()


def _build_ingest_summary(
    parsed_responses: DataFrame, stored_games: DataFrame
) -> DataFrame:
    game_counts = stored_games.groupBy("response_id").agg(
        F.count("*").alias("games_stored"), F.count_if("flagged").alias("flagged_games")
    )
    outcome = F.coalesce(
        "failure", F.when(F.size("document") == 0, "empty").otherwise("loaded")
    )
    outcomes = parsed_responses.select(
        "response_id", F.col("player_id").cast("long"), outcome.alias("outcome")
    )
    return lookup_join(outcomes, game_counts, ["response_id"]).fillna(
        {"games_stored": 0, "flagged_games": 0}
    )


def stream_fetch_completeness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season_id: str = CURRENT_SEASON,
    game_type: int = REGULAR_SEASON,
) -> DataFrame:
    """Track game log fetches per run and return rostered players with no successful fetch.

    Both streams feed one aggregation with a small state per run and player. Unlike a stream-stream
    join, this needs no bound on how long before its roster a game log may arrive.
    """
    output_dir = output_dir or new_scratch_path(spark, "completeness-stream")
    rosters, game_logs = (
        read_stream(spark, data_dir, name).filter(F.col("season_id") == season_id)
        for name in ("roster_responses", "gamelog_responses")
    )
    expected_players = responses.explode_roster_entries(
        responses.parse_rosters(rosters)
    ).selectExpr("run_at", "id AS player_id", "team_abbr")
    attempts = responses.parse_game_logs(
        game_logs.filter(F.col("game_type") == game_type)
    ).selectExpr(
        "run_at", "CAST(player_id AS bigint)", "response_id", "failure IS NULL AS good"
    )
    progress = (
        union_by_name([expected_players, deduplicate_stream(attempts, "response_id")])
        .groupBy("run_at", "player_id")
        .agg(
            F.min("team_abbr").alias("team_abbr"),
            F.count("response_id").alias("attempts"),
            F.count_if("good").alias("good_attempts"),
        )
    )
    table = ChangeLog(
        spark, files.join(output_dir, "fetch_progress"), ["run_at", "player_id"]
    )
    upsert_stream_aggregates(table, progress, output_dir)
    missing_players = table.read().filter("team_abbr IS NOT NULL AND good_attempts = 0")
    return missing_players.drop("good_attempts")


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain request, throttling and failure counts over ten-minute sliding windows."""
    output_dir = output_dir or new_scratch_path(spark, "health-stream")
    response_stream = read_stream(spark, data_dir, "gamelog_responses")
    status = F.col("http_status")
    windowed_counts = (
        deduplicate_stream(
            response_stream.select("response_id", "fetched_at", status), "response_id"
        )
        .groupBy(
            F.window(
                "fetched_at", f"{_WINDOW_SECONDS} seconds", f"{_SLIDE_SECONDS} seconds"
            )
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status == 429).alias("throttled"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(~status.eqNullSafe(200)).alias("failures"),
        )
    )
    health_metrics = windowed_counts.selectExpr(
        "window.start AS window_start",
        "* EXCEPT (window)",
        "failures / requests AS failure_rate",
        f"requests / {_WINDOW_SECONDS} AS requests_per_second",
    )
    table = ChangeLog(spark, files.join(output_dir, "fetch_health"), ["window_start"])
    upsert_stream_aggregates(table, health_metrics, output_dir)
    return table.read()
