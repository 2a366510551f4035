"""Test that streaming jobs produce the same output regardless of arrival order or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from millrace.errors import SourceError
from millrace.session import session_settings
from millrace.streaming import (
    feeds,
    fetches,
    games,
    results_sql,
    sinks,
    subscribers,
    words,
)
from millrace.streaming.sinks import ChangeLog
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    load_rows,
    write_table,
    write_tables,
)

STREAM_CASES = {
    games.stream_incremental_upsert: (
        results_sql.STREAM_INCREMENTAL_UPSERT,
        "goalie_games",
    ),
    games.stream_top_scorers: (results_sql.STREAM_TOP_SCORERS, "skater_games"),
    games.stream_goalie_form: (results_sql.STREAM_GOALIE_FORM, "goalie_games"),
    fetches.stream_response_ingest: (
        results_sql.STREAM_RESPONSE_INGEST,
        "gamelog_responses",
    ),
    fetches.stream_fetch_health: (results_sql.STREAM_FETCH_HEALTH, "gamelog_responses"),
    fetches.stream_fetch_completeness: (
        results_sql.STREAM_FETCH_COMPLETENESS,
        "gamelog_responses",
        "roster_responses",
    ),
    subscribers.stream_subscriber_progress: (
        results_sql.STREAM_SUBSCRIBER_PROGRESS,
        "students",
    ),
    subscribers.stream_error_incidents: (
        results_sql.STREAM_ERROR_INCIDENTS,
        "run_logs",
    ),
    words.stream_vocabulary: (results_sql.STREAM_VOCABULARY, "documents"),
}


def write_source_file(source_dir: Path, table_name: str, rows: list[dict]) -> Path:
    """Atomically add a file to a table directory by writing a hidden file and renaming it."""
    table_dir = source_dir / f"{table_name}.parquet"
    target_path = table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
    write_table(table_dir / "_draft", table_name, rows)
    return (table_dir / "_draft").rename(target_path)


def remove_last_commit(output_dir: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's writes and commit."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_matches_sql_after_batch_replay_and_late_files(
    spark, tmp_path, output_dir, job
):
    reference_sql, *source_tables = STREAM_CASES[job]
    tables = generate_edge_case_tables(seed=1)
    source_dir = tmp_path / "feed"
    write_table(source_dir / "courses.parquet", "courses", tables["courses"])
    for name in source_tables:
        random.Random(2).shuffle(tables[name])
        write_source_file(source_dir, name, tables[name][0::3])
        write_source_file(source_dir, name, tables[name][1::3])
    job(spark, str(source_dir), output_dir)

    remove_last_commit(output_dir)
    for name in source_tables:
        os.utime(write_source_file(source_dir, name, tables[name][2::3]), (1e9, 1e9))
    full_data_dir = write_tables(tmp_path / "whole", **tables)
    assert_matches_sql(
        job(spark, str(source_dir), output_dir), full_data_dir, reference_sql
    )


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_single_row_batch_has_low_write_amplification(
    spark, data_root, tmp_path, output_dir, job
):
    _, source_table, *other_tables = STREAM_CASES[job]
    tables = load_rows(data_root / "sf0.01", source_table, *other_tables, "courses")
    write_table(tmp_path / "courses.parquet", "courses", tables.pop("courses"))
    last_row = tables[source_table].pop()
    for table_name, rows in tables.items():
        write_source_file(tmp_path, table_name, rows)
    job(spark, str(tmp_path), output_dir)
    old_counts = {
        file: pq.read_metadata(file).num_rows for file in list_data_files(output_dir)
    }

    write_source_file(tmp_path, source_table, [last_row])
    job(spark, str(tmp_path), output_dir)
    new_counts = [
        pq.read_metadata(file).num_rows
        for file in list_data_files(output_dir) - old_counts.keys()
    ]
    assert sum(new_counts) <= 0.1 * sum(old_counts.values())


def test_change_log_compacts_batches_without_data_loss(
    spark, table, output_dir, monkeypatch
):
    monkeypatch.setattr(sinks, "_SPANS_PER_MERGE", 3)
    expected = {}
    all_keys_df = table("k int", *[[key] for key in range(20)])
    for batch_ids in (range(5), range(4, 10), [9]):
        change_log = ChangeLog(spark, output_dir, ["k"])
        change_log.declare("k int, v int")
        for batch_id in batch_ids:
            changes = (
                {batch_id % 4: batch_id, 10 + batch_id: batch_id}
                if batch_id != 2
                else {}
            )
            change_log.add(table("k int, v int", *changes.items()), batch_id)
            expected[batch_id] = expected.get(batch_id - 1, {}) | changes
        assert_rows_equal(change_log.read(), expected[batch_id].items())
        assert_rows_equal(
            change_log.before(batch_id, all_keys_df), expected[batch_id - 1].items()
        )
    batch_ranges = {Path(file).parent.name for file in change_log.read().inputFiles()}
    assert batch_ranges == {"batches=0-8", "batches=9-9"}


def count_committed_batches(output_dir: str) -> int:
    return len(list(Path(output_dir, "checkpoint", "commits").glob("[0-9]*")))


def test_backlog_is_batched_by_size_and_processed_once(spark, tmp_path, output_dir):
    files = [
        write_source_file(tmp_path, "documents", [{"doc_id": n, "text": "word"}])
        for n in range(6)
    ]
    with session_settings(
        spark, {feeds.BATCH_BYTES_CONF_KEY: str(2 * files[0].stat().st_size)}
    ):
        for _ in range(2):
            words.stream_vocabulary(spark, str(tmp_path), output_dir)
    assert count_committed_batches(output_dir) == 3


def test_rejects_single_file_source_to_avoid_missing_appended_rows(spark, odd_dir):
    with pytest.raises(SourceError, match="folder of files"):
        fetches.stream_fetch_health(spark, odd_dir)


def test_running_stream_processes_file_burst_in_one_batch(spark, tmp_path, output_dir):
    # The table path is a symlink so that all files in the burst can appear atomically.
    table_link = tmp_path / "documents.parquet"
    burst_dir = tmp_path / "burst"
    early_doc = {"doc_id": 1, "text": "early"}
    late_doc = {"doc_id": 2, "text": "late"}
    table_link.symlink_to(
        write_source_file(tmp_path / "start", "documents", [early_doc]).parent
    )
    with session_settings(
        spark, {feeds.INTERVAL_CONF_KEY: "1 second"}
    ), ThreadPoolExecutor() as pool:
        future = pool.submit(words.stream_vocabulary, spark, str(tmp_path), output_dir)
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            query.processAllAvailable()
            for index in range(6):
                write_table(
                    burst_dir / f"burst-{index}.parquet", "documents", [late_doc]
                )
            (burst_dir / "0.parquet").hardlink_to(table_link / "0.parquet")
            (tmp_path / "next").symlink_to(burst_dir)
            (tmp_path / "next").replace(table_link)
            # The first call may return after a trigger that listed files just before the swap.
            for _ in range(2):
                query.processAllAvailable()
            query.stop()
    assert_rows_equal(future.result().select("word"), [["early"], ["late"]])
    assert count_committed_batches(output_dir) == 2


def test_late_error_merges_two_incidents(spark, tmp_path, output_dir, tiny_group_limit):
    def process_errors(*timestamps: str):
        # The log lines are synthetic.
        rows = [
            {"log_id": 1, "line_no": int(t[3:5]), "line": f"{t} - ERROR - {t[:5]}"}
            for t in timestamps
        ]
        write_source_file(tmp_path, "run_logs", rows)
        incidents_df = subscribers.stream_error_incidents(
            spark, str(tmp_path), output_dir
        )
        return incidents_df.select("first_message", "errors")

    initial_df = process_errors(
        "01/01/2024 12:00:00", "01/03/2024 12:00:00", "01/04/2024 12:00:01"
    )
    assert_rows_equal(initial_df, [("01/01", 1), ("01/03", 1), ("01/04", 1)])
    assert_rows_equal(
        process_errors("01/02/2024 12:00:00"), [("01/01", 3), ("01/04", 1)]
    )


def test_correction_can_retract_only_game_of_goalie(spark, tmp_path, output_dir):
    game = {
        "season_id": 1,
        "player_id": 1,
        "game_id": 1,
        "loaded_at": datetime(2024, 1, 2),
    }
    for record_id, game_date, expected_count in (
        (2, "2024-1-1", 1),
        (3, "TBD", 0),
        (1, "2024-1-1", 0),
    ):
        write_source_file(
            tmp_path,
            "goalie_games",
            [game | {"record_id": record_id, "game_date": game_date}],
        )
        assert (
            games.stream_goalie_form(spark, str(tmp_path), output_dir).count()
            == expected_count
        )


def test_season_is_fully_reranked_only_when_leader_loses_points(
    spark, tmp_path, output_dir, monkeypatch
):
    source_dir = tmp_path / "feed"
    reread_counts = []
    original_before = ChangeLog.before

    def spy_before(change_log, batch_id, keys_df):
        state_df = original_before(change_log, batch_id, keys_df)
        if keys_df.columns == ["season_id"]:
            reread_counts.append(state_df.count())
        return state_df

    def update_leaderboard(day: int, points_by_player: dict[int, int]):
        game = {
            "season_id": 20232024,
            "game_id": 1,
            "loaded_at": datetime(2024, 1, day),
        }
        records = [
            game
            | {
                "record_id": 10 * day + player_id,
                "player_id": player_id,
                "points": points,
            }
            for player_id, points in points_by_player.items()
        ]
        write_source_file(source_dir, "skater_games", records)
        leaders_df = games.stream_top_scorers(spark, str(source_dir), output_dir, k=2)
        return leaders_df.select("place", "player_id", "points")

    monkeypatch.setattr(ChangeLog, "before", spy_before)
    assert_rows_equal(
        update_leaderboard(1, {1: 5, 2: 4, 3: 3, 4: 2}), [(1, 1, 5), (2, 2, 4)]
    )
    assert_rows_equal(update_leaderboard(2, {4: 6}), [(1, 4, 6), (2, 1, 5)])
    assert_rows_equal(update_leaderboard(3, {1: 0}), [(1, 4, 6), (2, 2, 4)])
    assert reread_counts == [0, 0, 4]
