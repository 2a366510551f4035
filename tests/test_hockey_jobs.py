"""Tests for hockey job outputs, failure recovery and incremental loads."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from millrace.errors import SchemaConflictError
from millrace.plans.hockey import (
    audits,
    goalies,
    ingest,
    league_database,
    performance,
    reconciliation,
    responses,
    sync,
    warehouse,
)
from millrace.plans.hockey.archive import GOALIE, SKATER
from millrace.plans.hockey.fetcher import Fetcher
from millrace.plans.hockey.ingest_sql import GOALIE_SEASON_INGEST, SKATER_SEASON_INGEST
from millrace.plans.hockey.league_database_sql import LEAGUE_DATABASE_LOAD
from millrace.plans.hockey.warehouse_sql import WAREHOUSE_LOAD
from millrace.sources.parquet import read_table
from millrace.tables.staging import MergedBatches
from millrace.tables.stored import PartitionedTable
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    assert_rows_equal,
    list_data_files,
    load_rows,
    fail_on_nth_call,
    write_table,
    write_tables,
)


def header(export_dir: Path) -> list[str]:
    return next(export_dir.glob("part-*")).read_text().splitlines()[0].split(",")


def make_fake_fetcher(**game_fields) -> Fetcher:
    """Build a fetcher for a fake API with one failing team and one player on two rosters."""
    rosters = {
        "AAA": {"forwards": [{"id": 1, "firstName": {"default": "Al"}}, {"id": 2}]},
        "BBB": {
            "defensemen": [{"id": 1, "firstName": "Al"}],
            "goalies": [{"id": 3, "positionCode": "G"}],
        },
    }
    games = [
        {"gameId": 10, "gameDate": "2024-10-5", **game_fields},
        {"gameId": 11, "gameDate": "TBD"},
    ]

    def fetch_roster(request):
        team = request["team_abbr"]
        return (200, json.dumps(rosters[team])) if team in rosters else (503, "")

    def fetch_game_log(request):
        return 200, "<html>" if request["player_id"] == "2" else json.dumps(games)

    return Fetcher(fetch_roster, fetch_game_log, requests_per_second=1e3)


def test_end_to_end_ingest_from_api_to_production(spark, tmp_path, output_dir):
    write_table(
        tmp_path / "teams.parquet",
        "teams",
        [{"abbr": team} for team in ("AAA", "BBB", "CCC")],
    )
    data_dir = str(tmp_path)

    def fetch_and_ingest(day: int, **game_fields):
        make_fake_fetcher(**game_fields).run(spark, data_dir, datetime(2024, 10, day))
        job = ingest.SeasonIngest(spark, output_dir, [SKATER], "20242025", 2)
        return job, job.run(data_dir)[SKATER].select(
            "player_id", "first_name", "current_team", "goals", "hits"
        )

    job, production = fetch_and_ingest(6, goals=1)
    assert_rows_equal(production, [(1, "Al", "BBB", 1, None)])
    feed = job.feeds[SKATER]
    assert "hits" not in feed.production.schema().names
    failures = spark.read.parquet(job.failed_dir).select(
        "team_abbr", "player_id", "failure"
    )
    assert_rows_equal(
        failures, [("CCC", None, "http_error"), (None, "2", "unreadable")]
    )
    assert_rows_equal(spark.read.parquet(job.rejected_dir).select("game_id"), [[11]])
    for df in (feed.staging.read(), responses.fetch_times(spark, data_dir)):
        assert_rows_equal(
            df.select("expires_at").distinct(), [[datetime(2024, 10, 11)]]
        )

    for _ in range(2):
        job, production = fetch_and_ingest(7, goals=2, hits=4)
        assert_rows_equal(production, [(1, "Al", "BBB", 2, 4)])
    assert feed.production.schema().names[-1] == "hits"
    assert [
        "hits" in header(path) for path in sorted(Path(output_dir, "exports").iterdir())
    ] == [False, True]
    raw_responses = read_table(spark, data_dir, "gamelog_responses").select(
        "response_id", "player_id"
    )
    assert_rows_equal(raw_responses, enumerate("123123", start=1))

    _, production = fetch_and_ingest(8)
    assert_rows_equal(production, [(1, "Al", "BBB", None, None)])


def test_production_schema_evolves_with_undeclared_fields(spark, tmp_path, output_dir):
    write_table(tmp_path / "teams.parquet", "teams", [{"abbr": "BBB"}])

    def sync_and_get_goalie_cells(day: int, **game_fields):
        options = {
            "fetcher": make_fake_fetcher(**game_fields),
            "run_at": datetime(2024, 10, day),
        }
        cells = sync.season_warehouse_sync(spark, str(tmp_path), output_dir, **options)
        return cells.filter("player_role = 'goalie'").select(cells.columns[4:])

    sync_and_get_goalie_cells(
        6, topSpeed=30.0, laps=3, commonName={"default": "B"}, **{"odd.key 1": [True]}
    )
    expected = [
        ("topSpeed", "FLOAT", None, 31.0, None),
        ("laps", "INT64", 3, None, None),
        ("odd.key 1", "STRING", None, None, "[true]"),
        ("rink", "STRING", None, None, ""),
        ("id", "INT64", 3, None, None),
        ("positionCode", "STRING", None, None, "G"),
        ("currentTeam", "STRING", None, None, "BBB"),
        ("seasonId", "INT64", 20242025, None, None),
    ]
    assert_rows_equal(sync_and_get_goalie_cells(7, topSpeed=31, rink=""), expected)
    with pytest.raises(SchemaConflictError, match="laps is INT64"):
        sync_and_get_goalie_cells(8, laps=3.5)


def test_ingest_shares_parsing_across_roles_and_merges_backlog_once(
    spark, odd_dir, output_dir, monkeypatch
):
    fail_on_nth_call(monkeypatch, responses, "parse_game_logs", 2)
    fail_on_nth_call(monkeypatch, PartitionedTable, "rewrite", 3)
    tables = ingest.SeasonIngest(
        spark, output_dir, [SKATER, GOALIE], "20242025", 2
    ).run(odd_dir)
    assert_matches_sql(tables[SKATER], odd_dir, SKATER_SEASON_INGEST)
    assert_matches_sql(tables[GOALIE], odd_dir, GOALIE_SEASON_INGEST)


def test_reconciliation_reports_each_discrepancy_type(spark, tmp_path):
    game_stats = [
        (1, "TBD", 2),
        (2, "2024-1-1", 1),
        (2, "2024-1-2", 3),
        (3, "2024-1-1", 1),
    ]
    game_stats += [(3, None, None), (4, "2024-1-1", 1), (4, "2024-01-01", 5)]
    base_record = {"player_id": 1, "season_id": 1, "loaded_at": datetime(2024, 2, 1)}
    records = [
        base_record
        | {"record_id": n, "game_id": game_id, "game_date": game_date, "points": points}
        for n, (game_id, game_date, points) in enumerate(game_stats)
    ]
    data_dir = write_tables(tmp_path, skater_games=records)
    discrepancies = reconciliation.warehouse_reconciliation(spark, data_dir)
    assert_rows_equal(
        discrepancies.drop("player_id", "season_id", "game_date"),
        [
            (1, "missing", 0, None, -2),
            (2, "doubled", 2, "game_date,points", 1),
            (3, "differs", 1, "game_date,points", 1),
        ],
    )


def test_ingest_recovers_from_failure_and_handles_late_arriving_responses(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    tables = load_rows(odd_dir, "teams", "roster_responses", "gamelog_responses")
    first_run_at = min(row["run_at"] for row in tables["gamelog_responses"])
    tables["gamelog_responses"] = [
        row
        for row in tables["gamelog_responses"]
        if row["run_at"] > first_run_at or row["response_id"] % 2
    ]
    partial_dir = write_tables(tmp_path / "early", **tables)

    fail_on_nth_call(monkeypatch, MergedBatches, "record", 1)
    with pytest.raises(InjectedFailure):
        ingest.skater_season_ingest(spark, partial_dir, output_dir)
    for data_dir in (partial_dir, odd_dir):
        production = ingest.skater_season_ingest(spark, data_dir, output_dir)
        assert_matches_sql(production, data_dir, SKATER_SEASON_INGEST)


def test_warehouse_load_resumes_from_unmerged_batches(
    spark, odd_dir, tmp_path, output_dir, monkeypatch
):
    records = [
        row
        for row in load_rows(odd_dir, SKATER.table)[SKATER.table]
        if row["season_id"] < 3
    ]
    data_dir = write_tables(tmp_path, skater_games=records)
    fail_on_nth_call(monkeypatch, warehouse, "merge_into", 2)
    with pytest.raises(InjectedFailure):
        warehouse.warehouse_load(spark, data_dir, output_dir)
    assert_matches_sql(
        warehouse.warehouse_load(spark, data_dir, output_dir), data_dir, WAREHOUSE_LOAD
    )
    files_before = list_data_files(f"{output_dir}/production")

    new_record = records[0] | {
        "record_id": -1,
        "loaded_at": datetime(2025, 1, 1),
        "game_date": "2024-3-3",
    }
    write_tables(tmp_path, skater_games=[*records, new_record])
    assert_matches_sql(
        warehouse.warehouse_load(spark, data_dir, output_dir), data_dir, WAREHOUSE_LOAD
    )
    changed_files = files_before ^ list_data_files(f"{output_dir}/production")
    assert {file.parent.name for file in changed_files} == {"game_date=2024-03-03"}
    rejected = spark.read.parquet(f"{output_dir}/rejected/{SKATER.table}")
    assert rejected.filter("game_date = '2023-02-29'").count() > 0


def test_league_database_load_is_idempotent(spark, odd_dir, output_dir):
    for _ in range(2):
        report = league_database.league_database_load(spark, odd_dir, output_dir)
        assert_matches_sql(report, odd_dir, LEAGUE_DATABASE_LOAD)


def test_rolling_rate_trend_includes_leader_with_no_valid_game_date(spark, tmp_path):
    base_record = {"season_id": 1, "loaded_at": datetime(2024, 2, 1)}
    players = [
        base_record | {"record_id": n, "id": n, "current_team": f"T{n}"} for n in (1, 2)
    ]
    games = [
        base_record
        | {"record_id": n, "game_id": n, "player_id": n, "game_date": game_date}
        for n, game_date in ((1, "2024-1-1"), (2, "TBD"))
    ]
    data_dir = write_tables(tmp_path, players=players, goalie_games=games)
    trend = goalies.rolling_rate_trend(spark, data_dir)
    assert_rows_equal(trend.select("player_id", "played"), [(1, True), (2, False)])


def test_validation_classifies_every_record_as_valid_or_invalid(
    spark, odd_dir, output_dir
):
    invalid_ids = audits.game_record_validation(spark, odd_dir, output_dir).select(
        "record_id"
    )
    valid_ids = spark.read.parquet(f"{output_dir}/sound_records").select("record_id")
    all_ids = read_table(spark, odd_dir, SKATER.table).select("record_id").distinct()
    assert_rows_equal(valid_ids.union(invalid_ids), all_ids.collect())


def test_performance_exports_have_role_specific_columns(spark, odd_dir, output_dir):
    performance.player_performance(spark, odd_dir, output_dir)
    skater_cols, goalie_cols = (
        header(Path(output_dir, f"{role}_performance_csv"))
        for role in ("skater", "goalie")
    )
    assert "shifts" in set(skater_cols) - set(goalie_cols) and "decision" in set(
        goalie_cols
    ) - set(skater_cols)


def test_failed_responses_are_recorded_with_request_fields(spark, tmp_path, output_dir):
    # These responses are synthetic.
    fake_responses = [(None, None), (500, "[]"), (200, "{}"), (200, "[]")]
    rows = [
        {"response_id": n, "player_id": str(n), "http_status": status, "body": body}
        for n, (status, body) in enumerate(fake_responses, start=1)
    ]
    responses.game_log_facts(
        spark, write_tables(tmp_path, gamelog_responses=rows * 2), output_dir
    )
    failures = spark.read.parquet(f"{output_dir}/failed_game_log_answers")
    expected = [
        ("1", "timeout", None),
        ("2", "http_error", "[]"),
        ("3", "unreadable", "{}"),
    ]
    assert_rows_equal(failures.select("player_id", "failure", "body"), expected)
