"""Test that rerunning a job on changed input, into the same directory, matches a fresh run.

All records and API responses are synthetic.
"""

import json
from datetime import datetime

import pytest

from millrace.plans.hockey import (
    ingest,
    ingest_sql,
    league_database,
    league_database_sql,
    responses,
    responses_sql,
    sync,
    sync_sql,
    warehouse,
    warehouse_sql,
)
from tests.support import assert_matches_sql, list_data_files, write_table, write_tables


def record(record_id: int, day: int, **overrides) -> dict:
    game = {"player_id": 1, "season_id": 1, "game_id": 1, "game_date": "2024-1-1"}
    return (
        game | {"record_id": record_id, "loaded_at": datetime(2024, 1, day)} | overrides
    )


def answer(response_id: int, day: int, payload: object, **request_params) -> dict:
    timestamps = dict.fromkeys(["run_at", "fetched_at"], datetime(2024, 10, day))
    response_fields = {
        "season_id": "20242025",
        "http_status": 200,
        "body": json.dumps(payload),
    }
    return {"response_id": response_id} | timestamps | response_fields | request_params


def roster(response_id: int, day: int, position: str) -> dict:
    players = {"forwards": [{"id": 1, "positionCode": position}]}
    return answer(response_id, day, players, team_abbr="AAA")


def game_log(response_id: int, day: int, games: int, **stats) -> dict:
    entries = [
        {"gameId": n, "gameDate": f"2024-10-{n}", **stats} for n in range(1, games + 1)
    ]
    return answer(response_id, day, entries, player_id="1", game_type=2)


def season(rosters: list[dict], game_logs: list[dict]) -> dict:
    return {
        "teams": [{"abbr": "AAA"}],
        "roster_responses": rosters,
        "gamelog_responses": game_logs,
    }


FIRST = record(1, 2, goals=1)
LATER = record(2, 20, game_id=2)
SAME_SIZE_CORRECTION = [
    {"skater_games": [FIRST, FIRST, LATER]},
    {"skater_games": [FIRST, record(3, 2, goals=5), LATER]},
]

ROSTERS = [roster(1, 6, "C"), roster(2, 7, "C")]
LOGS = [game_log(1, 6, games=1, goals=1, hits=4), game_log(2, 7, games=2, goals=2)]
CHANGED_ROLE = [season(ROSTERS, LOGS), season([*ROSTERS, roster(3, 7, "G")], LOGS)]
LATE_RUN = [season(ROSTERS[1:], LOGS[1:]), season(ROSTERS, LOGS)]
LATE_RESPONSE = [
    season(ROSTERS, LOGS),
    season(ROSTERS, [*LOGS, game_log(3, 7, games=3, goals=9)]),
]

CASES = [
    (warehouse.warehouse_load, warehouse_sql.WAREHOUSE_LOAD, SAME_SIZE_CORRECTION),
    (
        warehouse.stage_with_retention,
        warehouse_sql.STAGE_WITH_RETENTION,
        SAME_SIZE_CORRECTION,
    ),
    (
        league_database.league_database_load,
        league_database_sql.LEAGUE_DATABASE_LOAD,
        SAME_SIZE_CORRECTION,
    ),
    (
        warehouse.goalie_games_by_day,
        warehouse_sql.GOALIE_GAMES_BY_DAY,
        [
            {"goalie_games": [FIRST]},
            {"goalie_games": [FIRST, record(2, 3, game_date="2024-1-2")]},
        ],
    ),
    (ingest.skater_season_ingest, ingest_sql.SKATER_SEASON_INGEST, CHANGED_ROLE),
    (ingest.goalie_season_ingest, ingest_sql.GOALIE_SEASON_INGEST, CHANGED_ROLE),
    (ingest.skater_season_ingest, ingest_sql.SKATER_SEASON_INGEST, LATE_RUN),
    (ingest.skater_season_ingest, ingest_sql.SKATER_SEASON_INGEST, LATE_RESPONSE),
    (
        sync.season_warehouse_sync,
        sync_sql.SEASON_WAREHOUSE_SYNC,
        [LATE_RUN[0], *CHANGED_ROLE],
    ),
    (responses.game_log_facts, responses_sql.GAME_LOG_FACTS, LATE_RESPONSE),
]


@pytest.mark.parametrize(
    "job, statement, states", CASES, ids=[case[0].__name__ for case in CASES]
)
def test_rerun_matches_fresh_run(spark, tmp_path, output_dir, job, statement, states):
    for tables in states:
        data_dir = write_tables(tmp_path, **tables)
        assert_matches_sql(job(spark, data_dir, output_dir), data_dir, statement)


def test_warehouse_load_scans_only_batches_affected_by_new_files(
    spark, tmp_path, output_dir, monkeypatch
):
    archive_dir = tmp_path / "odd [name] 100%" / "skater_games.parquet"
    scanned_counts = []
    original_pending = warehouse.MergedBatches.pending

    def spy_pending(self, df, *columns):
        scanned_counts.append(df.count())
        return original_pending(self, df, *columns)

    monkeypatch.setattr(warehouse.MergedBatches, "pending", spy_pending)
    data_dir = str(archive_dir.parent).replace("[", "\\[").replace("]", "\\]")
    for index, row in enumerate([FIRST, LATER]):
        write_table(archive_dir / f"{index}.parquet", "skater_games", [row])
        assert (
            warehouse.warehouse_load(spark, data_dir, output_dir).count() == index + 1
        )
    files_before = list_data_files(output_dir)
    warehouse.warehouse_load(spark, data_dir, output_dir)
    assert scanned_counts == [1, 1] and list_data_files(output_dir) == files_before
