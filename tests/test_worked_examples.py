"""Tests that compare reports on small synthetic datasets with hand-calculated results."""

import json
from datetime import datetime

from millrace.operators.cleaning import cast_numeric, fill_defaults, split_missing
from millrace.operators.warehouse_types import normalize_types
from millrace.plans.hockey.audits import load_merge_audit
from millrace.plans.hockey.responses import games_as_sent
from millrace.plans.hockey.rosters import roster_history
from millrace.plans.hockey.teams import team_standings
from millrace.plans.runlogs.runs import failure_recovery
from millrace.plans.subscribers.reports import subscriber_changelog
from tests.support import assert_rows_equal, write_tables


def january(day: int) -> datetime:
    return datetime(2024, 1, day)


def records(columns: str, *rows: tuple) -> list[dict]:
    """Build archive records in ingestion order.

    The first value in each row is the day in January on which it was loaded.
    """
    return [
        {"record_id": record_id, "loaded_at": january(day), "season_id": 1}
        | dict(zip(columns.split(), values))
        for record_id, (day, *values) in enumerate(rows)
    ]


def test_standings_deduplicate_games_and_break_ties_by_wins(spark, tmp_path):
    north = {"name": "North"}
    south = {"name": "South"}
    teams = records(
        "abbr division", (1, "A", south), *[(2, team, north) for team in "ABC"]
    )
    games = records(
        "game_id player_id team_abbrev decision",
        (1, 1, 1, "A", "L"),
        (2, 1, 1, "A", "W"),
        (1, 1, 2, "A", "L"),
        (1, 2, 3, "B", "O"),
        (1, 3, 3, "B", "O"),
        (1, 4, 4, "C", "W"),
        (1, 5, 4, "C", "L"),
        (1, 6, 5, "D", "L"),
        (1, 7, 5, "D", "w"),
        (1, 8, 6, None, "W"),
    )
    assert_rows_equal(
        team_standings(spark, write_tables(tmp_path, teams=teams, goalie_games=games)),
        [
            (1, "A", "North", 1, 0, 0, 2, 1),
            (1, "C", "North", 1, 0, 1, 2, 1),
            (1, "B", "North", 0, 2, 0, 2, 3),
            (1, "D", "Unknown", 0, 0, 1, 0, 1),
        ],
    )


def test_failure_is_resolved_by_next_successful_rebuild(spark, tmp_path):
    log_entries = [
        (2, "ERROR", "no table"),
        (3, "INFO", "source unchanged"),
        (4, "INFO", "export finished"),
        (4, "ERROR", "bad count"),
        (5, "INFO", "export finished"),
        (6, "ERROR", "no table"),
        (7, "INFO", "source unchanged"),
        (8, "INFO", "not an ERROR"),
    ]
    lines = [
        f"01/{n:02}/2024 00:00:00 - {level} - Version {n}: {message}"
        for n, level, message in log_entries
    ]
    logs = [{"log_id": 1, "line_no": n, "line": line} for n, line in enumerate(lines)]
    assert_rows_equal(
        failure_recovery(spark, write_tables(tmp_path, run_logs=logs * 2)),
        [
            (1, 2, january(2), 5, 3 * 86_400, 1),
            (1, 4, january(4), 5, 86_400, 0),
            (1, 6, january(6), None, None, 1),
        ],
    )


def test_merge_audit_counts_inserted_updated_and_unchanged_rows(spark, tmp_path):
    games = records(
        "game_id player_id game_date goals shifts",
        (9, 1, 1, "2024-1-1", 0, 5),
        (9, 2, 1, "2024-1-2", None, 5),
        (12, 1, 1, "2024-1-1", 7, 5),
        (12, 1, 1, "2024-1-1", 0, 6),
        (15, 2, 1, "2024-1-2", 0, 5),
        (15, 3, 1, "TBD", 0, 5),
    )
    assert_rows_equal(
        load_merge_audit(
            spark, write_tables(tmp_path, skater_games=[*games, games[0]])
        ),
        [
            (january(9), 3, 2, 0, 0, 1),
            (january(12), 2, 0, 0, 1, 0),
            (january(15), 2, 1, 1, 0, 0),
        ],
    )


def test_returning_to_a_team_starts_a_new_period(spark, tmp_path):
    entries = [(1, "A"), (2, "X"), (2, "A"), (3, "B"), (5, "A")]
    players = records("current_team id", *[(*entry, 7) for entry in entries])
    history_df = roster_history(spark, write_tables(tmp_path, players=players))
    assert_rows_equal(
        history_df.drop("id", "position_code", "sweater_number"),
        [
            (1, "A", january(1), january(3), 2),
            (2, "B", january(3), january(5), 1),
            (3, "A", january(5), None, 1),
        ],
    )


def test_changelog_includes_only_semantic_changes(spark, tmp_path):
    prior = [
        {
            "uuid": 1,
            "job_id": "7",
            "contact_info": '{"email": "a", "mailing_address": "b"}',
        },
        {"uuid": 2, "name": "Ann", "time_spent_hrs": "1.5"},
        {"uuid": 3},
        {"uuid": 4},
    ]
    current = [
        {
            "uuid": 1,
            "job_id": "7.9",
            "contact_info": '{ "mailing_address":"b","email":"a" }',
        },
        {"uuid": 2, "name": "ann", "time_spent_hrs": "1.5", "dob": "1990-01-02"},
        {"uuid": 3, "job_id": "n/a"},
        {"uuid": 4, "job_id": "0"},
        {"uuid": 5},
        {"uuid": None},
    ]
    assert_rows_equal(
        subscriber_changelog(
            spark, write_tables(tmp_path, students_prior=prior, students=current)
        ),
        [(2, "changed", "dob,name"), (3, "removed", None), (5, "added", None)],
    )


def test_parsed_game_preserves_localized_common_names(spark, tmp_path):
    game = {"gameId": 1, "commonName": {"default": "Owls", "fr": "Hiboux"}}
    responses = [{"response_id": 1, "http_status": 200, "body": json.dumps([game])}]
    (row,) = games_as_sent(
        spark, write_tables(tmp_path, gamelog_responses=responses)
    ).collect()
    assert (json.loads(row.common_name), row.opponent_common_name) == (
        game["commonName"],
        None,
    )


def test_column_names_can_contain_dots(table):
    df = table("`firstName.default` string, `a``b.c` int", ("7.0", None))
    assert_rows_equal(normalize_types(fill_defaults(df, {"a`b.c": 1})), [("7.0", 1)])
    assert_rows_equal(cast_numeric(df, {"firstName.default": "bigint"}), [(7, None)])
    assert [split_df.count() for split_df in split_missing(df, df.columns)] == [1, 0]
