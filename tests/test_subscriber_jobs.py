"""Tests for subscriber job outputs, reports and failure handling. Personal data is synthetic."""

import os
import sqlite3
from contextlib import closing
from pathlib import Path

import pytest

from millrace import cli
from millrace.errors import AuditFailedError, SourceError
from millrace.plans.runlogs.runs import run_ledger
from millrace.plans.subscribers import mart
from millrace.plans.subscribers.publish import (
    publish_subscribers,
    subscriber_audit_and_publish,
)
from millrace.plans.subscribers.refresh import read_ledger, refresh_subscribers
from millrace.plans.subscribers.source import read_source
from millrace.sources.csv_files import read_csv
from millrace.storage.journal import Journal
from millrace.tables.refresh import Refresher
from millrace.tables.releases import ReleaseStore
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    fail_on_nth_call,
    write_table,
    write_tables,
)

COURSES = [
    {"career_path_id": 1, "career_path_name": "analyst", "hours_to_complete": 20}
]
JOBS = [{"job_id": 0, "job_category": "student", "avg_salary": 9}] * 4


def student(uuid: int, **overrides) -> dict:
    return {
        "uuid": uuid,
        "name": "Ann Lee",
        "dob": "1990-01-02",
        "sex": "F",
        "contact_info": '{"mailing_address": "1 Elm, Oak", "email": "ann@x.example"}',
        "job_id": "0.0",
        "num_course_taken": "7.0",
        "current_career_path_id": "1.0",
        "time_spent_hrs": "21",
    } | overrides


def source(data_dir: Path, students: list[dict], **extra_tables) -> str:
    return write_tables(
        data_dir, students=students, courses=COURSES, student_jobs=JOBS, **extra_tables
    )


def test_mart_computes_completion_and_fills_null_join_keys(spark, tmp_path):
    students = [
        student(1),
        student(2, time_spent_hrs="20", job_id=None),
        student(3, time_spent_hrs="3", current_career_path_id=None, job_id="5"),
        student(4, time_spent_hrs=None, current_career_path_id=None),
    ]
    mart_df = mart.subscriber_mart(spark, source(tmp_path, students))
    expected = [
        (1, "student", True),
        (2, "student", False),
        (3, "Unknown", True),
        (4, "student", False),
    ]
    assert_rows_equal(
        mart_df.select("uuid", "job_category", "_completed_path"), expected
    )


def test_mart_reports_and_quarantines_invalid_rows(spark, tmp_path, output_dir):
    bad_job_row = student(2, job_id="n/a")
    bad_contact_row = student(3, contact_info="{")
    data_dir = source(tmp_path, [student(1), student(1), bad_job_row, bad_contact_row])
    assert mart.write_mart(read_source(spark, data_dir), output_dir) == mart.MartReport(
        duplicates={"students": 1, "courses": 0, "student_jobs": 3},
        unreadable_contacts=1,
        rejected_rows=1,
        rows_before_join=2,
        table_rows=2,
        completed_rows=2,
        null_cells=2,
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/{mart.REJECTED_TABLE}"),
        [bad_job_row.values()],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/{mart.UNREADABLE_CONTACTS_TABLE}"),
        [bad_contact_row.values()],
    )
    mart_df = spark.read.parquet(f"{output_dir}/{mart.TABLE}")
    assert_rows_equal(
        read_csv(spark, f"{output_dir}/{mart.CSV_EXPORT}", mart_df.schema),
        mart_df.collect(),
    )


def test_refresh_supports_sqlite_source(spark, tmp_path, output_dir):
    db_path = tmp_path / "subscribers.db"
    row_by_table = {
        "students": student(1),
        "courses": COURSES[0],
        "student_jobs": JOBS[0],
    }
    with closing(sqlite3.connect(db_path)) as connection, connection:
        for table_name, row in row_by_table.items():
            connection.execute(f"CREATE TABLE {table_name} ({', '.join(row)})")
            connection.execute(
                f"INSERT INTO {table_name} VALUES (:{', :'.join(row)})", row
            )
    assert_rows_equal(
        refresh_subscribers(spark, str(db_path), output_dir),
        [(2, "rebuilt", 0, 1, 1, 1)],
    )

    with closing(sqlite3.connect(db_path, isolation_level=None)) as connection:
        connection.execute("PRAGMA journal_mode = WAL")
        refresh_subscribers(spark, str(db_path), output_dir)
        connection.execute(
            f"INSERT INTO students VALUES (:{', :'.join(student(2))})", student(2)
        )
        for _ in range(2):
            ledger_df = refresh_subscribers(spark, str(db_path), output_dir).filter(
                "version > 3"
            )
    assert_rows_equal(
        ledger_df.select("outcome", "table_rows"), [("rebuilt", 2), ("skipped", 2)]
    )


@pytest.mark.parametrize(
    "ending", [InjectedFailure, KeyboardInterrupt], ids=["error", "kill"]
)
def test_source_change_is_marked_processed_only_after_commit(
    spark, tmp_path, monkeypatch, ending
):
    data_dir = source(tmp_path, [student(1)])
    nested_output_dir = f"{tmp_path}/output"
    for _ in range(2):
        refresh_subscribers(spark, data_dir, nested_output_dir)

    write_table(
        tmp_path / "students.parquet", "students", [student(1), student(2), student(2)]
    )
    os.utime(tmp_path / "students.parquet", (1, 1))
    fail_on_nth_call(monkeypatch, ReleaseStore, "publish", 1, ending)
    with pytest.raises(ending):
        refresh_subscribers(spark, data_dir, nested_output_dir)
    assert mart.read_published(spark, nested_output_dir).count() == 1

    assert_rows_equal(
        refresh_subscribers(spark, data_dir, nested_output_dir),
        [
            (2, "rebuilt", 0, 1, 1, 1),
            (3, "skipped", None, None, 1, 1),
            (4, "failed", None, None, 1, 1),
            (5, "rebuilt", 1, 2, 2, 2),
        ],
    )


def test_run_killed_after_commit_is_recorded_as_rebuilt(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = source(tmp_path, [student(1)])
    fail_on_nth_call(monkeypatch, Refresher, "_finish", 1, KeyboardInterrupt)
    with pytest.raises(KeyboardInterrupt):
        refresh_subscribers(spark, data_dir, output_dir)
    ledger_df = refresh_subscribers(spark, data_dir, output_dir)
    assert_rows_equal(
        ledger_df.select("version", "outcome"), [(2, "rebuilt"), (3, "skipped")]
    )


def test_compare_content_skips_refresh_when_same_rows_are_rewritten(
    spark, tmp_path, output_dir
):
    for uuids in ([1, 2], [2, 1], [2, 3]):
        data_dir = source(tmp_path, [student(uuid) for uuid in uuids])
        ledger_df = refresh_subscribers(
            spark, data_dir, output_dir, compare_content=True
        )
    assert_rows_equal(
        ledger_df.select("version", "outcome"),
        [(2, "rebuilt"), (3, "skipped"), (4, "rebuilt")],
    )


def test_missing_source_raises_and_records_failed_version(spark, tmp_path, output_dir):
    with pytest.raises(SourceError):
        refresh_subscribers(spark, f"{tmp_path}/absent", output_dir)
    assert_rows_equal(
        read_ledger(spark, output_dir), [(2, "failed", None, None, None, None)]
    )
    assert not (tmp_path / "absent").exists()


def test_candidate_is_published_only_if_audit_passes(spark, tmp_path, output_dir):
    invalid_students = [student(1, contact_info='{"mailing_address": ""}')]
    data_dir = source(
        tmp_path, invalid_students, students_prior=[student(7), student(8)]
    )
    report_df = subscriber_audit_and_publish(spark, data_dir, output_dir)
    outcomes_df = report_df.select(
        "source_table", "published", "production_rows"
    ).distinct()
    assert_rows_equal(
        outcomes_df, [("students_prior", True, 2), ("students", False, 2)]
    )
    assert_rows_equal(
        report_df.filter("NOT passed").select("check_name", "observed"),
        [("no_nulls", 1)],
    )
    release = ReleaseStore(spark, f"{output_dir}/production").current()
    assert (
        spark.read.csv(f"{release.folder}/{mart.CSV_EXPORT}", header=True).count() == 2
    )
    with pytest.raises(AuditFailedError, match="no_nulls is 1"):
        publish_subscribers(spark, data_dir, output_dir)


def test_failure_during_promotion_leaves_production_unchanged(
    spark, tmp_path, output_dir, monkeypatch
):
    data_dir = source(tmp_path, [student(1)], students_prior=[student(7)])
    publish_subscribers(spark, data_dir, output_dir, "students_prior")
    fail_on_nth_call(monkeypatch, Journal, "append", 1)
    with pytest.raises(InjectedFailure):
        publish_subscribers(spark, data_dir, output_dir)
    assert_rows_equal(
        mart.read_published(spark, f"{output_dir}/production").select("uuid"), [[7]]
    )


def test_cli_returns_nonzero_exit_code_on_failed_audit(spark, tmp_path, output_dir):
    argv = [
        "publish_subscribers",
        source(tmp_path, [student(1, sex=None)]),
        "--output",
        output_dir,
    ]
    assert cli.main(argv) == 1
    assert cli.main([*argv, "student_table=students_prior"]) == 0
    with pytest.raises(SystemExit, match="2"):
        cli.main([*argv, "no_such=parameter"])


def test_run_ledger_parses_refresh_log(spark, tmp_path, output_dir):
    data_dir = source(tmp_path, [student(1)] * 2)
    log_file = f"{tmp_path}/refresh.log"
    for _ in range(2):
        cli.main(
            [
                "refresh_subscribers",
                data_dir,
                "--output",
                output_dir,
                "--log-file",
                log_file,
            ]
        )
        ledger_df = run_ledger(spark, log_file, f"{tmp_path}/history")
    expected = [(2, "rebuilt", 4, 1, 1, None), (3, "skipped", 0, None, None, None)]
    assert_rows_equal(ledger_df.drop("log_id"), expected)
