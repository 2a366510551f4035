"""Tests for readers and writers. All malformed files and service failures are synthetic."""

import csv
import gzip
import sqlite3
import time
from contextlib import closing
from datetime import date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from millrace.errors import UnsafeOverwriteError, SourceError
from millrace.plans.words.vocabulary import build_vocabulary
from millrace.session import session_settings
from millrace.sources.csv_files import load_csv, read_csv, write_csv
from millrace.sources.jdbc import read_jdbc_table, replace_jdbc_table
from millrace.sources.json_records import read_json_records
from millrace.sources.parquet import read_table
from millrace.sources.service import fetch_by_key
from millrace.sources.sqlite import list_tables, read_sqlite_table
from millrace.sources.text_files import read_text, write_lines
from tests.support import assert_rows_equal

EDGE_CASE_STRINGS = [
    'say "hi"',
    '"',
    "a,b",
    "a\nb",
    "a\r\nb",
    " x ",
    "\\",
    '\\"',
    "#",
    "null",
    "é🌿",
    "x" * 50_000,
]


def read_part_file_lines(folder: Path) -> list[str]:
    return [
        line
        for file in sorted(folder.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def test_read_table_raises_on_missing_table_or_column(spark, table, tmp_path):
    with pytest.raises(SourceError, match="no table courses"):
        read_table(spark, str(tmp_path), "courses")
    table("career_path_id bigint, career_path_name string").write.parquet(
        f"{tmp_path}/courses.parquet"
    )
    with pytest.raises(SourceError, match="hours_to_complete"):
        read_table(spark, str(tmp_path), "courses")


@pytest.mark.parametrize("keep_empty", [False, True])
def test_csv_round_trip(spark, table, output_dir, keep_empty):
    schema = "t string, x double, d date, at timestamp_ntz"
    rows = [
        (t, 0.1 + 0.2, date(1582, 10, 10), datetime(2024, 3, 10, 2, 30, 0, 1))
        for t in EDGE_CASE_STRINGS
    ]
    nulls = [None] * 3
    write_csv(
        table(schema, *rows, (None, *nulls), ("", *nulls)), output_dir, keep_empty
    )
    expected = [*rows, (None, *nulls), ("" if keep_empty else None, *nulls)]
    assert_rows_equal(read_csv(spark, output_dir, schema, keep_empty), expected)


def test_csv_export_is_readable_by_standard_parser(table, tmp_path):
    write_csv(
        table("n int, t string", *enumerate(EDGE_CASE_STRINGS)).repartition(3),
        str(tmp_path),
    )
    parsed_rows = []
    for file in tmp_path.glob("part-*"):
        with file.open(newline="", encoding="utf-8") as stream:
            parsed_rows += [(int(row["n"]), row["t"]) for row in csv.DictReader(stream)]
    assert_rows_equal(parsed_rows, enumerate(EDGE_CASE_STRINGS))


def test_export_overwrites_only_previous_exports(table, tmp_path):
    write_csv(table("n int", [1]), str(tmp_path))
    write_csv(table("n int", [2]), str(tmp_path))
    assert read_part_file_lines(tmp_path) == ["n", "2"]
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for target_path in (tmp_path, unrelated_file):
        with pytest.raises(UnsafeOverwriteError):
            write_csv(table("n int", [3]), str(target_path))
    assert unrelated_file.read_text() == "keep me"


@pytest.mark.parametrize("record", ["x,a", "1,a,extra", "1"])
def test_malformed_record_fails_load_and_preserves_existing_table(
    spark, table, tmp_path, output_dir, record
):
    table("n int, t string", (0, "before")).write.parquet(output_dir)
    (tmp_path / "in.csv").write_text(f"n,t\n1,a\n{record}\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        load_csv(spark, f"{tmp_path}/in.csv", "n int, t string", output_dir)
    assert_rows_equal(spark.read.parquet(output_dir), [(0, "before")])


@pytest.mark.parametrize(
    "export", [write_csv, lambda df, folder: write_lines(df, "t", ["t"], folder)]
)
def test_failed_export_preserves_previous_export(spark, table, output_dir, export):
    export(table("t string", ["before"]), output_dir)
    with pytest.raises(Exception, match="lost"):
        export(
            spark.range(1).selectExpr("string(raise_error('lost')) AS t"), output_dir
        )
    assert read_part_file_lines(Path(output_dir))[-1] == "before"


@pytest.mark.parametrize(
    "texts",
    [EDGE_CASE_STRINGS[:3], EDGE_CASE_STRINGS],
    ids=["plain", "quoted line breaks"],
)
def test_load_csv_handles_different_line_endings_per_file(
    spark, tmp_path, output_dir, texts
):
    input_dir = tmp_path / "in"
    rows = list(enumerate([*texts, "a", None]))
    input_dir.mkdir()
    for name, line_ending in (
        ("unix.csv", "\n"),
        ("dos [1].csv", "\r\n"),
        ("dos.csv.gz", "\r\n"),
    ):
        opener = gzip.open if name.endswith(".gz") else open
        with opener(input_dir / name, "wt", newline="", encoding="utf-8") as stream:
            csv.writer(stream, lineterminator=line_ending).writerows(
                [("n", "t"), *rows]
            )
    assert_rows_equal(
        load_csv(spark, str(input_dir), "n int, t string", output_dir), rows * 3
    )


def test_large_csv_without_multiline_records_is_loaded_in_parallel(
    spark, tmp_path, output_dir
):
    (tmp_path / "in.csv").write_text(
        "n,t\n" + "".join(f'{n},"a,b"\n' for n in range(1000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded_df = load_csv(spark, f"{tmp_path}/in.csv", "n int, t string", output_dir)
    assert_rows_equal(loaded_df, [(n, "a,b") for n in range(1000)])
    assert len(loaded_df.inputFiles()) > 3


def test_missing_json_keys_are_read_as_null(spark, tmp_path):
    (tmp_path / "teams.json").write_text('[{"a": 1, "other": true},\n {"b": "x"}]')
    assert_rows_equal(
        read_json_records(spark, str(tmp_path), "a int, b string"),
        [(1, None), (None, "x")],
    )


def test_write_lines_sorts_across_part_files(spark, tmp_path):
    numbers_df = spark.range(200).selectExpr("id", "string(id) AS t").repartition(7)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_lines(numbers_df, "t", ["id"], str(tmp_path))
    assert read_part_file_lines(tmp_path) == [str(number) for number in range(200)]
    assert 1 < read_text(spark, str(tmp_path), whole_files=True).count() < 200


def test_vocabulary_from_text_files_overwrites_previous_word_list(
    spark, tmp_path, output_dir
):
    input_file = tmp_path / "book.txt"
    for text in ("earlier words", "The cat, the CAT\ncafé it's a x1 zebra"):
        input_file.write_text(text, encoding="utf-8")
        build_vocabulary(spark, str(input_file), output_dir)
    assert read_part_file_lines(Path(output_dir, "word_list")) == [
        "a",
        "cat",
        "the",
        "zebra",
    ]


@pytest.fixture
def database(tmp_path) -> Path:
    path = tmp_path / "odd name?.db"
    rows = [(-(2**63), None, "", 1.5), (0, None, "", 1.5), (7, 2**62, None, None)]
    rows += [(2**63 - 1 - n, n, text, 2) for n, text in enumerate(EDGE_CASE_STRINGS)]
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute('CREATE TABLE "my rows" (n BIGINT, t VARCHAR(4), x FLOAT)')
        connection.execute("CREATE TABLE nothing_yet (t)")
        connection.executemany(
            'INSERT INTO "my rows" (rowid, n, t, x) VALUES (?, ?, ?, ?)', rows
        )
    return path


@pytest.mark.parametrize("pieces", [1, 3, 20])
def test_partitioned_sqlite_read_returns_each_row_once(spark, database, pieces):
    original_bytes = database.read_bytes()
    df = read_sqlite_table(spark, str(database), "my rows", pieces)
    assert df.dtypes == [("n", "bigint"), ("t", "string"), ("x", "double")]
    text_rows = [(n, text, 2.0) for n, text in enumerate(EDGE_CASE_STRINGS)]
    assert_rows_equal(
        df, [(None, "", 1.5), (None, "", 1.5), (2**62, None, None), *text_rows]
    )
    assert database.read_bytes() == original_bytes


def test_sqlite_catalog(spark, database, tmp_path):
    assert list_tables(str(database))["my rows"] == {
        "n": "BIGINT",
        "t": "VARCHAR(4)",
        "x": "FLOAT",
    }
    assert read_sqlite_table(spark, str(database), "nothing_yet").isEmpty()
    with pytest.raises(SourceError, match="no table"):
        read_sqlite_table(spark, str(database), "absent")
    with pytest.raises(SourceError, match="no database"):
        read_sqlite_table(spark, f"{tmp_path}/absent.db", "my rows")
    assert list(tmp_path.iterdir()) == [database]


def test_jdbc_round_trip_with_embedded_database(spark, table, tmp_path):
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    url = "jdbc:derby:memory:round_trip;create=true"
    rows = [(n, n / 2) for n in range(20)]
    replace_jdbc_table(table("N int"), url, "numbers")
    assert read_jdbc_table(spark, url, "numbers", "N", pieces=4).isEmpty()
    replace_jdbc_table(table("N bigint, X double", *rows, (None, 0.0)), url, "numbers")
    assert_rows_equal(
        read_jdbc_table(spark, url, "numbers", "N", pieces=4), [*rows, (None, 0.0)]
    )


def test_fetch_by_key_isolates_failures_and_requests_each_key_once(
    table, tmp_path, output_dir
):
    call_log = tmp_path / "calls.txt"

    def fetch(request):
        with call_log.open("a") as stream:
            stream.write(f"{request['k']}\n")
        if request["k"] in ("slow", "broken"):
            raise TimeoutError if request["k"] == "slow" else ValueError("no such key")
        return (
            (404, "gone")
            if request["k"] == "absent"
            else (200, f"about {request['k']}")
        )

    def fetch_keys(*keys):
        return fetch_by_key(
            table("k string", *[[key] for key in keys]), ["k"], fetch, output_dir, 1e3
        )

    fetch_keys("a", "a", None, "slow").collect()
    responses_df = fetch_keys("a", None, "slow", "broken", "absent")
    assert_rows_equal(
        responses_df.filter("fetched_at IS NOT NULL").drop("fetched_at"),
        [
            ("a", 200, "about a", None),
            (None, 200, "about None", None),
            ("slow", None, None, "timeout"),
            ("broken", None, None, "ValueError: no such key"),
            ("absent", 404, None, "http_404"),
        ],
    )
    assert sorted(call_log.read_text().split()) == [
        "None",
        "a",
        "absent",
        "broken",
        "slow",
    ]


def test_rate_limit_is_enforced_across_workers(spark, output_dir):
    def fetch_timestamp(_request):
        return 200, str(time.time())

    responses_df = fetch_by_key(
        spark.range(40), ["id"], fetch_timestamp, output_dir, 20, workers=4
    )
    request_times = sorted(float(row.payload) for row in responses_df.collect())
    assert (
        min(
            later - earlier for earlier, later in zip(request_times, request_times[20:])
        )
        >= 0.95
    )


def test_throughput_stays_near_rate_limit_with_more_workers_than_cores(
    spark, output_dir
):
    def fetch_timestamp(_request):
        return 200, str(time.time())

    workers = spark.sparkContext.defaultParallelism + 2
    responses_df = fetch_by_key(
        spark.range(160), ["id"], fetch_timestamp, output_dir, 25, workers
    )
    request_times = sorted(float(row.payload) for row in responses_df.collect())[30:-30]
    assert (
        20 <= (len(request_times) - 1) / (request_times[-1] - request_times[0]) <= 25.5
    )
