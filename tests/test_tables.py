"""Tests for stored tables: schema evolution, upserts, staging and failure recovery."""

import random
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.errors import MillraceError, DuplicateKeyError, SchemaConflictError
from millrace.session import run_concurrently
from millrace.storage import files
from millrace.storage.scratch import materialize, get_shared_folder
from millrace.tables.loading import merge_into, replace_into
from millrace.tables.releases import ReleaseStore, read_current, replace_table
from millrace.tables.staging import StagingTable
from millrace.tables.stored import PartitionedTable, SnapshotTable
from tests.support import (
    InjectedFailure,
    assert_rows_equal,
    list_data_files,
    fail_on_nth_call,
)

INITIAL_ROWS = [(1, "a", "x"), (2, "b", "y")]


@pytest.fixture(params=["partitioned", "snapshot"])
def target(request, spark, table, output_dir):
    """Return a partitioned or snapshot table ``(k, v, t)`` seeded with ``INITIAL_ROWS``."""
    if request.param == "partitioned":
        target_table = PartitionedTable(spark, output_dir, "k")
    else:
        target_table = SnapshotTable(spark, output_dir)
    merge_into(
        target_table, table("k bigint, v string, t string", *INITIAL_ROWS), ["k"]
    )
    return target_table


def test_merge_writes_nulls_preserves_omitted_columns_and_adds_new_columns(
    table, target
):
    batch_df = table("n string, K int, V string", ("p", 2, None), ("q", 3, "c"))
    for _ in range(2):
        merge_into(target, batch_df, ["k"])
        assert target.read().columns == ["k", "v", "t", "n"]
        assert_rows_equal(
            target.read(),
            [(1, "a", "x", None), (2, None, "y", "p"), (3, "c", None, "q")],
        )


def test_replace_overwrites_entire_row_with_latest_record(table, target):
    batch_df = table("k bigint, v string, turn int", (2, "d", 2), (2, "c", 1))
    replace_into(target, batch_df, ["k"], order=["turn"], columns=["k", "v"])
    assert_rows_equal(target.read(), [(1, "a", "x"), (2, "d", None)])


def test_key_only_batch_inserts_without_updating(table, target):
    merge_into(target, table("k bigint", [2], [3]), ["k"])
    assert_rows_equal(target.read(), [*INITIAL_ROWS, (3, None, None)])


def test_merge_always_inserts_rows_with_null_keys(table, target):
    for value in "pq":
        merge_into(target, table("k bigint, v string", (None, value)), ["k"])
    assert_rows_equal(
        target.read(), [*INITIAL_ROWS, (None, "p", None), (None, "q", None)]
    )


def test_merge_ignores_older_versions(table, target):
    for version, value in ((2, "new"), (1, "late")):
        batch_df = table("k bigint, v string, n int", (1, value, version))
        merge_into(target, batch_df, ["k"], version=["n"])
    assert_rows_equal(target.read(), [(1, "new", "x", 2), (2, "b", "y", None)])


def test_incremental_merges_match_dict_updates(table, target):
    rng = random.Random(6)
    expected = {k: {"v": v, "t": t} for k, v, t in INITIAL_ROWS}
    for _ in range(6):
        column = rng.choice("vt")
        batch_rows = [
            (rng.randrange(6), rng.choice([None, "p", "q"]), seq) for seq in range(5)
        ]
        batch_df = table(f"k bigint, {column} string, turn int", *batch_rows)
        merge_into(target, batch_df, ["k"], order=["turn"], columns=["k", column])
        for key, value, _seq in batch_rows:
            expected.setdefault(key, {"v": None, "t": None})[column] = value
    assert_rows_equal(
        target.read(), [(key, *values.values()) for key, values in expected.items()]
    )


def test_invalid_batch_is_rejected_before_writing(table, target):
    files_before = list_data_files(target.folder)
    with pytest.raises(DuplicateKeyError):
        merge_into(target, table("k bigint, n int", (2, 1), (2, 2)), ["k"])
    with pytest.raises(SchemaConflictError, match="v is string"):
        merge_into(target, table("k bigint, n int, v array<string>", (2, 1, [])), ["k"])
    assert list_data_files(target.folder) == files_before
    assert_rows_equal(target.read(), INITIAL_ROWS)


def test_failed_write_leaves_table_readable(spark, target):
    failing_col = F.when(F.col("id") == 2, F.raise_error("lost")).otherwise("new")
    batch_df = spark.range(4).select(F.col("id").alias("k"), failing_col.alias("v"))
    with pytest.raises(Exception, match="lost"):
        replace_into(target, batch_df, ["k"])
    assert_rows_equal(target.read(), INITIAL_ROWS)


def test_adding_columns_does_not_rewrite_data_files(table, target):
    files_before = list_data_files(target.folder)
    assert target.declare("z int, k bigint, a date") == ["z", "a"]
    assert target.declare("z int, k bigint, a date") == []
    assert list_data_files(target.folder) == files_before
    assert_rows_equal(target.read(), [(*row, None, None) for row in INITIAL_ROWS])


@pytest.mark.parametrize(
    "kind, touched, untouched",
    [("date", date(1, 1, 1), date(2024, 1, 1)), ("string", "a/b=c%[1]", "a")],
)
def test_only_touched_partitions_are_rewritten(
    spark, table, output_dir, kind, touched, untouched
):
    target_table = PartitionedTable(spark, output_dir, "p", ["k"])
    schema = f"p {kind}, k int"
    target_table.append(table(schema, (untouched, 1)))
    files_before = list_data_files(output_dir)
    merge_into(target_table, table(schema, (touched, 3), (touched, 1)), ["p", "k"])
    merge_into(target_table, table(schema, (touched, 2)), ["p", "k"])
    assert_rows_equal(
        target_table.read(), [(untouched, 1), (touched, 1), (touched, 2), (touched, 3)]
    )
    (rewritten_file,) = list_data_files(output_dir) ^ files_before
    assert pq.ParquetFile(rewritten_file).read()["k"].to_pylist() == [1, 2, 3]


@pytest.mark.parametrize("step", [1, 2, 3])
def test_write_interrupted_during_partition_move_is_fully_recovered(
    spark, table, output_dir, monkeypatch, step
):
    PartitionedTable(spark, output_dir, "p").append(
        table("p int, k int", (1, 1), (2, 1))
    )
    fail_on_nth_call(monkeypatch, files, "move", step)
    with pytest.raises(InjectedFailure):
        batch_df = table("p int, k int", (1, 2), (2, 2))
        merge_into(PartitionedTable(spark, output_dir, "p"), batch_df, ["p", "k"])
    target_table = PartitionedTable(spark, output_dir, "p")
    expected = [(1, 1), (1, 2), (2, 1), (2, 2)]
    assert_rows_equal(target_table.read(), expected)
    merge_into(target_table, table("p int, k int", (1, 3)), ["p", "k"])
    assert_rows_equal(
        spark.read.parquet(output_dir).select("p", "k"), [*expected, (1, 3)]
    )


def test_uncommitted_write_is_never_applied(spark, table, output_dir, monkeypatch):
    target_table = PartitionedTable(spark, output_dir, "p")
    target_table.append(table("p int, k int", (1, 1)))
    fail_on_nth_call(monkeypatch, files, "write_text", 1)
    with pytest.raises(InjectedFailure):
        target_table.replace_partitions(table("p int, k int", (1, 9), (2, 9)))
    merge_into(target_table, table("p int, k int", (3, 1)), ["p", "k"])
    assert_rows_equal(target_table.read(), [(1, 1), (3, 1)])


def test_replace_table_overwrites_schema_and_rows_atomically(spark, table, output_dir):
    replace_table(table("n int", [1]), output_dir)
    with pytest.raises(Exception, match="lost"):
        replace_table(
            spark.range(1).select(F.raise_error("lost").cast("int")), output_dir
        )
    assert_rows_equal(read_current(spark, output_dir), [[1]])
    assert_rows_equal(
        replace_table(table("t string, x double", ("a", 0.5)), output_dir), [("a", 0.5)]
    )


def test_merge_key_must_include_partition_column(spark, table, output_dir):
    with pytest.raises(ValueError, match="partition column"):
        merge_into(
            PartitionedTable(spark, output_dir, "p"), table("p int, k int"), ["k"]
        )


def test_cleanup_removes_only_snapshots_from_current_run(spark, table, output_dir):
    SnapshotTable(spark, output_dir).replace(table("n int", [0]))
    (previous_run_dir,) = Path(output_dir).glob("release-*")
    snapshot_table = SnapshotTable(spark, output_dir)
    for i in range(1, 5):
        snapshot_table.replace(table("n int", [i]))
    assert (
        previous_run_dir.exists() and len(list(Path(output_dir).glob("release-*"))) == 3
    )
    assert_rows_equal(snapshot_table.read(), [[4]])
    assert_rows_equal(
        spark.read.parquet(*ReleaseStore(spark, output_dir).superseded()), [[0], [3]]
    )
    with pytest.raises(ValueError):
        files.OwnedFolders(spark).remove(str(previous_run_dir))


def test_staging_is_idempotent_and_purges_expired_batches(spark, table, output_dir):
    expired_ts = datetime(2024, 3, 5)
    live_ts = datetime(2024, 3, 5, 0, 0, 1)
    now = datetime(2024, 3, 10)
    loads_df = table(
        "n int, at timestamp_ntz",
        (1, expired_ts),
        (2, expired_ts.replace(microsecond=9)),
        (3, live_ts),
    )
    staging = StagingTable(spark, output_dir)
    assert [staging.stage(loads_df, "at") for _ in range(2)] == [3, 3]
    assert staging.read().count() == 3
    assert_rows_equal(staging.read_live(now).select("n"), [[3]])

    expired_folder, live_folder = staging.partitions().values()
    live_files = list_data_files(live_folder)
    assert StagingTable(spark, output_dir).purge(now) == [expired_folder]
    assert staging.read().count() == 3
    assert staging.purge(now) == []
    assert list_data_files(output_dir) == live_files


def test_materialize_writes_to_shared_folder(spark):
    assert all(
        get_shared_folder(spark) in file
        for file in materialize(spark.range(9)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MillraceError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    def fail():
        raise InjectedFailure

    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(InjectedFailure):
        run_concurrently(spark, spark.range(3).count, fail)
