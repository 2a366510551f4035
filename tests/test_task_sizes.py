"""Tests that task size stays bounded as tables grow and that plans avoid unnecessary shuffles."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.operators import ordered
from millrace.plans import overview, overview_sql
from millrace.plans.hockey import (
    audits,
    performance,
    performance_sql,
    reconciliation,
    reconciliation_sql,
    scoring,
    scoring_sql,
    sync,
    warehouse,
    warehouse_sql,
)
from millrace.plans.subscribers import identity
from millrace.session import session_settings
from millrace.sources.parquet import read_table
from millrace.tables.loading import merge_into, replace_into
from millrace.tables.staging import StagingTable
from millrace.tables.stored import PartitionedTable
from tests.support import assert_matches_sql, assert_rows_equal, get_executed_plan

TASK_ROWS = 300


@pytest.fixture
def skater_tasks(spark, odd_dir):
    """Lower the rows-per-task limit and yield the expected task count for ``skater_games``."""
    settings = {
        ordered.TASK_ROWS_SETTING: str(TASK_ROWS),
        ordered.MAX_GROUP_ROWS_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield -(-read_table(spark, odd_dir, "skater_games").count() // TASK_ROWS)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the output path and physical plan of every Parquet write."""
    writer_cls, plans = type(spark.range(0).write), []
    original_parquet = writer_cls.parquet

    def capture_and_write(self, path, *args, **kwargs):
        plans.append((path, self._df._jdf.queryExecution().executedPlan().toString()))
        return original_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", capture_and_write)
    return plans


def get_repartition_counts(plan: str) -> list[int]:
    return [int(count) for count in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]


def max_rows_per_write_task(table_path: str) -> int:
    """Return the maximum number of rows that a single task wrote to the table.

    Files are grouped by name, which identifies the task and job that wrote them.
    """
    rows_by_task = Counter()
    for file in Path(table_path).glob("*=*/part-*.parquet"):
        rows_by_task[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values())


def test_points_race_task_count_scales_with_row_count(
    spark, odd_dir, skater_tasks, written_plans
):
    assert_matches_sql(
        scoring.points_race(spark, odd_dir), odd_dir, scoring_sql.POINTS_RACE
    )
    assert [get_repartition_counts(plan) for _, plan in written_plans] == [
        [skater_tasks]
    ]


def test_reconciliation_loads_and_comparison_each_shuffle_once(
    spark, odd_dir, written_plans
):
    result_df = reconciliation.warehouse_reconciliation(spark, odd_dir)
    production_plan = next(
        plan for path, plan in written_plans if "/production/" in path
    )
    league_plan = next(plan for path, plan in written_plans if "/league/" in path)
    assert production_plan.count("Exchange") == league_plan.count("Exchange") == 1
    (shuffle,) = re.findall("Exchange .*", get_executed_plan(result_df))
    assert re.findall(r"(\w+)#", shuffle) == ["game_id"]
    assert_matches_sql(result_df, odd_dir, reconciliation_sql.WAREHOUSE_RECONCILIATION)


def test_linkage_expands_rows_only_for_hot_keys(spark, odd_dir, written_plans):
    expected = identity.learned_subscriber_linkage(spark, odd_dir).collect()
    assert not any(
        re.search("Expand|Exchange.*name_key", plan) for _, plan in written_plans
    )
    with session_settings(spark, {ordered.MAX_GROUP_ROWS_SETTING: "1"}):
        assert_rows_equal(identity.learned_subscriber_linkage(spark, odd_dir), expected)
    assert any("Expand" in plan for _, plan in written_plans)


def test_roster_join_shuffles_games_once(spark, odd_dir, skater_tasks, written_plans):
    result_df = performance.player_performance(spark, odd_dir)
    plan = next(plan for path, plan in written_plans if "skater_performance" in path)
    assert plan.count("Exchange") == 2 and get_repartition_counts(plan) == [
        skater_tasks
    ]
    assert_matches_sql(result_df, odd_dir, performance_sql.PLAYER_PERFORMANCE)


def test_roster_join_handles_skewed_seasons(spark, odd_dir, tiny_group_limit):
    result_df = performance.goalie_performance(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, performance_sql.GOALIE_PERFORMANCE)


def test_stat_corrections_uses_single_bounded_sort(spark, odd_dir, skater_tasks):
    plan = get_executed_plan(audits.stat_corrections(spark, odd_dir))
    assert get_repartition_counts(plan) == [skater_tasks]
    assert plan.count("Sort [") == 1 and "Aggregate" not in plan


def test_type_inference_evaluates_variant_schema_once(table, written_plans):
    payloads = [
        '{"a": 1, "b": 1, "c": null, "d": 1}',
        '{"a": null, "b": 1.5, "c": null, "d": {}}',
    ]
    games_df = table(
        "batch_id string, body string", *[("run", body) for body in payloads]
    ).selectExpr("batch_id", "CAST(parse_json(body) AS map<string,variant>) AS fields")
    assert sync._infer_field_types(games_df, 1) == {
        "run": {"a": "INT64", "b": "FLOAT", "d": "STRING"}
    }
    assert [plan.count("schemaOfVariant(") for _, plan in written_plans] == [1]


def test_primary_key_check_bounds_task_size(spark, odd_dir, skater_tasks):
    plan = get_executed_plan(overview.check_primary_keys(spark, odd_dir))
    assert skater_tasks in get_repartition_counts(plan)
    assert plan.count("Exchange hashpartitioning") == len(overview.PRIMARY_KEYS)


def test_primary_key_check_handles_hot_keys(spark, odd_dir):
    with session_settings(spark, {ordered.MAX_GROUP_ROWS_SETTING: "1"}):
        result_df = overview.check_primary_keys(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, overview_sql.CHECK_PRIMARY_KEYS)


def test_warehouse_load_sorts_only_in_bounded_tasks(
    spark, odd_dir, skater_tasks, written_plans
):
    result_df = warehouse.warehouse_load(spark, odd_dir)
    plan = next(plan for path, plan in written_plans if "/production/" in path)
    assert get_repartition_counts(plan) == [pytest.approx(skater_tasks, abs=1)]
    assert "Sort" not in plan.partition("Exchange")[2]
    assert_matches_sql(result_df, odd_dir, warehouse_sql.WAREHOUSE_LOAD)


def test_warehouse_load_handles_skewed_games(spark, odd_dir, tiny_group_limit):
    result_df = warehouse.warehouse_load(spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, warehouse_sql.WAREHOUSE_LOAD)


def test_staging_bounds_task_size(spark, odd_dir, skater_tasks, monkeypatch, tmp_path):
    monkeypatch.setattr(StagingTable, "purge", lambda self, now: [])
    for job in (warehouse.warehouse_load, warehouse.stage_with_retention):
        output_path = str(tmp_path / job.__name__)
        job(spark, odd_dir, output_path)
        assert (
            max_rows_per_write_task(f"{output_path}/staging/skater_games")
            < 1.25 * TASK_ROWS
        )


def test_staging_bounds_task_size_for_duplicate_rows(spark, skater_tasks, tmp_path):
    duplicates_df = spark.range(3000, numPartitions=1).selectExpr(
        "timestamp_seconds(0) at", "map(1, 2) m"
    )
    duplicates_df.write.parquet(str(tmp_path / "source"))
    source_df = spark.read.parquet(str(tmp_path / "source"))
    staging = StagingTable(spark, str(tmp_path / "staging"))
    assert staging.stage(source_df, "at", source=source_df) == 3000
    assert staging.read().columns == ["at", "m", "batch_id", "expires_at"]
    assert max_rows_per_write_task(staging.folder) < 1.25 * TASK_ROWS


@pytest.mark.parametrize("order", [["v"], []])
@pytest.mark.parametrize("load", [merge_into, replace_into])
def test_small_upsert_into_large_partitions_bounds_task_size(
    spark, table, output_dir, skater_tasks, written_plans, load, order
):
    schema = "p string, k bigint, v string"
    existing_rows = [
        ({0: None, 1: "a/b"}.get(k % 10, "large"), k, "old") for k in range(2990)
    ]
    target_table = PartitionedTable(spark, output_dir, "p", ["k"])
    target_table.append(table(schema, *existing_rows))
    batch_rows = [
        ("a/b", 1, "new"),
        ("large", 2, "new"),
        (None, -1, "new"),
        ("added", 0, "new"),
    ]
    load(target_table, table(schema, *batch_rows), ["p", "k"], order)

    assert_rows_equal(
        target_table.read(), [existing_rows[0], *existing_rows[3:], *batch_rows]
    )
    assert max_rows_per_write_task(output_dir) < 1.25 * TASK_ROWS
    join_task_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\),", written_plans[-1][1]
    )
    assert set(join_task_counts) == {"10"}


@pytest.mark.parametrize(
    "sizes", [{}, {"0": 0, "1": 1}, {"2": 5000, "absent": 7, None: 1}]
)
def test_repartition_preserves_rows_with_incorrect_group_sizes(
    spark, skater_tasks, sizes
):
    group_key = (F.col("id") % 3).cast("string")
    result_df = ordered.repartition_by_group_size(
        spark.range(100), group_key, sizes, F.xxhash64("id")
    )
    assert_rows_equal(result_df, [[i] for i in range(100)])
