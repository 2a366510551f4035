"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from millrace.operators import ordered
from millrace.operators.duplicates import latest_per_key
from millrace.operators.joins import with_group_aggregates
from millrace.operators.ranking import top_k
from millrace.plans.hockey import (
    audits,
    goalies,
    performance,
    responses,
    scoring,
    teams,
)
from millrace.plans.runlogs import runs
from millrace.plans.subscribers import identity, reports, steps
from millrace.plans.words import vocabulary
from millrace.session import session_settings
from millrace.sources.parquet import read_table
from millrace.sources.text_files import read_numbered_lines
from millrace.tables.stored import PartitionedTable
from tests.support import assert_rows_equal, list_data_files, get_executed_plan

NUM_ROWS = 120_000

# Thresholds are scaled down to the test data, as the defaults are sized for cluster workloads.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    ordered.MAX_GROUP_ROWS_SETTING: "2000",
}


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    with session_settings(spark, SMALL_CLUSTER_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).select(
            "id", key.alias("k"), F.xxhash64("id").alias("v")
        )


def largest_task_share(df) -> float:
    partition_ids = df.select(F.spark_partition_id().alias("task"), "*").toArrow()[
        "task"
    ]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / NUM_ROWS


def test_group_aggregate_join_splits_skewed_key(skewed):
    assert (
        largest_task_share(with_group_aggregates(skewed, ["k"], n=F.count("*"))) < 0.15
    )


def test_scan_splits_skewed_group(skewed):
    counts_df = ordered.Groups.of(skewed, ["k"]).scan(
        ["id"], {"n": ordered.running_sum(F.lit(1))}
    )
    assert largest_task_share(counts_df) < 0.15
    assert counts_df.filter("k = -1 AND n != id / 3 + 1").isEmpty()


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, output_dir):
    PartitionedTable(spark, output_dir, "k").append(skewed.filter("k < 10"))
    assert len(list_data_files(f"{output_dir}/k=-1")) > 3
    assert len(list_data_files(f"{output_dir}/k=1")) == 1


def test_latest_per_key_partially_deduplicates_before_shuffle(skewed):
    plan = get_executed_plan(latest_per_key(skewed, ["k"], ["id"]))
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


@pytest.mark.parametrize(
    "job",
    [
        runs.parse_run_logs,
        scoring.point_streaks,
        scoring.skater_season_totals,
        goalies.daily_save_rates,
        audits.stat_corrections,
    ],
    ids=lambda job: job.__name__,
)
def test_deduplication_and_downstream_steps_share_one_shuffle(spark, odd_dir, job):
    assert get_executed_plan(job(spark, odd_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "job, exchanges",
    [
        (scoring.top_scorers, 4),
        (goalies.qualifying_games, 5),
        (performance.games_of_nationals, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_joins_reuse_adjacent_shuffles(spark, odd_dir, job, exchanges):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert get_executed_plan(job(spark, odd_dir)).count("Exchange") == exchanges


def test_large_top_k_reduces_skewed_group_in_two_stages(skewed):
    top_df = top_k(skewed, 1500, ["id"], ["k"])
    assert get_executed_plan(top_df).count("Exchange") == 2
    assert_rows_equal(
        top_df.filter("k = -1").select("id"), [[3 * n] for n in range(1500)]
    )


def test_unused_columns_are_pruned(spark, odd_dir):
    plan = get_executed_plan(scoring.team_scoring(spark, odd_dir))
    scanned_columns = set(
        re.findall(r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1])
    )
    key_columns = {"record_id", "loaded_at", "game_id", "player_id", "season_id"}
    assert scanned_columns == key_columns | {
        "team_abbrev",
        "goals",
        "assists",
        "points",
    }


def test_filter_on_parsed_body_does_not_reparse_json(spark, odd_dir):
    parsed_df = responses.parse_game_logs(
        read_table(spark, odd_dir, "gamelog_responses")
    )
    games_df = responses.explode_game_entries(
        parsed_df.filter("failure IS NULL AND game_type = 2")
    )
    plan = get_executed_plan(games_df)
    assert plan.count("from_json") == 1
    assert "EqualTo(game_type,2)" in plan


def test_line_numbers_are_preserved_across_file_splits(
    spark, tmp_path, tiny_group_limit
):
    (tmp_path / "long.log").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 500))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_numbered_lines(spark, str(tmp_path)).drop("file")
        assert_rows_equal(
            lines_df, [(line_no, str(line_no)) for line_no in range(1, 500)]
        )


@pytest.mark.parametrize(
    "job",
    [
        steps.mart_row_count_check,
        reports.snapshot_drift,
        identity.near_duplicate_subscribers,
        runs.run_status_from_logs,
        vocabulary.words_of_length,
        responses.roster_listings,
        performance.performance_as_of_roster,
        scoring.points_race,
        scoring.skater_careers,
        goalies.rolling_rate_trend,
        teams.team_calendar,
        audits.orphan_references,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_dir, job):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(job(spark, odd_dir))
    )
