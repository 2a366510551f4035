"""Test running aggregates, ranking, quartiles and time series against plain Python results."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.operators import ordered, quantiles, ranking, timeseries
from millrace.session import session_settings
from tests.support import assert_rows_equal


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_group_limit(request):
    if request.param == "sliced groups":
        request.getfixturevalue("tiny_group_limit")


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def test_scan_computes_running_aggregates(table, any_group_limit):
    rng = random.Random(1)
    groups = {
        "hot": [rng.choice([None, None, 1, 5]) for _ in range(30)],
        "gap": [7, *[None] * 12, 8],
        None: [None, 2, 3, None],
        "small": [4],
    }
    rows = [
        (key, index, value) for key in groups for index, value in enumerate(groups[key])
    ]

    def build_expected_row(key, index, value):
        values = groups[key]
        preceding, following = (
            [v for v in part if v] for part in (values[:index], values[index + 1 :])
        )
        previous = preceding[-1] if preceding else None
        sums = sum(preceding) + (value or 0), sum(following) + (value or 0)
        nearest_non_null = (
            value or previous,
            previous,
            following[0] if following else None,
        )
        return key, index, value, *sums, *nearest_non_null, values[: index + 1][-5:]

    columns = {
        "so_far": ordered.running_sum("v"),
        "to_come": ordered.reverse_running_sum("v"),
        "known": ordered.forward_fill("v"),
        "before": ordered.previous("v"),
        "after": ordered.next_non_null("v"),
        "recent": ordered.trailing_values("v", 5),
    }
    grouped = ordered.Groups.of(table("k string, at int, v bigint", *rows), ["k"])
    assert_rows_equal(
        grouped.scan(["at"], columns), [build_expected_row(*row) for row in rows]
    )


def test_scan_handles_too_many_hot_keys_to_collect(spark, tiny_group_limit):
    df = spark.range(6001).selectExpr("id DIV 3 AS k", "id")
    groups = ordered.Groups.of(df, ["k"])
    assert groups.ordinary.isEmpty()
    running_counts = groups.scan(["id"], {"n": ordered.running_sum(F.lit(1))})
    assert_rows_equal(running_counts, [(i // 3, i, i % 3 + 1) for i in range(6001)])


def test_count_preceding_rows_is_equal_for_ties(table, any_group_limit):
    scores = [9, 7, 7, 7, 4, 2, 2, 1]
    df = table("k int, score int", *[(0, score) for score in scores])
    ranked = ordered.count_preceding_rows(
        df, ["k"], ["score"], "ahead", descending=True
    )
    assert_rows_equal(ranked, [(0, score, scores.index(score)) for score in scores])


def test_global_row_number_is_consecutive_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered = ordered.with_global_row_number(spark.range(500), [F.desc("id")], "n")
    assert len(numbered.inputFiles()) > 1
    assert_rows_equal(numbered, [(value, 500 - value) for value in range(500)])


def test_quartiles_are_exact(table, any_group_limit):
    rng = random.Random(2)
    groups = {
        "four": [1.0, 2.0, 3.0, 4.0],
        "many": [rng.randrange(20) / 4 + 1e6 for _ in range(99)],
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, None, float("nan")]
    ]
    expected = [
        (
            key,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for key, v in groups.items()
    ]
    expected += [("one", 1, 5.0, None, *[5.0] * 5), ("none", 0, *[None] * 7)]
    df = table("k string, v double", *rows, ("one", 5.0), ("none", None))
    assert_rows_equal(quantiles.summarize(df, ["k"], "v"), expected)


def test_head_and_tail_overlap_on_small_input(table):
    actual = ranking.head_tail(
        table("at int, id int", (1, 2), (1, 1), (1, 1), (2, 0)), 2, ["at", "id"]
    )
    assert_rows_equal(
        actual,
        [("head", 1, 1, 1), ("head", 1, 2, 2), ("tail", 2, 0, 1), ("tail", 1, 2, 2)],
    )


def test_sample_depends_only_on_keys_and_seed(spark):
    def sample_keys(df, seed):
        return sorted(
            key for (key,) in ranking.sample_rows(df, 1000, ["id"], seed).collect()
        )

    keys = spark.range(20_000)
    skewed_keys = keys.union(spark.range(200_000).select(F.col("id") % 3)).repartition(
        5
    )
    sample = sample_keys(keys, 42)
    assert len(set(sample)) == 1000
    assert sample == sample_keys(skewed_keys, 42) != sample_keys(keys, 43)
    assert all(55 <= count <= 150 for count in np.bincount(np.array(sample) // 2000))
    assert sample_keys(spark.range(3), 42) == [0, 1, 2]


def test_rolling_mean_counts_nulls_toward_window_size(table, any_group_limit):
    rates = [None, 0.9, 0.8, None, 1.0, 0.7, 0.5]
    df = table(
        "k int, at int, v double",
        *[(0, index, rate) for index, rate in enumerate(rates)],
    )

    def compute_rolling_mean(min_values):
        result = timeseries.rolling_mean(
            ordered.Groups.of(df, ["k"]), ["at"], "v", 5, min_values
        )
        return result.select("at", "rolling_mean")

    assert_rows_equal(
        compute_rolling_mean(1), enumerate([None, 0.9, 0.85, 0.85, 0.9, 0.85, 0.75])
    )
    assert_rows_equal(compute_rolling_mean(4), enumerate([*[None] * 5, 0.85, 0.75]))


def test_densify_calendar_uses_global_date_range_for_every_key(table):
    daily = table("k string, d date, v int", ("a", day(1), 5), ("b", day(3), 6))
    values = {("a", 1): 5, ("b", 3): 6}
    expected = [(key, day(n), values.get((key, n))) for key in "ab" for n in (1, 2, 3)]
    assert_rows_equal(timeseries.densify_calendar(daily, ["k"], "d"), expected)


def test_interpolate_gaps_does_not_extrapolate(table):
    observations = [
        (0, day(1), None),
        (0, day(2), 0.9),
        (0, day(3), None),
        (0, day(5), 0.6),
        (1, day(9), 1),
    ]
    interpolated = timeseries.interpolate_gaps(
        table("k int, d date, v double", *observations), ["k"], "d", "v"
    )
    expected = [(0, day(n), 1.1 - n / 10, n in (3, 4)) for n in (2, 3, 4, 5)]
    assert_rows_equal(interpolated, [*expected, (1, day(9), 1.0, False)])


def test_interpolate_gaps_rejects_duplicate_dates(table):
    df = table("k int, d date, v double", (0, day(1), 1.0), (0, day(1), 2.0))
    with pytest.raises(SparkRuntimeException, match="two rows"):
        timeseries.interpolate_gaps(df, ["k"], "d", "v").collect()


def test_daily_top_k_promotes_inactive_entity_when_leader_score_drops(table):
    standings = [
        (0, "a", day(1), 5),
        (0, "b", day(1), 4),
        (0, "c", day(2), 1),
        (0, "a", date.max, 3),
    ]
    df = table("season int, who string, d date, points int", *standings)
    leaders = timeseries.daily_top_k(
        df, ["season"], "who", "d", [F.desc("points")], k=1
    )
    assert_rows_equal(
        leaders.select("d", "who"), [(day(1), "a"), (day(2), "a"), (date.max, "b")]
    )


def test_as_of_join_matches_latest_state_at_or_before_event(table, any_group_limit):
    events = table(
        "k int, at int", (1, None), (1, 1), (1, 2), (1, 2), (1, 4), (1, 5), (None, 9)
    )
    states = table(
        "k int, at int, v string",
        (1, 2, "a"),
        (1, 5, None),
        (1, 6, "c"),
        (None, 0, "d"),
    )
    state_by_event = {(1, 2): "a", (1, 4): "a"}
    expected = [(*event, state_by_event.get(event)) for event in events.collect()]
    assert_rows_equal(timeseries.as_of_join(events, states, ["k"], "at"), expected)


def test_multi_year_gap_is_filled_with_one_row_per_day(table):
    start_date = date(2000, 1, 1)
    end_date = date(2020, 1, 1)
    num_days = (end_date - start_date).days
    daily = table(
        "k int, day date, v double",
        (1, start_date, 0.0),
        (1, end_date, float(num_days)),
    )
    interpolated = timeseries.interpolate_gaps(daily, ["k"], "day", "v").select("v")
    assert_rows_equal(interpolated, [[float(offset)] for offset in range(num_days + 1)])
    densified = timeseries.densify_calendar(daily, ["k"], "day")
    assert (
        densified.count() == densified.select("day").distinct().count() == num_days + 1
    )
