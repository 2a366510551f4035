"""Tests for cleaning, deduplication, joins, aggregates and quality checks on small inputs."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.operators import (
    aggregates,
    cleaning,
    duplicates,
    joins,
    profiling,
    quality,
)
from millrace.operators.warehouse_types import normalize_types, get_warehouse_schema
from tests.support import assert_rows_equal

NAN = float("nan")


def test_split_by_keeps_rows_with_null_condition(table):
    players = table("position string", ["G"], ["C"], [None])
    goalies, skaters = cleaning.split_by(players, F.col("position") == "G")
    assert_rows_equal(goalies, [["G"]])
    assert_rows_equal(skaters, [["C"], [None]])


def test_nan_is_missing_but_empty_string_is_not(table):
    df = table("t string, x double", ("", 1.0), ("NaN", NAN), (None, 2.0))
    incomplete, complete = cleaning.split_missing(df, ["t", "x"])
    assert_rows_equal(
        incomplete.select(cleaning.missing_column_names(df, ["t", "x"])), [["x"], ["t"]]
    )
    assert_rows_equal(complete, [("", 1.0)])
    filled = cleaning.fill_defaults(df, {"t": 0, "x": 0})
    assert_rows_equal(filled, [("", 1.0), ("NaN", 0.0), ("0", 2.0)])


def test_cast_numeric_truncates_decimal_strings_toward_zero(table):
    df = table("n string", ["7.0"], ["7.9"], ["-7.9"], [None], ["abc"])
    expected = [(7, False), (7, False), (-7, False), (None, False), (None, True)]
    assert_rows_equal(cleaning.cast_numeric(df, {"n": "bigint"}, flag="junk"), expected)
    with pytest.raises(SparkRuntimeException, match="n is no number: abc"):
        cleaning.cast_numeric(df, {"n": "bigint"}).collect()


def test_cast_numeric_preserves_large_integer_precision(table):
    assert_rows_equal(
        cleaning.cast_numeric(table("n bigint", [2**60 + 1]), {"n": "bigint"}),
        [[2**60 + 1]],
    )


def test_unwrap_extracts_key_from_maps_and_structs_and_preserves_scalars(table):
    schema = (
        "m map<string,string>, s struct<name:string>, o struct<other:string>, t string"
    )
    df = table(
        schema,
        ({"name": "a"}, {"name": "b"}, {"other": "c"}, "d"),
        ({}, None, None, None),
    )
    assert_rows_equal(
        cleaning.unwrap_nested_columns(df, df.columns, "name"),
        [("a", "b", None, "d"), [None] * 4],
    )


def test_union_by_name_aligns_columns_and_includes_those_of_empty_inputs(table):
    dfs = [
        table("a int, b int", (1, 2), (1, 2)),
        table("b int, a int", (3, 4)),
        table("c int"),
    ]
    assert_rows_equal(
        cleaning.union_by_name(dfs), [(1, 2, None), (1, 2, None), (4, 3, None)]
    )


def test_count_duplicates_treats_nulls_as_equal(table):
    df = table("a int, b int", (1, None), (1, None), (1, 2))
    assert_rows_equal(duplicates.count_duplicates(df), [(3, 2, 1)])


def test_latest_per_key_keeps_entire_row_including_nulls(table):
    df = table(
        "k int, at int, v string",
        (1, 1, "old"),
        (1, 2, None),
        (None, 1, "a"),
        (None, 2, "b"),
    )
    assert_rows_equal(
        duplicates.latest_per_key(df, ["k"], ["at"]), [(1, 2, None), (None, 2, "b")]
    )


def test_lookup_join_fans_out_on_duplicate_keys_and_null_matching_is_opt_in(table):
    facts = table("f string, k int", ("a", 1), ("b", None), ("c", 3))
    dimension = table("k int, v string", (1, "x"), (1, "y"), (None, "z"))
    non_null_key_rows = [("a", 1, "x"), ("a", 1, "y"), ("c", 3, None)]
    assert_rows_equal(
        joins.lookup_join(facts, dimension, ["k"]),
        [*non_null_key_rows, ("b", None, None)],
    )
    assert_rows_equal(
        joins.lookup_join(facts, dimension, ["k"], match_nulls=True),
        [*non_null_key_rows, ("b", None, "z")],
    )
    assert_rows_equal(joins.semi_join(facts, dimension, ["k"]), [("a", 1)])
    assert_rows_equal(joins.anti_join(facts, dimension, ["k"]), [("b", None), ("c", 3)])


def test_lookup_join_keeps_both_key_columns_when_names_differ(table):
    joined = joins.lookup_join(
        table("k int", [1], [2]), table("id int, v string", (1, "x")), {"k": "id"}
    )
    assert_rows_equal(joined, [(1, 1, "x"), (2, None, None)])


def test_filtering_before_and_after_group_extremes_gives_different_results(table):
    players = table(
        "born int, position string", (1980, "C"), (1980, "D"), (1985, "G"), (None, "G")
    )
    oldest = joins.filter_group_extremes(players, "born", greatest=False)
    assert_rows_equal(oldest, [(1980, "C"), (1980, "D")])
    assert_rows_equal(oldest.filter("position = 'G'"), [])
    goalies = players.filter("position = 'G'")
    assert_rows_equal(
        joins.filter_group_extremes(goalies, "born", greatest=False), [(1985, "G")]
    )


def test_group_sum_drops_null_keys_and_sums_nulls_to_zero(table):
    df = table("k string, v bigint", ("a", None), (None, 5))
    assert_rows_equal(aggregates.group_sum(df, ["k"], ["v"]), [("a", 0)])


def test_qualification_threshold_rounds_half_to_even_and_is_exclusive(table):
    games = table("team string", *[["a"]] * 4, *[["b"]] * 6)
    threshold = aggregates.qualification_threshold(
        games, "team", F.count("*"), 0.5, "least"
    )
    assert_rows_equal(
        joins.filter_above_threshold(table("games int", [2], [3]), "games", threshold),
        [(3, 2)],
    )


def test_profile_counts_nan_as_missing(table):
    df = table("t string, x double", ("", NAN), ("", 1.0), ("", 1.0), (None, None))
    expected = [
        ("t", 1, "string", 4, 3, 1, 25.0, 1, 1),
        ("x", 2, "double", 4, 2, 2, 50.0, 1, 1),
    ]
    assert_rows_equal(profiling.exact_profile(df), expected)


def test_quality_checks(table):
    df = table("k int, t string", (1, ""), (1, None), (1, "a"), (None, None), (2, "b"))
    assert_rows_equal(quality.check_no_nulls(df), [("no_nulls", 3, 0, False)])
    assert_rows_equal(quality.check_row_count(df, df), [("row_count", 5, 5, True)])
    assert_rows_equal(quality.primary_key_report(df, ["k"]), [(5, 1, 1, 2, False)])
    assert_rows_equal(
        quality.find_orphans(df, "k", table("id int", [1], [None]), "id"), [(2, "b")]
    )


def test_types_normalize_to_four_warehouse_types(table):
    schema = "i int, f float, d date, b boolean, a array<int>"
    df = table(schema, (1, NAN, date(2024, 3, 10), True, [1, 2]))
    assert list(get_warehouse_schema(df).values()) == [
        "INT64",
        "FLOAT",
        "DATETIME",
        "STRING",
        "STRING",
    ]
    normalized = normalize_types(df)
    assert [dtype for _, dtype in normalized.dtypes] == [
        "bigint",
        "double",
        "timestamp_ntz",
        *["string"] * 2,
    ]
    assert_rows_equal(normalized, [(1, None, datetime(2024, 3, 10), "true", "[1,2]")])
