"""Tests for column expressions. All malformed input strings are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.functions import measures, nested, parsing, text, times


@pytest.fixture(scope="module")
def apply(table):
    """Provide ``apply(function, schema, rows)``, which evaluates a column function on each row."""

    def evaluate(function, schema, rows):
        df = table(schema, *[row if isinstance(row, tuple) else (row,) for row in rows])
        return [value for (value,) in df.select(function(*df.columns)).collect()]

    return evaluate


@pytest.fixture(scope="module")
def check(apply):
    def assert_outputs(function, schema, expected):
        assert dict(zip(expected, apply(function, schema, expected))) == expected

    return assert_outputs


def test_parse_decimal(check):
    valid = {
        "7": 7,
        " 7.0 ": 7,
        "-6.8": -6.8,
        "+.5": 0.5,
        "7.": 7,
        "1e1": 10,
        "9.9E+14": 9.9e14,
    }
    invalid = [
        "",
        " ",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "7d",
        "12,5",
        "1e15",
        "1e999",
        "7\n",
        "\u0667",
        None,
    ]
    check(parsing.parse_decimal, "t string", valid | dict.fromkeys(invalid))


def test_parse_date(check):
    valid = {
        "2024-2-29": date(2024, 2, 29),
        "0001-01-1": date(1, 1, 1),
        "9999-12-31": date.max,
    }
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2024-1",
        "24-1-1",
        " 2024-1-1",
        "2024-1-1T00",
        "",
        None,
    ]
    check(parsing.parse_date, "t string", valid | dict.fromkeys(invalid))


def test_parse_duration(check):
    valid = {
        "21:34": 1294,
        "65:00": 3900,
        "1:05:00": 3900,
        "999999999:0:1": 3599999996401,
    }
    invalid = ["45", "1:2:3:4", "ab:10", "-1:10", ":10", "1234567890:00", "1:2\n", None]
    check(parsing.parse_duration, "t string", valid | dict.fromkeys(invalid))


def test_timestamp_functions_ignore_daylight_saving_gap(check):
    truncated = datetime(2024, 3, 10, 2, 30)
    fractional = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    check(times.whole_seconds, "t timestamp_ntz", {fractional: truncated})
    check(times.batch_stamp, "t timestamp_ntz", {fractional: "2024-03-10-02-30-00"})
    check(
        times.to_iso,
        "t timestamp_ntz",
        {ts: ts.isoformat() for ts in (truncated, fractional)},
    )
    check(
        times.from_iso, "t string", {fractional.isoformat(): fractional, "soon": None}
    )
    interval = (datetime(2024, 3, 10, 1), datetime(2024, 3, 10, 4))
    check(
        times.seconds_between, "a timestamp_ntz, b timestamp_ntz", {interval: 3 * 3600}
    )
    assert times.parse_batch_stamp("2024-03-10-02-30-00") == truncated


def test_completed_years_increments_in_march_for_leap_day_birthday(check):
    dob = date(2000, 2, 29)
    ages = {
        date(2021, 2, 28): 20,
        date(2021, 3, 1): 21,
        dob: 0,
        date(2000, 2, 28): None,
    }
    check(
        times.completed_years,
        "a date, b date",
        {(dob, day): age for day, age in ages.items()},
    )


def test_parse_json_object(check):
    valid = {
        '{"a": 1}': (1,),
        " {} ": (None,),
        '{"A": 1}': (None,),
        '{"a": [1]}': (None,),
    }
    invalid = [
        None,
        "",
        "null",
        "1",
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"b": {"a": 1}',
    ]
    expected = valid | dict.fromkeys(invalid)
    check(lambda col: nested.parse_json(col, "struct<a:bigint>"), "t string", expected)


def test_parse_json_array(check):
    valid = {"[]": [], '[{"a": 1}, null, 7]': [(1,), None, None]}
    expected = valid | dict.fromkeys(['{"a": 1}', '[{"a": 1}', '[{"a": 1},]'])
    check(
        lambda col: nested.parse_json(col, "array<struct<a:bigint>>"),
        "t string",
        expected,
    )


def test_get_variant_field_accepts_object_or_plain_string(check):
    names = {
        '{"default": "A", "cs": "B"}': "A",
        '"plain"': "plain",
        '{"cs": "B"}': None,
        "null": None,
    }
    check(
        lambda col: nested.get_variant_field(F.parse_json(col), "default"),
        "t string",
        names,
    )


def test_ascii_words_splits_on_all_whitespace(apply):
    characters = [chr(code_point) for code_point in range(1, 0x3100)] + ["\ufeff"]
    document = " ".join(f"a{character}b" for character in characters)
    expected = [
        token for token in document.split() if token.isascii() and token.isalpha()
    ]
    assert apply(text.ascii_words, "t string", [document]) == [expected]


@settings(max_examples=20, deadline=None, database=None)
@given(st.lists(st.text("abZé1'.  \n\x1c", max_size=30), min_size=1, max_size=20))
def test_ascii_words_filters_by_length(apply, documents):
    expected = [
        [
            token
            for token in document.split()
            if token.isascii() and token.isalpha() and len(token) == 2
        ]
        for document in documents
    ]
    assert (
        apply(lambda col: text.ascii_words(col, 2), "t string", documents) == expected
    )


def test_label_is_null_if_any_part_is_null(check):
    labels = {("Al", "Bo", "AAA"): "Al Bo (AAA)", (None, "Bo", "AAA"): None}
    check(text.label, "a string, b string, c string", labels)


def test_exceeds_is_strict_and_never_null(check):
    flags = {(21, 20): True, (20, 20): False, (None, 0): False, (1, None): False}
    check(measures.exceeds, "a bigint, b bigint", flags)


def test_pooled_success_rate_is_computed_from_totals(table, check):
    rates = {(1, 10): 0.9, (6, 30): 0.8, (0, 0): None}
    check(measures.success_rate, "goals bigint, shots bigint", rates)
    games = table("goals bigint, shots bigint", *rates)
    assert games.agg(measures.pooled_success_rate("goals", "shots")).first()[0] == 0.825
