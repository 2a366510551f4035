"""DuckDB expressions and subqueries that the ``*_sql`` modules share."""

import re
from collections.abc import Iterable

from millrace.sources.schemas import SCHEMAS


def all_columns(table: str) -> dict[str, str]:
    """Map each column of a source table to its Spark type."""
    return dict(column.split() for column in re.split(r",\s", SCHEMAS[table]))


def flat_columns(table: str) -> dict[str, str]:
    """Map each bigint or string column of a source table to its Spark type."""
    return {
        name: dtype
        for name, dtype in all_columns(table).items()
        if dtype in ("bigint", "string")
    }


def parse_date(expr: str) -> str:
    """Return SQL that parses a year-month-day string to a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        AND NOT starts_with({expr}, '0000') THEN try_cast({expr} AS DATE) END"""


def seconds(expr: str) -> str:
    """Return SQL that parses an ``M:S`` or ``H:M:S`` duration to seconds, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,9}}(:[0-9]{{1,9}}){{1,2}}')
        THEN list_reduce(try_cast(string_split({expr}, ':') AS BIGINT[]), lambda a, b: a * 60 + b)
        END"""


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string to a double, or null if invalid."""
    number = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"""CASE WHEN abs({number}) < 1e15
        AND regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        THEN {number} END"""


def json_or_null(json_type: str, expr: str) -> str:
    """Return SQL that nulls out anything but JSON of the given type (``OBJECT`` or ``ARRAY``)."""
    return f"""(CASE WHEN json_valid({expr})
        THEN CASE WHEN json_type({expr}) = '{json_type}' THEN {expr} END END)"""


def total(expr: str) -> str:
    """Return SQL for a bigint sum that treats nulls as 0."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def totals(*columns: str) -> str:
    """Return a select list that applies :func:`total` to each column, keeping its name."""
    return ", ".join(f"{total(column)} AS {column}" for column in columns)


def latest_per_key(table: str, keys: str) -> str:
    """Return a subquery that selects the most recently loaded record for each key."""
    return f"""(SELECT * FROM {table} QUALIFY
        row_number() OVER (PARTITION BY {keys} ORDER BY loaded_at DESC, record_id DESC) = 1)"""


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
