"""Projections, filters and type casts. None of these operators triggers a shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from millrace.functions import named
from millrace.functions.measures import nan_to_null
from millrace.functions.nested import get_nested_field
from millrace.functions.parsing import parse_decimal
from millrace.functions.text import concat_matching_names


def project(
    rows: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns (old name to new), then select ``columns`` in the given order."""
    return rows.withColumnsRenamed(dict(rename or {})).select(*map(named, columns))


def tag_rows(rows: DataFrame, **values: object) -> DataFrame:
    """Add literal or expression columns to every row, such as the request key."""
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so later filters do not recompute them.

    The optimizer inlines an expression into every filter that references it, but cannot do so
    through a generator. The columns are therefore produced by a single-row generator.
    """
    values = F.struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def split_by(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matching, non-matching). A null ``condition`` counts as non-matching."""
    return rows.filter(condition), rows.filter(~condition.eqNullSafe(True))


def missing_to_null(rows: DataFrame, column: str) -> Column:
    """Return ``column``, replacing NaN with null if it has a floating-point type."""
    is_float = isinstance(rows.schema[column].dataType, DoubleType | FloatType)
    return nan_to_null(named(column)) if is_float else named(column)


def missing_column_names(rows: DataFrame, columns: Sequence[str]) -> Column:
    """Return the comma-separated names of the ``columns`` that are null or NaN in each row."""
    return concat_matching_names(
        {name: missing_to_null(rows, name).isNull() for name in columns}
    )


def split_missing(
    rows: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (incomplete, complete) by whether any of ``columns`` is null or NaN."""
    has_missing = reduce(
        or_, [missing_to_null(rows, name).isNull() for name in columns]
    )
    return rows.filter(has_missing), rows.filter(~has_missing)


def fill_defaults(rows: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill missing values per column. Defaults, including strings, are cast to the column type."""
    return rows.withColumns(
        {
            name: F.coalesce(
                missing_to_null(rows, name),
                F.lit(value).cast(rows.schema[name].dataType),
            )
            for name, value in defaults.items()
        }
    )


def cast_numeric(
    rows: DataFrame, types: Mapping[str, str], flag: str | None = None
) -> DataFrame:
    """Cast columns to numeric types, parsing strings like ``7.0``; integers truncate toward zero.

    A non-numeric string fails the job. If ``flag`` is set, it becomes null instead and a boolean
    column of that name marks the row. Nulls are preserved in both cases.
    """
    columns, has_parse_error = {}, F.lit(False)
    for name, numeric_type in types.items():
        parsed = raw = named(name)
        if isinstance(rows.schema[name].dataType, StringType):
            parsed = parse_decimal(raw)
            is_malformed = raw.isNotNull() & parsed.isNull()
            has_parse_error = has_parse_error | is_malformed
            if flag is None:
                error_expr = F.raise_error(
                    F.concat(F.lit(f"{name} is no number: "), raw)
                )
                parsed = F.when(is_malformed, error_expr).otherwise(parsed)
        columns[name] = parsed.cast(numeric_type)
    return rows.withColumns(
        columns if flag is None else {**columns, flag: has_parse_error}
    )


def unwrap_nested_columns(
    rows: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Replace each map, struct or variant in ``columns`` with its value for ``key``."""
    return rows.withColumns(
        {c: get_nested_field(named(c), rows.schema[c].dataType, key) for c in columns}
    )


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Apply :func:`union_by_name`, prepending each row's table name as ``source_column``."""
    return union_by_name(
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )
