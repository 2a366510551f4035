"""Data profiling: schema, null statistics and value distributions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.functions.sketches import distinct_estimate
from millrace.operators.cleaning import missing_to_null, missing_column_names
from millrace.operators.duplicates import deduplicate_with_counts
from millrace.operators.joins import with_group_aggregates


def _aggregate_column_stats(
    rows: DataFrame,
    columns: Sequence[str],
    table_aggs: Mapping[str, Column],
    column_aggs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute table- and column-level aggregates in one pass, returning one row per column."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rows.columns.index(column) + 1).cast("long").alias("column_no"),
            F.lit(rows.schema[column].dataType.simpleString()).alias("data_type"),
            *[
                agg_func(missing_to_null(rows, column)).alias(name)
                for name, agg_func in column_aggs.items()
            ],
        )
        for column in columns
    ]
    summary_df = rows.agg(
        F.array(*column_stats).alias("_cells"),
        *[expr.alias(name) for name, expr in table_aggs.items()],
    )
    return summary_df.select(F.inline("_cells"), *table_aggs)


def _with_null_stats(profile_df: DataFrame, *extra_columns: str) -> DataFrame:
    null_count = F.col("row_count") - F.col("non_null_count")
    return profile_df.select(
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "non_null_count",
        null_count.alias("null_count"),
        F.try_divide(100 * null_count, "row_count").alias("null_pct"),
        *extra_columns,
    )


def profile(rows: DataFrame) -> DataFrame:
    """Compute each column's position, data type and null statistics in a single scan."""
    counts_df = _aggregate_column_stats(
        rows, rows.columns, {"row_count": F.count("*")}, {"non_null_count": F.count}
    )
    return _with_null_stats(counts_df)


def exact_profile(rows: DataFrame) -> DataFrame:
    """Extend :func:`profile` with per-column ``distinct_count`` and overall ``duplicate_rows``."""
    copies = F.col("copies")
    counts_df = _aggregate_column_stats(
        deduplicate_with_counts(rows),
        rows.columns,
        {"row_count": total(copies), "duplicate_rows": total(copies - 1)},
        {
            "non_null_count": lambda value: total(F.when(value.isNotNull(), copies)),
            "distinct_count": F.count_distinct,
        },
    )
    return _with_null_stats(counts_df, "distinct_count", "duplicate_rows")


def approx_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend :func:`profile` with per-column ``distinct_estimate``. Only sketches are shuffled."""
    counts_df = _aggregate_column_stats(
        rows,
        columns,
        {"row_count": F.count("*")},
        {"non_null_count": F.count, "distinct_estimate": distinct_estimate},
    )
    return _with_null_stats(counts_df, "distinct_estimate")


def unpivot_columns(
    rows: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, keeping ``id_columns``."""
    string_df = rows.select(
        *id_columns, *[F.col(column).cast("string") for column in columns]
    )
    return string_df.unpivot(list(id_columns), list(columns), "column_name", "value")


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct ``value`` per column, including null."""
    unpivoted_df = unpivot_columns(rows, [], columns)
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def count_null_patterns(rows: DataFrame) -> DataFrame:
    """Return the row count and share per combination of null columns (``none`` if complete)."""
    pattern = F.coalesce(
        F.nullif(missing_column_names(rows, rows.columns), F.lit("")), F.lit("none")
    )
    counts_df = rows.groupBy(pattern.alias("null_columns")).agg(
        F.count("*").alias("row_count")
    )
    return with_group_aggregates(counts_df, [], _all_rows=F.sum("row_count")).select(
        "null_columns",
        "row_count",
        (F.col("row_count") / F.col("_all_rows")).alias("row_share"),
    )
