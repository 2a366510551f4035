"""Quartiles, summary statistics and outlier detection.

Spark's exact ``percentile`` holds all of a group's values in one task. This module instead builds
a histogram and derives the quartiles from its cumulative counts, which are computed in parallel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.cleaning import missing_to_null, union_with_source
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import Groups, running_sum
from millrace.sources.literals import literal_table
from millrace.storage.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def summarize(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute exact count, mean, sample stddev, min, max and quartiles of ``column`` per group.

    Quartile p is linearly interpolated at index ``p * (count - 1)`` of the sorted values, so
    1, 2, 3, 4 give 1.75, 2.5 and 3.25. Null and NaN values are ignored.
    """
    value, weight = F.col("_value"), F.col("_weight")
    values_df = df.select(
        *keys, missing_to_null(df, column).cast("double").alias("_value")
    )
    histogram_df = materialize(
        values_df.groupBy(*keys, value).agg(F.count(value).alias("_weight"))
    )
    totals_df = histogram_df.groupBy(*keys).agg(
        F.sum(weight).alias("value_count"),
        F.try_divide(F.sum(value * weight), F.sum(weight)).alias("mean"),
    )
    cumulative_df = Groups.of(histogram_df, keys).scan(
        ["_value"], {"_reached": running_sum(weight)}
    )
    sum_of_squares = F.sum(weight * (value - F.col("mean")) ** 2)
    return (
        lookup_join(cumulative_df, totals_df, keys, match_nulls=True)
        .groupBy(*keys, "value_count")
        .agg(
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.col("value_count") - 1)).alias(
                "std_dev"
            ),
            F.min(value).alias("min_value"),
            *[_quantile(fraction).alias(name) for name, fraction in QUARTILES.items()],
            F.max(value).alias("max_value"),
        )
    )


def _quantile(fraction: float) -> Column:
    position = (F.col("value_count") - 1) * fraction
    lower, upper = (
        F.min(F.when(F.col("_reached") > index, F.col("_value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * (position - F.floor(position))


def describe(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run :func:`summarize` on every column of the named numeric tables, even empty columns."""

    def unpivot_table(df: DataFrame) -> DataFrame:
        numeric_df = df.select(*[F.col(column).cast("double") for column in df.columns])
        placeholder_rows = [(column, None) for column in df.columns]
        return numeric_df.unpivot([], df.columns, "column_name", "value").union(
            literal_table(
                df.sparkSession, placeholder_rows, "column_name string, value double"
            )
        )

    unpivoted_df = union_with_source(
        {name: unpivot_table(df) for name, df in tables.items()}, "table_name"
    )
    return summarize(unpivoted_df, ["table_name", "column_name"], "value")


def approx_describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    relative_error: float = 0.002,
) -> DataFrame:
    """Compute exact count, min and max and approximate quartiles per group and non-empty column.

    Each quartile is an observed value whose rank error is at most ``relative_error * count``.
    """
    fractions = list(QUARTILES.values())
    accuracy = round(1 / relative_error)
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count(column).alias("value_count"),
            F.min(column).alias("min_value"),
            F.percentile_approx(column, fractions, accuracy).alias("quartiles"),
            F.max(column).alias("max_value"),
        )
        for column in columns
    ]
    summary_df = df.groupBy(*keys).agg(F.array(*column_stats).alias("_cells"))
    quartiles = [
        F.col("quartiles")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        summary_df.select(*keys, F.inline("_cells"))
        .filter("value_count > 0")
        .select(
            *keys, "column_name", "value_count", "min_value", *quartiles, "max_value"
        )
    )


def find_outliers(
    df: DataFrame, keys: Sequence[str], column: str, iqr_multiplier: float
) -> DataFrame:
    """Return rows more than ``iqr_multiplier`` IQRs below their group's ``q1`` or above ``q3``."""
    quartiles_df = summarize(df, keys, column).select(
        *keys, F.col("p25").alias("q1"), F.col("p75").alias("q3")
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    in_bounds = missing_to_null(df, column).between(
        F.col("q1") - margin, F.col("q3") + margin
    )
    return lookup_join(df, quartiles_df, keys, match_nulls=True).filter(~in_bounds)
