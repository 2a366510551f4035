"""Operators for duplicate rows and duplicate keys.

Operators that shuffle do a map-side reduction first, so even a row or key with a billion
duplicates shuffles only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.measures import total


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their occurrence counts in ``copies``, treating nulls as equal."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return a one-row summary with ``row_count``, ``distinct_rows`` and ``duplicate_rows``."""
    return deduplicate_with_counts(rows).agg(
        total("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        total(F.col("copies") - 1).alias("duplicate_rows"),
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by descending ``order``, treating null keys as equal.

    Spark optimizes the ``row_number`` filter into a window group limit before and after the
    shuffle, and still prunes columns that are unused downstream.
    """
    window_spec = Window.partitionBy(*keys).orderBy(
        *[F.desc(column) for column in order]
    )
    return (
        rows.withColumn("_age", F.row_number().over(window_spec))
        .filter("_age = 1")
        .drop("_age")
    )


def filter_unique_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key contains no nulls and occurs exactly once."""
    non_key_aggs = [
        F.first(column).alias(column) for column in rows.columns if column not in keys
    ]
    non_null_keys_df = rows.dropna(subset=list(keys))
    key_counts_df = non_null_keys_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), *non_key_aggs
    )
    return key_counts_df.filter("_rows = 1").select(*rows.columns)
