"""Data quality checks for row counts, completeness, key integrity and validation rules.

Each ``check_*`` function returns one row with ``check_name``, ``observed``, ``expected`` and
``passed``, so the results can be unioned, stored and used as a quality gate.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.functions.text import concat_matching_names
from millrace.operators.cleaning import missing_to_null
from millrace.operators.duplicates import deduplicate_with_counts
from millrace.operators.joins import anti_join, semi_join
from millrace.storage.scratch import materialize


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression counting null and NaN values across all columns of ``df``."""
    return reduce(
        add, [F.count_if(missing_to_null(df, name).isNull()) for name in df.columns]
    )


def _build_check_result(
    df: DataFrame, name: str, observed: Column, expected: Column
) -> DataFrame:
    result_df = df.agg(observed.alias("observed")).select(
        F.lit(name).alias("check_name"),
        "observed",
        expected.cast("long").alias("expected"),
    )
    return result_df.withColumn("passed", F.col("observed") == F.col("expected"))


def check_row_count(
    df: DataFrame, expected: DataFrame | int, name: str = "row_count"
) -> DataFrame:
    """Check that the row count matches ``expected``, given as a number or a DataFrame to count."""
    if isinstance(expected, DataFrame):
        expected = expected.agg(F.count("*")).scalar()
    return _build_check_result(df, name, F.count("*"), F.lit(expected))


def check_no_nulls(df: DataFrame, name: str = "no_nulls") -> DataFrame:
    """Check that no value is null or NaN. Empty strings do not count as missing."""
    return _build_check_result(df, name, null_cells(df), F.lit(0))


def primary_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with null and duplicate key counts and whether ``keys`` is a primary key."""
    copies = F.col("copies")
    key_not_null = reduce(and_, [F.col(key).isNotNull() for key in keys])
    report_df = deduplicate_with_counts(df.select(*keys)).agg(
        total(copies).alias("row_count"),
        total(F.when(~key_not_null, copies)).alias("null_key_rows"),
        F.count_if(key_not_null & (copies > 1)).alias("repeated_keys"),
        total(F.when(key_not_null, copies - 1)).alias("extra_rows"),
    )
    return report_df.withColumn(
        "passed", F.expr("null_key_rows = 0 AND repeated_keys = 0")
    )


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose non-null ``foreign_key`` has no matching ``parent_key``.

    The unmatched keys are computed first. There are usually few, in which case the child rows are
    never shuffled, regardless of the size of either table.
    """
    keys_df = (
        child_df.select(foreign_key).filter(F.col(foreign_key).isNotNull()).distinct()
    )
    return semi_join(
        child_df,
        materialize(anti_join(keys_df, parent_df, {foreign_key: parent_key})),
        [foreign_key],
    )


def split_valid_invalid(
    df: DataFrame, violations: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid), listing each invalid row's violations in ``reasons``.

    A condition that evaluates to null is not a violation.
    """
    validated_df = df.withColumn("reasons", concat_matching_names(violations))
    return validated_df.filter("reasons = ''").drop("reasons"), validated_df.filter(
        "reasons != ''"
    )
