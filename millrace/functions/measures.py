"""Sums, rates and comparisons with consistent null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null. Spark would otherwise sort NaN above every number."""
    return F.when(~F.isnan(value), as_column(value))


def total(value: ColumnOrName) -> Column:
    """Aggregate: sum the values, treating nulls as 0 so the result is never null."""
    return zero_if_null(F.sum(value))


def exceeds(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Check whether ``value`` is strictly greater than ``threshold``; false if either is null."""
    return F.coalesce(as_column(value) > as_column(threshold), F.lit(False))


def success_rate(failures: ColumnOrName, attempts: ColumnOrName) -> Column:
    """Return ``1 - failures / attempts``, or null if there are no attempts."""
    return 1 - F.try_divide(failures, attempts)


def pooled_success_rate(failures: ColumnOrName, attempts: ColumnOrName) -> Column:
    """Aggregate: compute the success rate from totals, weighting each row by its attempts."""
    return success_rate(total(failures), total(attempts))
