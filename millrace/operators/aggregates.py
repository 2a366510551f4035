"""Grouped aggregations and the thresholds and bounds derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.functions.measures import total
from millrace.operators.cleaning import missing_to_null


def group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute named aggregates per key. Rows with a missing key are dropped."""
    aliased = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(*aliased)


def group_sum(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str], **others: Column
) -> DataFrame:
    """Apply :func:`group_aggregates` with ``others``, then each measure's sum (nulls count as 0)."""
    return group_aggregates(
        rows, keys, **others, **{name: total(name) for name in measures}
    )


def qualification_threshold(
    rows: DataFrame,
    group: str,
    size: Column,
    fraction: float,
    name: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``fraction`` of the mean per-``group`` aggregate ``size``, rounded half to even."""
    sizes = group_aggregates(rows, [*by, group], _size=size)
    return sizes.groupBy(*by).agg(
        F.rint(F.avg("_size") * fraction).cast("long").alias(name)
    )


def bounds(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``min_<column>`` and ``max_<column>`` for each column, ignoring missing values."""
    aggregates = []
    for column in columns:
        value = missing_to_null(rows, column)
        aggregates += [
            F.min(value).alias(f"min_{column}"),
            F.max(value).alias(f"max_{column}"),
        ]
    return rows.groupBy(*by).agg(*aggregates)


def first_non_null(value: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Aggregate function: return a group's first non-null ``value``, ordered by ``order_by``."""
    return F.min_by(value, _sort_key_if_not_null(value, order_by))


def last_non_null(value: ColumnOrName, order_by: Sequence[str]) -> Column:
    """Aggregate function: return a group's last non-null ``value``, ordered by ``order_by``."""
    return F.max_by(value, _sort_key_if_not_null(value, order_by))


def _sort_key_if_not_null(value: ColumnOrName, order_by: Sequence[str]) -> Column:
    return F.when(
        F.isnotnull(value),
        F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by),
    )
