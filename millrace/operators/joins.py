"""Joins that stay balanced when the join keys are skewed.

None of these joins forces a broadcast. Spark broadcasts a side that it finds to be small enough,
and otherwise shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JoinKeys = Sequence[str] | Mapping[str, str]


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: JoinKeys,
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``dimension`` to ``facts``, keeping the fact columns first and in their original order.

    ``on`` is either a list of shared column names (one copy is kept) or a mapping from fact to
    dimension columns (both are kept). Duplicate dimension keys fan out rows. Null keys match only
    if ``match_nulls`` is set.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. With plain equality, a dimension that was just grouped by the join key keeps its
    partitioning, so a hot key ends up in one task. Null-safe equality enables the split at the
    small cost of one extra shuffle of the dimension.
    """
    key_map = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    if not match_nulls:
        for key in key_map.values():
            dimension = dimension.filter(F.col(key).isNotNull())
    key_aliases = {fact_key: f"_key_{index}" for index, fact_key in enumerate(key_map)}
    dimension = dimension.select(
        *[
            F.col(key_map[fact_key]).alias(alias)
            for fact_key, alias in key_aliases.items()
        ],
        *[column for column in dimension.columns if key_map.get(column) != column],
    )
    conditions = [
        F.col(fact_key).eqNullSafe(F.col(alias))
        for fact_key, alias in key_aliases.items()
    ]
    return facts.join(dimension, conditions, how).drop(*key_aliases.values())


def join_one_to_one(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str
) -> DataFrame:
    """Join like :func:`lookup_join`, for two tables with one row per key.

    Unique keys cannot be skewed, so this uses plain equality, which avoids reshuffling a side
    that was just grouped by the join key.
    """
    if not isinstance(on, Mapping):
        on = {key: key for key in on}
    keyed_right = right.withColumns(
        {key: F.col(right_key) for key, right_key in on.items() if key != right_key}
    )
    right_columns = [column for column in right.columns if column not in on]
    return left.join(keyed_right, list(on), how).select(*left.columns, *right_columns)


def star_join(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each dimension to ``facts``. ``dimensions`` maps join keys to dimension tables."""
    for key, dimension in dimensions.items():
        facts = lookup_join(facts, dimension, [key])
    return facts


def semi_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``other``, without fanning out on duplicate matches.

    Uses an inner join on the distinct keys. Spark would push a native semi join below an upstream
    deduplication and shuffle all the duplicates that step was meant to remove.
    """
    return lookup_join(rows, _distinct_keys(other, on), list(on), "inner", match_nulls)


def anti_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, match_nulls: bool = False
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``.

    Uses a left join to avoid the pushdown described in :func:`semi_join`.
    """
    keys_df = _distinct_keys(other, on).withColumn("_found", F.lit(True))
    return (
        lookup_join(rows, keys_df, list(on), "left", match_nulls)
        .filter("_found IS NULL")
        .drop("_found")
    )


def _distinct_keys(other: DataFrame, on: JoinKeys) -> DataFrame:
    key_columns = on.values() if isinstance(on, Mapping) else on
    return other.select(*key_columns).toDF(*on).distinct()


def with_group_values(
    rows: DataFrame, values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``values``, which must have one row per group, or a single row if ``by`` is empty."""
    if by:
        return lookup_join(rows, values, by, match_nulls=True)
    scalar_subquery = values.select(F.struct("*")).scalar()
    return rows.withColumn("_values", scalar_subquery).select(
        *rows.columns, "_values.*"
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, no group has to fit in one task."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return with_group_values(rows, rows.groupBy(*by).agg(*agg_exprs), by)


def filter_group_extremes(
    rows: DataFrame, column: str, by: Sequence[str] = (), greatest: bool = True
) -> DataFrame:
    """Return all rows with their group's maximum (or minimum) ``column``, ignoring nulls."""
    extreme = F.max(column) if greatest else F.min(column)
    with_extreme = with_group_aggregates(rows, by, _extreme=extreme)
    return with_extreme.filter(F.col(column) == F.col("_extreme")).drop("_extreme")


def filter_above_threshold(
    rows: DataFrame, column: str, thresholds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows whose ``column`` is strictly above their group's threshold.

    ``thresholds`` must contain ``by`` and one threshold column, which is included in the output.
    """
    (threshold_column,) = [name for name in thresholds.columns if name not in by]
    return with_group_values(rows, thresholds, by).filter(
        F.col(column) > F.col(threshold_column)
    )
