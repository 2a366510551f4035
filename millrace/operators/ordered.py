"""Running aggregates over ordered groups of any size.

A window processes each group in a single task, which becomes a bottleneck on skewed data.
:class:`Groups` therefore handles hot groups separately. Ordinary groups use a plain
window. Hot groups are range-partitioned into slices that are scanned in parallel, and one summary
row per slice propagates the aggregate across slices. Both paths produce the same result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column
from millrace.functions.measures import zero_if_null
from millrace.operators.joins import JoinKeys, join_one_to_one, lookup_join
from millrace.sources.literals import literal_table
from millrace.storage.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.millrace.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.millrace.taskRows"
_DEFAULT_TASK_ROWS = 500_000

# Above this many hot keys, stop tracking them individually and treat all groups as hot.
_MAX_HOT_KEYS = 1_000

# Slices are hash-partitioned, so using several per task evens out the load.
_SLICES_PER_TASK = 4

# Expected sample size for a group at the row limit, giving an estimation error of about 3%.
_PROBE_ROWS = 1_000

# monotonically_increasing_id stores the partition ID above this many low-order bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be computed by merging partial results.

    ``fold(value, window, end)`` aggregates the values up to row offset ``end`` of the window, and
    ``chain(earlier, later)`` merges the partial results of two consecutive row ranges.
    """

    value: Column
    fold: Callable[[Column, WindowSpec, int], Column]
    chain: Callable[[Column, Column], Column]
    end: int = Window.currentRow
    backward: bool = False


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum the values up to and including the current row, treating nulls as 0."""

    def fold(values: Column, window: WindowSpec, end: int) -> Column:
        return zero_if_null(
            F.sum(values).over(window.rowsBetween(Window.unboundedPreceding, end))
        )

    return RunningAggregate(
        as_column(value), fold, lambda earlier, later: earlier + later
    )


def reverse_running_sum(value: ColumnOrName) -> RunningAggregate:
    """Sum the values from the current row to the end of its group, treating nulls as 0."""
    return replace(running_sum(value), backward=True)


def preceding_max(value: ColumnOrName) -> RunningAggregate:
    """Compute the running maximum, excluding the current row."""

    def fold(values: Column, window: WindowSpec, end: int) -> Column:
        return F.max(values).over(window.rowsBetween(Window.unboundedPreceding, end))

    return RunningAggregate(as_column(value), fold, F.greatest, end=-1)


def forward_fill(value: ColumnOrName) -> RunningAggregate:
    """Fill each null with the last non-null value before it."""

    def fold(values: Column, window: WindowSpec, end: int) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, end)
        return F.last(values, ignorenulls=True).over(frame)

    return RunningAggregate(
        as_column(value), fold, lambda earlier, later: F.coalesce(later, earlier)
    )


def previous(value: ColumnOrName) -> RunningAggregate:
    """Get the previous non-null value. Wrap ``value`` in a struct for a lag that keeps nulls."""
    return replace(forward_fill(value), end=-1)


def next_non_null(value: ColumnOrName) -> RunningAggregate:
    """Get the first non-null value after the current row."""
    return replace(previous(value), backward=True)


def trailing_values(value: ColumnOrName, size: int) -> RunningAggregate:
    """Collect the current and up to ``size - 1`` preceding values into an array, keeping nulls."""

    def tail(values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, size))

    def fold(arrays: Column, window: WindowSpec, end: int) -> Column:
        return tail(
            F.flatten(
                F.collect_list(arrays).over(window.rowsBetween(end - size + 1, end))
            )
        )

    return RunningAggregate(
        F.array(value), fold, lambda earlier, later: tail(F.concat(earlier, later))
    )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys``, with hot groups (too large for one task) handled separately.

    Ordinary groups are shuffled once, and all per-group operations, such as deduplication and
    scans, reuse that partitioning. Hot groups stay distributed and are shuffled as each step
    requires. The partition count scales with the table so that partition size stays bounded.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    hot: DataFrame | None = None
    slices: int = 0
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        sized_like: DataFrame | None = None,
        in_ranges: bool = False,
        room_for: int = 0,
    ) -> Self:
        """Split ``df`` by estimated group size, reading only the key columns of a stored table.

        If ``df`` is expensive to compute, pass ``sized_like`` to sample instead: a table with the
        same keys and groups at least as large. ``in_ranges`` range-partitions the ordinary groups
        by key, at the cost of an extra read of ``df``. ``room_for`` adds that many rows when
        sizing partitions, to allow for a table that the groups will be joined with.
        """
        num_rows, is_hot, num_slices = _estimate_group_skew(
            df if sized_like is None else sized_like, keys
        )
        num_partitions = estimate_num_partitions(df.sparkSession, num_rows + room_for)
        if is_hot is None:
            return cls(
                tuple(keys),
                _repartition(df, keys, num_partitions, in_ranges),
                tasks=num_partitions,
            )
        ordinary_df = _repartition(df.filter(~is_hot), keys, num_partitions, in_ranges)
        return cls(
            tuple(keys), ordinary_df, df.filter(is_hot), num_slices, num_partitions
        )

    def transform(self, func: Callable[..., DataFrame], *arguments, **kwargs) -> Self:
        """Apply ``func(df, ...)``, which must process each group independently."""
        hot_df = None if self.hot is None else func(self.hot, *arguments, **kwargs)
        return replace(
            self, ordinary=func(self.ordinary, *arguments, **kwargs), hot=hot_df
        )

    def rows(self) -> DataFrame:
        """Return the union of the ordinary and hot groups."""
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )

    def attach(self, dimension: DataFrame, on: JoinKeys) -> DataFrame:
        """Left-join ``dimension``, which has at most one row per group, on the group keys ``on``.

        Ordinary groups reuse their partitioning; hot groups use a join that Spark can split.
        """
        joined_df = join_one_to_one(self.ordinary, dimension, on, "left")
        return (
            joined_df
            if self.hot is None
            else joined_df.unionByName(lookup_join(self.hot, dimension, on))
        )

    def scan(
        self, order_by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
    ) -> DataFrame:
        """Add running ``aggregates`` over each group, in ascending order of ``order_by``.

        ``order_by`` must be unique within a group. An aggregate may use those listed before it.
        """
        ordinary_df = _scan_whole_groups(self.ordinary, self.keys, order_by, aggregates)
        if self.hot is None:
            return ordinary_df
        hot_df = _scan_in_slices(self.hot, self.keys, order_by, aggregates, self.slices)
        return ordinary_df.unionByName(hot_df)


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the configured soft limit on rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int | None:
    """Return the partition count needed for ``num_rows`` rows, or None to let Spark choose.

    Spark sizes partitions by compressed bytes, while sorts and hash tables need many times that
    memory, and it never exceeds ``spark.sql.shuffle.partitions``. The choice is therefore left to
    Spark only for small tables.
    """
    num_partitions = math.ceil(num_rows / get_max_task_rows(spark))
    return num_partitions if num_partitions > _get_parallelism(spark) else None


def repartition_by_group_size(
    df: DataFrame,
    group_key: Column,
    group_sizes: Mapping[str | None, int],
    row_hash: Column,
) -> DataFrame:
    """Range-partition ``df`` by the string ``group_key`` into even partitions of bounded size.

    Boundaries come from the cumulative ``group_sizes``, so a small group usually stays in one
    partition and a large one is distributed by ``row_hash``. Unlike sampled range partitioning,
    this evaluates ``df`` only once. A group of unknown size is spread across all partitions.
    """
    spark = df.sparkSession
    total_rows = max(1, sum(group_sizes.values()))
    num_partitions = estimate_num_partitions(spark, total_rows) or _get_parallelism(
        spark
    )
    group_names = sorted(
        (name for name in group_sizes if group_sizes[name]), key=lambda name: name or ""
    )
    row_counts = [group_sizes[name] for name in group_names]
    spans_df = literal_table(
        spark,
        zip(group_names, accumulate(row_counts, initial=0), row_counts),
        "_span string, _span_start bigint, _span_length bigint",
    )
    offset = F.pmod(row_hash, F.coalesce("_span_length", F.lit(total_rows)))
    partition_id = (zero_if_null("_span_start") + offset) / math.ceil(
        total_rows / num_partitions
    )
    assigned_df = df.join(
        F.broadcast(spans_df), group_key.eqNullSafe(F.col("_span")), "left"
    )
    assigned_df = assigned_df.withColumn("_span_task", partition_id.cast("int")).drop(
        *spans_df.columns
    )
    return assigned_df.repartitionById(num_partitions, "_span_task").drop("_span_task")


def _get_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _repartition(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None, in_ranges: bool
) -> DataFrame:
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return (
        repartition(*keys)
        if num_partitions is None
        else repartition(num_partitions, *keys)
    )


def _estimate_group_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float, Column | None, int]:
    """Return (row count of ordinary groups, hot key predicate or None, number of hot slices).

    Sizes are estimated from a sample. They affect only how a group is processed, never the result.
    """
    conf = df.sparkSession.conf
    max_group_rows = int(conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _PROBE_ROWS / max_group_rows)
    sample_df = df.select(*keys).sample(fraction, seed=0).select(key_hash.alias("key"))
    counts_df = sample_df.rollup("key").count()
    largest_df = counts_df.filter(
        F.isnull("key") | (F.col("count") > max_group_rows * fraction)
    )
    hot_counts = dict(
        largest_df.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 2).collect()
    )
    ordinary_count = (hot_counts.pop(None, 0) - sum(hot_counts.values())) / fraction
    if not hot_counts:
        return ordinary_count, None, 0
    if len(hot_counts) > _MAX_HOT_KEYS:
        return 0, F.lit(True), num_partitions * _SLICES_PER_TASK
    num_partitions = min(
        num_partitions, math.ceil(sum(hot_counts.values()) / fraction / max_group_rows)
    )
    return ordinary_count, key_hash.isin(*hot_counts), num_partitions * _SLICES_PER_TASK


def _window(
    keys: Sequence[str], order_by: Sequence[str], descending: bool
) -> WindowSpec:
    direction = F.desc if descending else F.asc
    return Window.partitionBy(*keys).orderBy(
        *[direction(column) for column in order_by]
    )


def _scan_whole_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    for name, agg in aggregates.items():
        window = _window(keys, order_by, agg.backward)
        df = df.withColumn(name, agg.fold(agg.value, window, agg.end))
    return df


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    num_slices: int,
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    df = df.repartitionByRange(num_slices, *keys, *order_by)
    df = df.withColumn("_slice", F.spark_partition_id())
    for name, agg in aggregates.items():
        slice_window = _window(slice_keys, order_by, agg.backward)
        slice_columns = {
            "_local": agg.fold(agg.value, slice_window, agg.end),
            "_summary": agg.fold(agg.value, slice_window, Window.currentRow),
            "_closes_slice": F.lead("_slice").over(slice_window).isNull(),
        }
        # Materialize so that both reads below see the same slice boundaries.
        df = materialize(df.withColumns(slice_columns))
        group_window = _window(keys, ["_slice"], agg.backward)
        carry_df = df.filter("_closes_slice").select(
            *slice_keys, agg.fold(F.col("_summary"), group_window, -1).alias("_carried")
        )
        df = lookup_join(df, carry_df, slice_keys, match_nulls=True)
        df = df.withColumn(name, agg.chain(F.col("_carried"), F.col("_local")))
        df = df.drop("_carried", *slice_columns)
    return df.drop("_slice")


def count_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    descending: bool = False,
) -> DataFrame:
    """Add the count of strictly preceding rows in each row's group. Ties get the same count.

    Ties are pre-aggregated, so the scan processes only one row per distinct sort key.
    """
    counts_df = df.groupBy(*keys, *order_by).agg(F.count("*").alias("_tied"))
    preceding_count = replace(running_sum("_tied"), end=-1, backward=descending)
    counts_df = (
        Groups.of(counts_df, keys)
        .scan(order_by, {output_column: preceding_count})
        .drop("_tied")
    )
    return lookup_join(df, counts_df, [*keys, *order_by], match_nulls=True)


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a 1-based global row number by ``order_by`` without shuffling to a single partition.

    Each range partition is sorted and numbered independently, then offset by the row count of the
    preceding partitions. Only one count per partition is collected and broadcast.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    partition_sizes = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=1))
    offsets = literal_table(df.sparkSession, offsets, "_range bigint, _start bigint")
    row_number = F.col("_start") + F.col("_id") % 2**_ROW_BITS
    return indexed_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(output_column)
    )
