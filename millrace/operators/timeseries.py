"""Per-key time series operators: rolling means, daily grids, streaks and as-of joins.

With one row per key and day, the date range bounds each window partition, so a plain window is
safe. Everything else uses :class:`millrace.operators.ordered.Groups`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName
from millrace.functions.measures import total, zero_if_null
from millrace.operators.cleaning import union_by_name
from millrace.operators.joins import lookup_join, with_group_aggregates
from millrace.operators.ordered import (
    Groups,
    forward_fill,
    running_sum,
    trailing_values,
)
from millrace.operators.ranking import top_k
from millrace.storage.scratch import materialize

_CHUNK_DAYS = 2_000


def rolling_mean(
    groups: Groups,
    order_by: Sequence[str],
    column: str,
    window_size: int,
    min_values: int = 1,
) -> DataFrame:
    """Add ``rolling_mean`` and ``rolling_count`` over a trailing window of ``window_size`` rows.

    Nulls count toward the window size but are not averaged. The mean is null if the window has
    fewer than ``min_values`` non-null values.
    """
    windows = groups.scan(order_by, {"_window": trailing_values(column, window_size)})
    values = F.array_compact("_window")
    count = F.size(values).cast("long")
    mean = F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value), count
    )
    return windows.withColumns(
        {"rolling_count": count, "rolling_mean": F.when(count >= min_values, mean)}
    ).drop("_window")


def densify_calendar(
    daily: DataFrame, keys: Sequence[str], day: str, within: Sequence[str] = ()
) -> DataFrame:
    """Fill in missing dates so that every key has a row for each day in the overall date range.

    ``daily`` must have one row per key and day; its other columns are null in added rows. A row
    with a null day only adds its key to the grid. The date range is computed separately for each
    group of ``within``, a subset of ``keys``.
    """
    date_ranges = daily.groupBy(*keys).agg(
        F.min(day).alias("_from"), F.max(day).alias("_to")
    )
    date_ranges = with_group_aggregates(
        date_ranges, within, _first=F.min("_from"), _last=F.max("_to")
    )
    day_offsets = _explode_range(date_ranges, F.datediff("_last", "_first") + 1)
    date_spine = day_offsets.select(*keys, F.date_add("_first", "_step").alias(day))
    return lookup_join(date_spine, daily, [*keys, day], match_nulls=True)


def interpolate_gaps(
    daily: DataFrame, keys: Sequence[str], day: str, column: str
) -> DataFrame:
    """Return one row per key and day, from the key's first to its last non-null value.

    ``daily`` must have one row per key and day. Missing days are linearly interpolated and
    flagged as ``interpolated``. Nothing is extrapolated.
    """
    window = Window.partitionBy(*keys).orderBy(day)
    value = F.col(column)
    gap = F.col("_gap")
    step = F.col("_step")
    segments = daily.dropna(subset=[day, column]).select(
        *keys,
        day,
        column,
        F.coalesce(F.datediff(F.lead(day).over(window), day), F.lit(1)).alias("_gap"),
        (F.lead(value).over(window) - value).alias("_rise"),
    )
    num_days = F.when(gap > 0, gap).otherwise(
        F.raise_error(f"a key has two rows for one {day}")
    )
    return _explode_range(segments, num_days).select(
        *keys,
        F.date_add(day, step).alias(day),
        (value + zero_if_null(F.col("_rise") * step / gap)).alias(column),
        (step > 0).alias("interpolated"),
    )


def _explode_range(rows: DataFrame, count: Column) -> DataFrame:
    """Repeat each row with ``_step`` from 0 to ``count - 1``, in chunks to limit array size."""
    chunks = rows.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), count - 1, F.lit(_CHUNK_DAYS)))
    )
    chunk_steps = F.sequence("_step", F.least(F.col("_step") + _CHUNK_DAYS, count) - 1)
    return chunks.withColumn("_step", F.explode(chunk_steps))


def totals_to_date(
    rows: DataFrame,
    keys: Sequence[str],
    day: str,
    including_day: bool,
    **amounts: Column,
) -> DataFrame:
    """Return each amount's running total per key and day, optionally including the current day."""
    daily = rows.groupBy(*keys, day).agg(
        *[total(a).alias(name) for name, a in amounts.items()]
    )
    frame_end = Window.currentRow if including_day else -1
    window = (
        Window.partitionBy(*keys)
        .orderBy(day)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return daily.withColumns(
        {name: zero_if_null(F.sum(name).over(window)) for name in amounts}
    )


def daily_top_k(
    standings: DataFrame,
    by: Sequence[str],
    competitor: str,
    day: str,
    order_by: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    """Return the top ``k`` competitors by ``order_by`` and their ``place`` for each input day.

    ``standings`` has one row per competitor and day, valid until the competitor's next row. Rows
    with the same validity interval are always ranked together, so they can be pruned to their top
    ``k``. The number of rows exploded by day thus does not grow with the number of competitors.
    """
    next_day = F.lead(day).over(Window.partitionBy(*by, competitor).orderBy(day))
    intervals = standings.withColumn("_until", next_day)
    candidates = materialize(
        top_k(intervals, k, order_by, [day, "_until", *by]).drop("place")
    )

    def is_valid_on(as_of_day: Column) -> Column:
        return (F.col(day) <= as_of_day) & (
            F.isnull("_until") | (as_of_day < F.col("_until"))
        )

    daily = with_group_aggregates(candidates, by, _days=F.collect_set(day))
    daily = daily.withColumn(day, F.explode(F.filter("_days", is_valid_on)))
    return top_k(daily.select(*standings.columns), k, order_by, [*by, day])


def find_streaks(
    groups: Groups, order_by: Sequence[str], condition: Column
) -> DataFrame:
    """Return rows matching ``condition``, with an increasing ``streak_id`` per consecutive run.

    A row where the condition is false or null ends the streak.
    """
    break_count = running_sum(F.when(condition, 0).otherwise(1))
    return groups.scan(order_by, {"streak_id": break_count}).filter(condition)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join each event to the latest state for its key at or before its ``time``.

    ``states`` must have one row per key and time. State columns are null if no state matches. The
    inputs are unioned and forward-filled, which avoids joining an event to all states of its key.
    """
    value_columns = [column for column in states.columns if column not in [*keys, time]]
    valid_states = states.dropna(subset=[*keys, time])
    valid_states = valid_states.select(
        *keys, time, F.struct(*value_columns).alias("_state")
    )
    # States have a null _turn and sort first; the hash lets events with the same time be split up.
    timeline = union_by_name(
        [events.withColumn("_turn", F.xxhash64(*events.columns)), valid_states]
    )
    groups = Groups.of(timeline, keys, sized_like)
    timeline = groups.scan([time, "_turn"], {"_state": forward_fill("_state")})
    return timeline.filter(F.col("_turn").isNotNull()).select(
        *events.columns, "_state.*"
    )
