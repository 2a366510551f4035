"""Upsert batches into stored tables by key."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from millrace.operators.duplicates import latest_per_key
from millrace.operators.ordered import Groups, estimate_num_partitions
from millrace.operators.upsert import merge, replace_rows, require_unique
from millrace.tables.stored import StoredTable


def merge_into(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    version: Sequence[str] = (),
    action_column: str | None = None,
    known_unique: bool = False,
) -> None:
    """Upsert ``batch`` into ``table``, creating the table or adding columns as needed.

    The batch is deduplicated by keeping the latest row per key according to ``order``. Without
    ``order``, duplicate keys raise an error before anything is written; ``known_unique`` skips
    this check. Only ``columns`` are merged (all by default). For ``version`` and
    ``action_column``, see :func:`millrace.operators.upsert.merge`.
    """
    _prepare_merge(table, batch, keys, order, columns, known_unique)
    merge_fn = partial(merge, version=version, action_column=action_column)
    _merge_into(table, batch, keys, order, columns, merge_fn)


def replace_into(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    known_unique: bool = False,
) -> None:
    """Upsert like :func:`merge_into`, but replace each matched row entirely."""
    _prepare_merge(table, batch, keys, order, columns, known_unique)
    _merge_into(table, batch, keys, order, columns, replace_rows)


def _is_initial_clustered_load(table: StoredTable, keys: Sequence[str]) -> bool:
    """Return whether ``table`` is empty and clustered by a subset of ``keys``."""
    is_clustered_by_keys = bool(table.cluster_by) and set(table.cluster_by) <= set(keys)
    return is_clustered_by_keys and not table.partitions()


def _prepare_merge(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None,
    known_unique: bool,
) -> None:
    """Validate that ``batch`` resolves to one row per key, then create or evolve ``table``."""
    if table.partition_by is not None and table.partition_by not in keys:
        raise ValueError(
            f"the key must include the partition column {table.partition_by}"
        )
    if not (order or known_unique):
        require_unique(batch, keys)
    table.declare((batch.select(*columns) if columns else batch).schema)


def _merge_into(
    table: StoredTable,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str] | None,
    merge_fn: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame],
) -> None:
    """Rewrite ``table`` by applying ``merge_fn`` to its rows and the deduplicated ``batch``."""
    use_range_partitioning = bool(order) and _is_initial_clustered_load(table, keys)
    canonical_names = {name.lower(): name for name in table.schema().names}

    def apply_merge(target: DataFrame) -> DataFrame:
        if use_range_partitioning:
            # There are no existing rows to join, so the write can reuse the deduplication shuffle.
            groups = Groups.of(
                batch, [table.partition_by, *table.cluster_by], in_ranges=True
            )
            source = groups.transform(latest_per_key, keys, order).rows()
        else:
            target, source = _copartition_join_sides(target, batch, keys, order)
        source = source.select(*columns) if columns else source
        source = source.toDF(
            *[canonical_names[name.lower()] for name in source.columns]
        )
        return merge_fn(target, source, keys)

    table.rewrite(batch, apply_merge, use_range_partitioning)


def _copartition_join_sides(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Co-partition ``target`` and the deduplicated ``batch`` into partitions of bounded size.

    A small batch can touch much of a large table, so the partition count also accounts for the
    number of target rows.
    """
    target_count = target.count()
    if order:
        groups = Groups.of(batch, keys, room_for=target_count)
        num_partitions = groups.tasks
        batch = groups.transform(latest_per_key, keys, order).rows()
    else:
        num_partitions = estimate_num_partitions(target.sparkSession, target_count)
        batch = batch.repartition(num_partitions, *keys) if num_partitions else batch
    return (
        target.repartition(num_partitions, *keys)
        if target_count and num_partitions
        else target
    ), batch
