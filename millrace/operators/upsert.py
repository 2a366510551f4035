"""Upsert a batch by merging or replacing rows. :mod:`millrace.tables` persists the result."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import DuplicateKeyError
from millrace.operators.cleaning import union_by_name
from millrace.operators.duplicates import deduplicate_with_counts


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`DuplicateKeyError` if any key occurs more than once."""
    duplicate = deduplicate_with_counts(df.select(*keys)).filter("copies > 1").first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"a key is repeated and no order is given: {duplicate.asDict()}"
        )


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    action_column: str | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``, keeping unmatched target rows.

    Source keys must be unique. Source nulls overwrite, target-only columns keep their values, and
    null keys never match. With ``version`` columns, a source row older than its match is ignored.
    ``action_column`` records each row's outcome: ``updated``, ``inserted`` or ``kept``.
    """
    old = target.withColumn("_present", F.lit(True)).alias("old")
    new = source.withColumn("_present", F.lit(True)).alias("new")

    def qualify(side: str, column: str) -> Column:
        return F.col(f"{side}.`{column}`")

    is_insert = qualify("old", "_present").isNull()
    use_source = qualify("new", "_present").isNotNull()
    if version:
        old_version, new_version = (
            F.struct(*[qualify(side, c) for c in version]) for side in ("old", "new")
        )
        use_source = use_source & (is_insert | (new_version >= old_version))

    columns = {name: qualify("old", name) for name in target.columns}
    for name in source.columns:
        columns[name] = F.when(use_source, qualify("new", name)).otherwise(
            columns.get(name)
        )
    if action_column:
        action = (
            F.when(is_insert, "inserted").when(use_source, "updated").otherwise("kept")
        )
        columns[action_column] = action
    joined = old.join(
        new, [qualify("old", key) == qualify("new", key) for key in keys], "full_outer"
    )
    return joined.select(*[value.alias(name) for name, value in columns.items()])


def replace_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows by key. Columns missing from ``source`` are null in the upserted rows."""
    unmatched = target.join(source.select(*keys), list(keys), "left_anti").select(
        *target.columns
    )
    return union_by_name([unmatched, source])
