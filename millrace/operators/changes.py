"""Change detection between two snapshots and across the versions of a record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.operators.cleaning import tag_rows, union_by_name
from millrace.operators.joins import semi_join, with_group_aggregates
from millrace.operators.ordered import Groups, next_non_null, previous, running_sum
from millrace.operators.profiling import unpivot_columns
from millrace.sources.literals import literal_table
from millrace.storage.scratch import materialize


def _union_snapshots(prior: DataFrame, current: DataFrame) -> DataFrame:
    return tag_rows(prior, _prior=1, _current=0).unionByName(
        tag_rows(current, _prior=0, _current=1)
    )


def _count_per_snapshot(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *[total(side).alias(side) for side in ("_prior", "_current")]
    )


def diff_snapshots(prior: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return one row per added, removed or changed ``key``, with its ``changed_fields``.

    A key may have several rows; a field has changed if its set of values differs. Fields are
    compared individually only for keys with a row that is missing from one snapshot.
    """
    fields = [column for column in current.columns if column != key]
    is_unmatched = F.least("_prior", "_current") == 0
    versions = _count_per_snapshot(_union_snapshots(prior, current), key, *fields)
    candidates = semi_join(
        versions, versions.filter(is_unmatched), [key], match_nulls=True
    )
    unpivoted = unpivot_columns(candidates, [key, "_prior", "_current"], fields)
    per_key = (
        _count_per_snapshot(unpivoted, key, "column_name", "value")
        .groupBy(key)
        .agg(
            F.when(F.max("_prior") == 0, "added")
            .when(F.max("_current") == 0, "removed")
            .otherwise("changed")
            .alias("change_type"),
            F.sort_array(
                F.collect_set(F.when(is_unmatched, F.col("column_name")))
            ).alias("_fields"),
        )
    )
    changed_fields = F.when(
        F.col("change_type") == "changed", F.array_join("_fields", ",")
    )
    return per_key.filter(F.size("_fields") > 0).select(
        key, "change_type", changed_fields.alias("changed_fields")
    )


def distribution_drift(
    prior: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report null rates, new and lost value counts, and total variation distance per column.

    The distance is 0 for identical distributions and 1 for disjoint ones; null is treated as a
    regular value. Rates for an empty snapshot are null.
    """
    unpivoted = unpivot_columns(
        _union_snapshots(prior, current), ["_prior", "_current"], columns
    )
    # Add a zero-count null placeholder per column so that every column appears in the report.
    placeholders = literal_table(
        prior.sparkSession, [[c] for c in columns], "column_name string"
    )
    counts = _count_per_snapshot(
        union_by_name([unpivoted, placeholders]), "column_name", "value"
    )
    # Values with the same counts contribute equally, so collapse them into one row.
    histogram = counts.groupBy(
        "column_name", F.isnull("value").alias("_null"), "_prior", "_current"
    )
    histogram = materialize(histogram.agg(F.count("*").alias("_values")))

    n_values = F.col("_values")
    is_null = F.col("_null")
    histogram = with_group_aggregates(
        histogram,
        ["column_name"],
        _prior_rows=F.sum(n_values * F.col("_prior")),
        _current_rows=F.sum(n_values * F.col("_current")),
    )
    prior_share = F.try_divide("_prior", "_prior_rows")
    current_share = F.try_divide("_current", "_current_rows")
    return histogram.groupBy("column_name").agg(
        F.sum(F.when(is_null, prior_share)).alias("prior_null_share"),
        F.sum(F.when(is_null, current_share)).alias("current_null_share"),
        total(F.when(~is_null & (F.col("_prior") == 0), n_values)).alias("new_values"),
        total(F.when(~is_null & (F.col("_current") == 0), n_values)).alias(
            "lost_values"
        ),
        (F.sum(n_values * F.abs(current_share - prior_share)) / 2).alias("distance"),
    )


def with_previous_version(
    versions: Groups, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's preceding version, if any."""
    return versions.scan(order_by, {"previous": previous(F.struct(*columns))})


def unpivot_changed_values(
    versions: DataFrame, id_columns: Sequence[str], name_column: str
) -> DataFrame:
    """Return the column name, old value and new value for each difference from ``previous``.

    ``versions`` must come from :func:`with_previous_version`, over columns of the same type.
    """
    columns = versions.schema["previous"].dataType.names
    change_structs = [
        F.struct(
            F.lit(column).alias(name_column),
            F.col("previous")[column].alias("old_value"),
            F.col(column).alias("new_value"),
        )
        for column in columns
    ]
    return (
        versions.filter(F.col("previous") != F.struct(*columns))
        .select(*id_columns, F.inline(F.array(*change_structs)))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def build_validity_periods(
    versions: Groups, time_column: str, columns: Sequence[str]
) -> DataFrame:
    """Merge each key's consecutive versions with equal ``columns`` into numbered SCD2 periods.

    ``versions`` must have one row per key and time. A period is valid from its first version to
    the start of the next period; ``valid_to`` is null for the last. The ``versions`` output column
    counts the rows in each period.
    """
    state = F.struct(*columns)
    running_values = {
        "_previous": previous(state),
        "period_no": running_sum(F.when(F.col("_previous") == state, 0).otherwise(1)),
        "_next_time": next_non_null(time_column),
    }
    return (
        versions.transform(
            lambda rows: rows.select(*versions.keys, time_column, *columns)
        )
        .scan([time_column], running_values)
        .groupBy(*versions.keys, "period_no", *columns)
        .agg(
            F.min(time_column).alias("valid_from"),
            F.max_by("_next_time", time_column).alias("valid_to"),
            F.count("*").alias("versions"),
        )
    )
