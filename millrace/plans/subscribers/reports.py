"""Subscriber reports on path completion and changes since the prior snapshot."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changes import distribution_drift, diff_snapshots
from millrace.plans.subscribers.mart import clean_students, build_mart_df
from millrace.plans.subscribers.source import read_source
from millrace.sources.parquet import read_table, store
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path

_SNAPSHOTS = ("students_prior", "students")


def path_completion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completion, study time and salary by career path and job category, with subtotals."""

    def label_subtotal(column: str) -> Column:
        return F.coalesce(column, F.lit("All")).alias(column)

    grains = F.lit(["path_job", "path", "job", "total"])
    metrics = {
        "row_count": F.count("*"),
        "subscribers": F.count_distinct("uuid"),
        "completed": F.count_if("_completed_path"),
        "completion_rate": F.count_if("_completed_path") / F.count("*"),
        "mean_hours": F.avg("time_spent_hrs"),
        "mean_salary": F.avg("avg_salary"),
    }
    return (
        build_mart_df(read_source(spark, data_dir))
        .cube("career_path_name", "job_category")
        .agg(
            grains[F.grouping_id()].alias("grain"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select(
            "grain",
            label_subtotal("career_path_name"),
            label_subtotal("job_category"),
            *metrics,
        )
    )


def subscriber_changelog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a changelog of subscribers added, removed or changed since the prior snapshot.

    Both snapshots are cleaned first, so JSON formatting and ``7`` versus ``7.0`` are ignored.
    """
    prior_df, current_df = (
        clean_students(read_table(spark, data_dir, name).dropna(subset=["uuid"]))
        for name in _SNAPSHOTS
    )
    output_dir = output_dir or new_scratch_path(spark, "subscriber-changelog")
    return store(
        diff_snapshots(prior_df, current_df, "uuid"),
        files.join(output_dir, "changelog"),
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution drift of each raw column since the prior snapshot."""
    prior_df, current_df = (
        read_table(spark, data_dir, name).distinct() for name in _SNAPSHOTS
    )
    return distribution_drift(prior_df, current_df, current_df.drop("uuid").columns)
