"""Streaming jobs for subscriber records and their refresh logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import exceeds
from millrace.operators.cleaning import fill_defaults, tag_rows, union_by_name
from millrace.operators.joins import lookup_join
from millrace.operators.ordered import Groups, preceding_max, forward_fill
from millrace.plans.runlogs.lines import parse_lines
from millrace.plans.subscribers.mart import COURSE_DEFAULTS, cast_numeric_columns
from millrace.sources.parquet import read_table
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.streaming.feeds import (
    process_available_batches,
    deduplicate_stream,
    read_stream,
)
from millrace.streaming.sinks import BatchLog, ChangeLog, add_to_totals

_CAREER_PATH_KEYS = ("career_path_id", "career_path_name")
_PROGRESS_SCHEMA = """
    career_path_id bigint, career_path_name string, row_count bigint, completed bigint,
    total_hours double
"""
_INCIDENTS_SCHEMA = """
    log_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, errors bigint,
    first_message string, first_line_no bigint
"""


def stream_subscriber_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain and return row counts, completions and study hours per career path.

    Exact duplicates are counted once, no matter how late they arrive. The deduplication state
    stores a hash of each row rather than the full row.
    """
    output_dir = output_dir or new_scratch_path(spark, "progress-stream")
    courses = read_table(spark, data_dir, "courses").distinct()
    rejected_table = BatchLog(spark, files.join(output_dir, "rejected_students"))
    progress_table = ChangeLog(
        spark, files.join(output_dir, "path_progress"), _CAREER_PATH_KEYS
    )
    progress_table.declare(_PROGRESS_SCHEMA)

    def update_progress(batch: DataFrame, batch_no: int) -> None:
        column_types = {"career_path_id": "bigint", "time_spent_hrs": "double"}
        students = cast_numeric_columns(
            batch.withColumn("raw", F.struct("*")), column_types
        )
        rejected_table.add(students.filter("rejected").select("raw.*"), batch_no)
        enrollments = lookup_join(
            students.filter("NOT rejected"), courses, ["career_path_id"]
        )
        deltas = fill_defaults(enrollments, COURSE_DEFAULTS).select(
            *_CAREER_PATH_KEYS,
            F.lit(1).cast("long").alias("row_count"),
            exceeds("time_spent_hrs", "hours_to_complete")
            .cast("long")
            .alias("completed"),
            F.col("time_spent_hrs").alias("total_hours"),
        )
        add_to_totals(progress_table, deltas, batch_no)

    student_stream = read_stream(spark, data_dir, "students")
    row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    deduplicated = deduplicate_stream(
        student_stream.withColumn("digest", row_hash), "digest"
    ).drop("digest")
    process_available_batches(deduplicated, update_progress, output_dir)
    return progress_table.read().drop("last_batch_no")


def stream_error_incidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_hours: int = 24,
) -> DataFrame:
    """Sessionize each installation's logged errors into incidents and return all incidents.

    Errors at most ``gap_hours`` apart belong to the same incident, so a late-arriving log line
    can merge two incidents.
    """
    output_dir = output_dir or new_scratch_path(spark, "incident-stream")
    incidents_table = ChangeLog(
        spark, files.join(output_dir, "incidents"), ["log_id", "started_at"]
    )
    incidents_table.declare(_INCIDENTS_SCHEMA)

    def update_incidents(errors: DataFrame, batch_no: int) -> None:
        existing = incidents_table.before(batch_no, errors.select("log_id")).filter(
            "errors > 0"
        )
        incidents_table.add(
            _merge_incidents(existing, errors, timedelta(hours=gap_hours)), batch_no
        )

    lines = parse_lines(read_stream(spark, data_dir, "run_logs"))
    errors = lines.filter("log_level = 'ERROR'").selectExpr(
        "log_id",
        "logged_at AS started_at",
        "logged_at AS ended_at",
        "1L AS errors",
        "message AS first_message",
        "line_no AS first_line_no",
    )
    process_available_batches(
        deduplicate_stream(errors, "log_id", "first_line_no"),
        update_incidents,
        output_dir,
    )
    return incidents_table.read().filter("errors > 0").drop("first_line_no")


def _merge_incidents(
    existing: DataFrame, errors: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new ``errors``, each a single-line incident, into their log's ``existing`` incidents.

    If an existing incident's start moves earlier, a tombstone row with 0 errors is also returned
    for its old key.
    """
    intervals = tag_rows(existing, is_new=False).unionByName(
        tag_rows(errors, is_new=True)
    )
    order = ["started_at", "first_line_no"]
    start = F.col("started_at")
    starts_incident = F.isnull("reach") | (start > F.col("reach") + F.lit(gap))
    running_aggs = {
        "reach": preceding_max("ended_at"),
        "opened_at": forward_fill(F.when(starts_incident, start)),
    }
    intervals = Groups.of(intervals, ["log_id"]).scan(order, running_aggs)
    first_error = F.min(F.struct(*order, "first_message")).alias("first")
    merged = intervals.groupBy("log_id", "opened_at").agg(
        first_error,
        F.max("ended_at").alias("ended_at"),
        F.sum("errors").alias("errors"),
        F.bool_or("is_new").alias("is_new"),
    )
    superseded = intervals.filter(~F.col("is_new") & (start > F.col("opened_at")))
    return union_by_name(
        [
            merged.filter("is_new").select("log_id", "first.*", "ended_at", "errors"),
            superseded.selectExpr("log_id", "started_at", "0L AS errors"),
        ]
    )
