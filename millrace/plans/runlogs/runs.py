"""Per-run reports derived from logs: events, status, metrics and failure recovery.

Log sizes can be heavily skewed across installations, so all ordered operations within a log use
:class:`millrace.operators.ordered.Groups`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.measures import total
from millrace.functions.times import seconds_between
from millrace.operators.aggregates import first_non_null, last_non_null
from millrace.operators.ordered import (
    Groups,
    next_non_null,
    forward_fill,
    previous,
    reverse_running_sum,
)
from millrace.plans.runlogs.lines import parse_lines, read_logs
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.tables.loading import replace_into
from millrace.tables.stored import SnapshotTable

_RUN_KEY = ("log_id", "version")


def _read_parsed_logs(spark: SparkSession, data_dir: str) -> Groups:
    """Read, deduplicate and parse log lines, grouped by installation."""
    logs = Groups.of(read_logs(spark, data_dir), ["log_id"])
    return logs.transform(lambda lines: parse_lines(lines.distinct()))


def parse_run_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per log event, with its continuation lines in ``detail``."""
    is_event = F.col("logged_at").isNotNull()
    scan_columns = {"event_line": forward_fill(F.when(is_event, F.col("line_no")))}
    lines = _read_parsed_logs(spark, data_dir).scan(["line_no"], scan_columns)

    event = F.struct(
        "logged_at", "log_level", "version", F.col("text").alias("message")
    )
    events = lines.groupBy("log_id", "event_line").agg(
        F.first(F.when(is_event, event), ignorenulls=True).alias("event"),
        F.sort_array(
            F.collect_list(F.when(~is_event, F.struct("line_no", "line")))
        ).alias("extra"),
    )
    extra_line_count = F.size("extra").cast("long")
    return events.dropna(subset=["event_line"]).select(
        "log_id",
        F.col("event_line").alias("line_no"),
        "event.*",
        extra_line_count.alias("extra_lines"),
        F.when(extra_line_count > 0, F.array_join("extra.line", "\n")).alias("detail"),
    )


def run_status_from_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the status of each run. A run passes if it logged no ERROR lines.

    Lines without a version are assigned to a run by forward-filling the version.
    """
    level = F.col("log_level")
    error = F.when(level == "ERROR", F.col("message")).alias("error")
    return (
        _read_parsed_logs(spark, data_dir)
        .transform(
            lambda lines: lines.select(*_RUN_KEY, "line_no", "logged_at", level, error)
        )
        .scan(["line_no"], {"version": forward_fill("version")})
        .dropna(subset=["logged_at", "version"])
        .groupBy(*_RUN_KEY)
        .agg(
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            F.count("*").alias("line_count"),
            F.count_if(level == "WARNING").alias("warnings"),
            F.count("error").alias("errors"),
            first_non_null("error", ["line_no"]).alias("first_error"),
            (F.count("error") == 0).alias("passed"),
        )
    )


def _extract_run_fields(lines: DataFrame) -> DataFrame:
    """Extract outcome flags and metrics from parsed lines with a version, dropping the text."""

    def extract_number_after(label_pattern: str) -> Column:
        digits = F.regexp_extract("text", rf"\A{label_pattern}: ([0-9]{{1,18}})\z", 1)
        return F.nullif(digits, F.lit("")).cast("long")

    versioned = lines.filter(F.col("version").isNotNull())
    return versioned.select(
        *_RUN_KEY,
        "line_no",
        "logged_at",
        (F.col("log_level") == "ERROR").alias("failed"),
        (F.col("text") == "export finished").alias("rebuilt"),
        (F.col("text") == "source unchanged").alias("skipped"),
        extract_number_after("duplicates in [^ ]+").alias("duplicates"),
        extract_number_after("rows before join").alias("rows_before"),
        extract_number_after("rows after join").alias("rows_after"),
    )


def _aggregate_runs(lines: DataFrame) -> DataFrame:
    """Aggregate to one row per run. Only ``duplicates`` is affected by duplicate input lines."""
    outcomes = [
        F.when(F.bool_or(name), name) for name in ("failed", "rebuilt", "skipped")
    ]
    return (
        _extract_run_fields(lines)
        .groupBy(*_RUN_KEY)
        .agg(
            F.coalesce(*outcomes, F.lit("incomplete")).alias("outcome"),
            F.min("logged_at").alias("started_at"),
            total("duplicates").alias("duplicates"),
            last_non_null("rows_before", ["line_no"]).alias("rows_before"),
            last_non_null("rows_after", ["line_no"]).alias("rows_after"),
        )
    )


def run_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each run's outcome, duplicate count, row counts and row growth into the run ledger.

    Existing rows for the same run are replaced, so the job is idempotent.
    """
    rebuild = F.when(F.col("outcome") == "rebuilt", F.struct("rows_after"))
    scan_columns = {"earlier": previous(rebuild)}
    runs = (
        _read_parsed_logs(spark, data_dir)
        .transform(_aggregate_runs)
        .scan(["version"], scan_columns)
    )
    row_growth = rebuild["rows_after"] - F.col("earlier.rows_after")
    entries = runs.withColumn("row_growth", row_growth).drop("started_at", "earlier")

    output_dir = output_dir or new_scratch_path(spark, "run-ledger")
    ledger = SnapshotTable(spark, files.join(output_dir, "run_ledger"))
    replace_into(ledger, entries, _RUN_KEY, known_unique=True)
    return ledger.read()


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failed run's next rebuild, time to recovery and count of skipped runs in between.

    A skipped run after a failure indicates that a change was marked as processed prematurely.
    """
    logs = read_logs(spark, data_dir)
    outcome = F.col("outcome")
    rebuild = F.when(
        outcome == "rebuilt", F.struct("version", "started_at", "skips_ahead")
    )
    scan_columns = {
        "skips_ahead": reverse_running_sum((outcome == "skipped").cast("long")),
        "repair": next_non_null(rebuild),
    }
    runs = Groups.of(
        _aggregate_runs(parse_lines(logs)), ["log_id"], sized_like=logs
    ).scan(["version"], scan_columns)
    return runs.filter(outcome == "failed").select(
        *_RUN_KEY,
        F.col("started_at").alias("failed_at"),
        F.col("repair.version").alias("recovered_version"),
        seconds_between("started_at", "repair.started_at").alias("recovery_seconds"),
        F.expr("skips_ahead - coalesce(repair.skips_ahead, 0)").alias("skipped_runs"),
    )
