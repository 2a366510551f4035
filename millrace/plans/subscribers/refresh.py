"""Scheduled refresh: rebuild the mart when its source changes and record each run in a ledger."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.subscribers.mart import MartReport, write_mart
from millrace.plans.subscribers.source import (
    SubscriberSource,
    read_source,
    list_source_paths,
)
from millrace.tables.refresh import (
    Refresher,
    compute_content_fingerprint,
    compute_file_fingerprint,
)

_LEDGER_METRICS_SCHEMA = """
    duplicates map<string,bigint>, rows_before_join bigint, table_rows bigint, completed_rows bigint
"""


def refresh_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    compare_content: bool = False,
    write_release: Callable[[SubscriberSource, str], MartReport] = write_mart,
) -> DataFrame:
    """Run one versioned refresh and return the full run ledger.

    The mart is rebuilt if any source file's name, size or modification time has changed since the
    last completed rebuild. ``compare_content`` fingerprints the rows instead, for storage with
    unreliable modification times. ``write_release`` writes the new release; any extra outputs it
    adds are committed together with the mart.
    """

    def compute_fingerprint() -> str:
        if compare_content:
            return compute_content_fingerprint(read_source(spark, data_dir)._asdict())
        return compute_file_fingerprint(spark, list_source_paths(spark, data_dir))

    def build_release(folder: str, version: int) -> dict:
        report = write_release(read_source(spark, data_dir), folder)
        report.log(prefix=f"Version {version}: ")
        return asdict(report)

    Refresher(spark, output_dir).run(compute_fingerprint, build_release)
    return read_ledger(spark, output_dir)


def read_ledger(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row per run with its outcome, rebuild metrics and resulting row counts."""
    was_rebuilt = F.col("outcome") == "rebuilt"
    runs = Refresher(spark, output_dir).ledger(_LEDGER_METRICS_SCHEMA)
    return runs.select(
        "version",
        "outcome",
        F.when(was_rebuilt, F.col("duplicates")["students"]).alias(
            "student_duplicates"
        ),
        F.when(was_rebuilt, F.col("rows_before_join")).alias("rows_before_join"),
        "table_rows",
        "completed_rows",
    )
