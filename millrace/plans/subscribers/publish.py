"""Write-audit-publish for the mart: promote a build to production only if all checks pass."""

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import AuditFailedError
from millrace.operators.cleaning import union_with_source, tag_rows, union_by_name
from millrace.operators.quality import check_no_nulls, check_row_count
from millrace.plans.subscribers import mart
from millrace.plans.subscribers.source import read_source
from millrace.storage import files
from millrace.storage.scratch import new_scratch_path
from millrace.tables.publishing import audit_and_publish
from millrace.tables.releases import ReleaseStore

log = logging.getLogger(__name__)


def publish_subscribers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    student_table: str = "students",
    candidate_id: str | None = None,
) -> DataFrame:
    """Build a candidate in staging, audit its files, promote it and return the published table.

    A failed check raises :class:`AuditFailedError` and leaves production unchanged.
    Audit results are written to ``audits/<candidate_id>`` in either case.
    """
    candidate_id = candidate_id or uuid.uuid4().hex
    staging_dir = files.join(output_dir, "staging", candidate_id)
    report = mart.write_mart(read_source(spark, data_dir, student_table), staging_dir)
    report.log()

    mart_df, unreadable_df, rejected_df = (
        spark.read.parquet(files.join(staging_dir, name))
        for name in (mart.TABLE, mart.UNREADABLE_CONTACTS_TABLE, mart.REJECTED_TABLE)
    )
    checks = [
        check_row_count(mart_df, report.rows_before_join),
        check_no_nulls(mart_df),
        check_row_count(unreadable_df, 0, name="contact_json"),
        check_row_count(rejected_df, 0, name="numeric_text"),
    ]
    production_store = ReleaseStore(spark, _production_folder(output_dir))
    audit_and_publish(
        production_store,
        staging_dir,
        union_by_name(checks),
        _audit_folder(output_dir, candidate_id),
    )
    return mart.read_published(spark, production_store.folder)


def subscriber_audit_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    student_tables: Sequence[str] = ("students_prior", "students"),
) -> DataFrame:
    """Try to publish each snapshot in order, and report its check results and publish status."""
    output_dir = output_dir or new_scratch_path(spark, "subscriber-publication")
    reports = {}
    for student_table in student_tables:
        candidate_id, published = uuid.uuid4().hex, True
        try:
            production_df = publish_subscribers(
                spark, data_dir, output_dir, student_table, candidate_id
            )
        except AuditFailedError as exc:
            log.error("%s", exc)
            production_df = mart.read_published(spark, _production_folder(output_dir))
            published = False
        reports[student_table] = tag_rows(
            spark.read.parquet(_audit_folder(output_dir, candidate_id)),
            published=published,
            production_rows=F.lit(
                0 if production_df is None else production_df.count()
            ).cast("long"),
        )
    return union_with_source(reports, "source_table")


def _production_folder(output_dir: str) -> str:
    return files.join(output_dir, "production")


def _audit_folder(output_dir: str, candidate_id: str) -> str:
    return files.join(output_dir, "audits", candidate_id)
