"""Audit staged data before publishing it to production (write-audit-publish)."""

import logging

from pyspark.sql import DataFrame

from millrace.errors import AuditFailedError
from millrace.sources.parquet import store
from millrace.storage import files
from millrace.tables.releases import Release, ReleaseStore

log = logging.getLogger(__name__)


def audit_and_publish(
    production: ReleaseStore, staged_folder: str, checks: DataFrame, results_folder: str
) -> Release:
    """Write the results of ``checks``, then publish ``staged_folder`` if all of them passed.

    Otherwise raise :class:`AuditFailedError`, leaving production unchanged and the staged data
    in place for inspection.
    """
    files.make_folder(production.spark, production.folder)
    failed_checks = store(checks, results_folder).filter("passed IS NOT TRUE").collect()
    if failed_checks:
        messages = [
            f"{c.check_name} is {c.observed}, not {c.expected}"
            for c in sorted(failed_checks)
        ]
        raise AuditFailedError(
            f"{staged_folder} was not published: {'; '.join(messages)}"
        )
    release = production.publish(staged_folder)
    log.info("published %s", release.folder)
    return release
