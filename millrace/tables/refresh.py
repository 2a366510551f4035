"""Rebuild an output only when its source has changed."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import SourceError
from millrace.operators.cleaning import union_with_source
from millrace.storage import files
from millrace.storage.journal import Journal
from millrace.tables.releases import ReleaseStore

log = logging.getLogger(__name__)

# An installation is at version 1 before its first run.
FIRST_VERSION = 2


def compute_content_fingerprint(tables: Mapping[str, DataFrame]) -> str:
    """Return an order-independent fingerprint (row count and checksum) of the named tables."""
    row_json = F.to_json(F.struct("*")).alias("row")
    rows = union_with_source(
        {name: table.select(row_json) for name, table in tables.items()}, "source"
    )
    checksum_expr = F.sum(F.xxhash64("source", "row").cast("decimal(38,0)"))
    [(row_count, checksum)] = rows.agg(F.count("*"), checksum_expr).collect()
    return f"{row_count}:{checksum}"


def compute_file_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Fingerprint the path, size and modification time of every data file without reading it.

    Fingerprints are compared for equality, so replacing a file with an older one also counts
    as a change.
    """
    for path in paths:
        if not files.exists(spark, path):
            raise SourceError(f"there is nothing at {path}")
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    file_metadata = listing.select(
        "path", "length", F.unix_millis("modificationTime").alias("modified")
    )
    return compute_content_fingerprint({"files": file_metadata})


class Refresher:
    """Run versioned refreshes, using only persisted state to decide whether to rebuild or skip.

    The source fingerprint is published atomically with the output built from it. A change counts
    as processed exactly when its output is committed, so the next run recovers from an
    interrupted one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.releases = ReleaseStore(spark, folder)
        self._starts = Journal(spark, files.join(folder, "_starts"))
        self._ledger = Journal(spark, files.join(folder, "ledger"))

    def run(
        self, fingerprint_fn: Callable[[], str], build_fn: Callable[[str, int], dict]
    ) -> str:
        """Run a refresh and return ``rebuilt`` or ``skipped``. Failures are recorded and re-raised.

        ``build_fn(folder, version)`` writes the output and returns metrics for the run history.
        """
        version = self._start()
        log.info("Version %d: run started", version)
        try:
            source_fingerprint = fingerprint_fn()
            current_release = self.releases.current()
            if (
                current_release is not None
                and current_release.facts.get("fingerprint") == source_fingerprint
            ):
                log.info("Version %d: source unchanged", version)
                return self._finish(version, "skipped")
            log.info("Version %d: source changed", version)
            draft_folder = self.releases.new_draft()
            metadata = {
                "version": version,
                "fingerprint": source_fingerprint,
                "output": build_fn(draft_folder, version),
            }
            self.releases.publish(draft_folder, metadata)
        except Exception as error:
            log.error("Version %d: run failed: %s", version, error)
            self._finish(version, "failed")
            raise
        log.info("Version %d: export finished", version)
        return self._finish(version, "rebuilt")

    def ledger(self, metrics_schema: str) -> DataFrame:
        """Return each run's ``version``, ``outcome`` and the output metrics as of that run."""
        runs = self._ledger.as_table(
            f"version bigint, outcome string, output struct<{metrics_schema}>"
        )
        return runs.select("version", "outcome", "output.*")

    def _start(self) -> int:
        """Backfill the history entry of an interrupted run, if any, and allocate the next version."""
        last_started = self._starts.last()
        last_finished = self._ledger.last()
        if last_started and (
            not last_finished or last_finished["version"] < last_started["version"]
        ):
            current_release = self.releases.current()
            is_committed = (
                current_release is not None
                and current_release.facts.get("version") == last_started["version"]
            )
            self._finish(
                last_started["version"], "rebuilt" if is_committed else "failed"
            )
        version = last_started["version"] + 1 if last_started else FIRST_VERSION
        self._starts.append({"version": version})
        return version

    def _finish(self, version: int, outcome: str) -> str:
        current_release = self.releases.current()
        metrics = current_release.facts.get("output") if current_release else None
        self._ledger.append({"version": version, "outcome": outcome, "output": metrics})
        return outcome
