"""Staging tables that retain each load as a timestamped batch for a few days."""

import logging
from collections import Counter
from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import ColumnOrName, as_column
from millrace.functions.times import (
    batch_stamp,
    parse_batch_stamp,
    timestamp_ntz_literal,
    whole_seconds,
)
from millrace.operators.duplicates import latest_per_key
from millrace.storage import files
from millrace.storage.journal import Journal
from millrace.tables.stored import PartitionedTable

log = logging.getLogger(__name__)

RETENTION = timedelta(days=5)


def expiration_time(time_col: ColumnOrName, retention: timedelta = RETENTION) -> Column:
    """Return the expiration time of the batch that ``time_col`` falls in."""
    return whole_seconds(time_col) + F.lit(retention)


def in_batches(time_col: str, batch_ids: Collection[str]) -> Column:
    """Return a predicate matching ``time_col`` to the given batches. It lets Spark skip older files."""
    if not batch_ids:
        return F.lit(False)
    pushdown_filter = F.col(time_col) >= timestamp_ntz_literal(
        parse_batch_stamp(min(batch_ids))
    )
    return pushdown_filter & batch_stamp(time_col).isin(*batch_ids)


def _count_rows_by_batch(df: DataFrame, time_col: ColumnOrName) -> Counter[str | None]:
    counts_by_time = df.groupBy(as_column(time_col).alias("time")).count()
    return Counter(
        dict(counts_by_time.groupBy(batch_stamp("time")).sum("count").collect())
    )


class StagingTable(PartitionedTable):
    """A table partitioned by ``batch_id``, with each batch's expiration time in ``expires_at``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: timedelta = RETENTION,
        coarse: bool = False,
    ):
        super().__init__(spark, folder, partition_by="batch_id", coarse=coarse)
        self.retention = retention

    def stage(
        self,
        df: DataFrame,
        time_col: ColumnOrName,
        batch_ids: Collection[str] = (),
        source: DataFrame | None = None,
    ) -> int:
        """Write ``df`` as one batch per whole second of ``time_col`` and return the row count.

        Restaging a batch overwrites it, so reruns create no duplicates. The batches in
        ``batch_ids`` are overwritten even if ``df`` has no rows for them.

        Rows are counted per batch first to bound the size of the write tasks. If ``df`` only
        filters and converts the records of a Parquet table, pass those records as ``source``: they
        are cheaper to count, and their file row index lets even duplicates be spread across tasks.
        """
        batch_columns = {
            "batch_id": batch_stamp(time_col),
            "expires_at": expiration_time(time_col, self.retention),
        }
        staged_df = df.withColumns(batch_columns)
        if self.coarse:
            return self.replace_partitions(staged_df, batch_ids)
        row_counts = _count_rows_by_batch(df if source is None else source, time_col)
        salt_columns = [] if source is None else [F.col("_metadata.row_index")]
        return self._replace_in_bounded_tasks(
            staged_df, batch_ids, row_counts, salt_columns
        )

    def report(self, batch_ids: Collection[str]) -> None:
        """Log the row count of each given batch."""
        row_counts = dict(self.read(batch_ids).groupBy("batch_id").count().collect())
        for batch_id in batch_ids:
            log.info(
                "staged %d rows as %s in %s",
                row_counts.get(batch_id, 0),
                batch_id,
                self.folder,
            )

    def read_live(self, now: datetime) -> DataFrame:
        """Read the batches that have not expired as of ``now``."""
        return self.read().filter(F.col("expires_at") > timestamp_ntz_literal(now))

    def purge(self, now: datetime) -> list[str]:
        """Delete the batches staged by this instance that expire at or before ``now``.

        A job never deletes data written by an earlier run. The folders of those expired batches
        are logged and returned, to be removed by a storage lifecycle rule or an operator.
        """
        expired_ids = [
            batch_id
            for batch_id in self.partitions()
            if parse_batch_stamp(batch_id) + self.retention <= now
        ]
        skipped_folders = self.drop_own_partitions(expired_ids)
        for folder in skipped_folders:
            log.warning("%s has expired and can be removed", folder)
        return skipped_folders


class MergedBatches:
    """Tracks the batches merged into production so that an interrupted load can resume."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)

    def pending(self, df: DataFrame, time_col: str, *id_cols: str) -> dict[str, str]:
        """Return the checksum of each unmerged batch in ``df``, keyed by batch ID, oldest first.

        The checksum covers the ``id_cols`` of every row and is order-independent, so a merged
        batch becomes pending again if any row is added or removed.
        """
        hash_sums = df.groupBy(time_col).agg(
            F.sum(F.xxhash64(*id_cols).cast("decimal(38,0)")).alias("sum")
        )
        checksums = hash_sums.groupBy(batch_stamp(time_col).alias("key")).agg(
            F.sum("sum").cast("string")
        )
        if self._journal.size():
            journal_df = self._journal.as_table(
                "number bigint, batches map<string,string>"
            )
            merged_df = journal_df.select("number", F.explode("batches"))
            checksums = checksums.subtract(
                latest_per_key(merged_df, ["key"], ["number"]).drop("number")
            )
        return dict(sorted(checksums.collect()))

    def record(self, batches: dict[str, str]) -> None:
        """Mark ``batches`` as merged into production."""
        self._journal.append({"number": self._journal.size(), "batches": batches})


class ProcessedFileTracker:
    """Tracks processed source files so that later loads can skip them."""

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = Journal(spark, folder)

    def new_in(self, source: DataFrame) -> list[dict]:
        """Return the ``uri``, ``size`` and ``modified`` time of each new or changed file."""
        paths = [files.to_literal_path(uri) for uri in source.inputFiles()]
        if not paths:
            return []
        files_df = source.sparkSession.read.format("binaryFile").load(paths)
        metadata_df = files_df.selectExpr(
            "_metadata.file_path AS uri",
            "length AS size",
            "unix_millis(modificationTime) modified",
        )
        if self._journal.size():
            journal_df = self._journal.as_table(
                f"files array<{metadata_df.schema.simpleString()}>"
            )
            metadata_df = metadata_df.subtract(journal_df.select(F.inline("files")))
        return [row.asDict() for row in metadata_df.collect()]

    def record(self, file_metadata: list[dict]) -> None:
        """Mark the given files as fully loaded into production."""
        self._journal.append({"files": file_metadata})
