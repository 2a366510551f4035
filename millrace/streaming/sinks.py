"""Idempotent streaming sinks: writes are incremental, and replaying a batch changes nothing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.operators.cleaning import tag_rows
from millrace.operators.duplicates import latest_per_key
from millrace.operators.joins import semi_join
from millrace.sources.parquet import store
from millrace.storage import files
from millrace.tables.stored import PartitionedTable

_SPANS_PER_MERGE = 8


class BatchLog(PartitionedTable):
    """An append-only table with one partition per ``batch_no``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, partition_by="batch_no")

    def add(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch, overwriting any earlier attempt, and return the stored rows."""
        self.declare(tag_rows(rows, batch_no=F.lit(0).cast("long")).schema)
        return store(rows, files.join(self.folder, f"batch_no={batch_no}"))


class ChangeLog:
    """A merge-on-read table with non-null ``keys``.

    Batches append their changed rows, and reads return the latest row per key. Each partition
    holds a span (an inclusive range) of batches. Tiered compaction merges eight batches into one
    span, eight of those into a larger one, and so on, which keeps both the partition count and
    write amplification low.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._table = PartitionedTable(
            spark, folder, "batches", cluster_by=keys, coarse=True
        )

    def declare(self, schema: StructType | str) -> None:
        """Create the table if it does not exist, or add any missing columns."""
        self._table.declare(schema)
        self._table.declare("batch_no bigint, batches string")

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._standing(self._read_spans(self._spans()))

    def before(self, batch_no: int, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest rows written before ``batch_no`` that match ``lookup_keys``.

        ``lookup_keys`` may contain a subset of the key columns.
        """
        rows = self._read_spans([span for span in self._spans() if span[1] < batch_no])
        # IDs increase over time, so min/max filters let Parquet skip most old files.
        key_ranges = lookup_keys.agg(
            *[F.array(F.min(key), F.max(key)) for key in lookup_keys.columns]
        ).first()
        for key, (low, high) in zip(lookup_keys.columns, key_ranges):
            rows = rows.filter(F.col(key).between(low, high))
        return self._standing(semi_join(rows, lookup_keys, lookup_keys.columns))

    def add(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Write a batch's changed rows, which must be unique by key, and return the stored rows."""
        self._write_span(
            tag_rows(rows, batch_no=F.lit(batch_no).cast("long")), (batch_no, batch_no)
        )
        self._merge_spans(batch_no)
        return self._read_spans([(batch_no, batch_no)]).select(*rows.columns)

    def _standing(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.keys, ["batch_no"]).drop("batch_no")

    def _spans(self) -> list[tuple[int, int]]:
        """Return the first and last batch of each partition not superseded by compaction."""
        stored_spans = [
            tuple(map(int, name.split("-"))) for name in self._table.partitions()
        ]
        active_spans = []
        for first, last in sorted(stored_spans, key=lambda span: (span[0], -span[1])):
            if not active_spans or first > active_spans[-1][1]:
                active_spans.append((first, last))
        return active_spans

    def _read_spans(self, spans: list[tuple[int, int]]) -> DataFrame:
        return self._table.read(map(_format_batch_range, spans)).drop("batches")

    def _write_span(self, rows: DataFrame, span: tuple[int, int]) -> None:
        self._table.replace_partitions(
            tag_rows(rows, batches=_format_batch_range(span)),
            [_format_batch_range(span)],
        )

    def _merge_spans(self, batch_no: int) -> None:
        """Compact earlier batches when due, excluding ``batch_no`` as it may still be replayed."""
        span_length = 1
        while batch_no and batch_no % (span_length * _SPANS_PER_MERGE) == 0:
            span_length *= _SPANS_PER_MERGE
        spans = [
            span
            for span in self._spans()
            if batch_no - span_length <= span[0] < batch_no
        ]
        if len(spans) > 1:
            compacted = latest_per_key(self._read_spans(spans), self.keys, ["batch_no"])
            self._write_span(compacted, (batch_no - span_length, batch_no - 1))
            self._table.drop_own_partitions(map(_format_batch_range, spans))


def _format_batch_range(span: tuple[int, int]) -> str:
    return "{}-{}".format(*span)


class CorrectionLog(ChangeLog):
    """A :class:`ChangeLog` that keeps the latest record per key, as ranked by ``order``."""

    def __init__(
        self, records: DataFrame, folder: str, keys: Sequence[str], order: Sequence[str]
    ):
        """Open or create the log using the schema of the ``records`` stream."""
        super().__init__(records.sparkSession, folder, keys)
        value_columns = [
            column for column in records.columns if column not in [*keys, *order]
        ]
        self._version = F.struct(*order, *value_columns)
        self.declare(tag_rows(records, replaced=self._version).schema)

    def accept(self, batch: DataFrame, batch_no: int) -> DataFrame:
        """Upsert ``batch``, ignoring stale versions, and return the inserted or updated rows.

        The ``replaced`` column holds the previous version as a struct, or null for a new key.
        """
        existing = self.before(batch_no, batch.select(*self.keys)).drop("replaced")
        candidates = tag_rows(batch, _stored=False).unionByName(
            tag_rows(existing, _stored=True)
        )
        latest_versions = candidates.groupBy(*self.keys).agg(
            F.max(self._version).alias("_standing"),
            F.max(F.when(F.col("_stored"), self._version)).alias("replaced"),
        )
        changes = latest_versions.filter("_standing IS DISTINCT FROM replaced")
        return self.add(changes.select(*self.keys, "_standing.*", "replaced"), batch_no)


def add_to_totals(
    totals_table: ChangeLog, deltas: DataFrame, batch_no: int
) -> DataFrame:
    """Add the non-key columns of ``deltas`` to each key's totals and return the updated rows."""
    previous_totals = totals_table.before(batch_no, deltas.select(*totals_table.keys))
    sums = [
        F.sum(name).alias(name)
        for name in deltas.columns
        if name not in totals_table.keys
    ]
    return totals_table.add(
        deltas.unionByName(previous_totals).groupBy(*totals_table.keys).agg(*sums),
        batch_no,
    )
