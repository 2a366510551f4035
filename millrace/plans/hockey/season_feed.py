"""Load one season's fetched batches into a production table via CSV export and staging."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import named
from millrace.functions.times import parse_batch_stamp, timestamp_ntz_literal
from millrace.operators.cleaning import tag_rows, union_by_name
from millrace.operators.duplicates import latest_per_key
from millrace.plans.hockey import warehouse
from millrace.sources.csv_files import read_csv, write_csv
from millrace.storage import files
from millrace.storage.journal import Journal

# Internal columns added by staging and production.
METADATA_COLUMNS = ("batch_id", "expires_at", "run_at", "feed", "_turn")


class SeasonFeed:
    """Loader that upserts one ``feed`` (a season and game type) into the production ``table``.

    ``key`` lists the date, game and player columns. A batch overwrites the columns in its schema,
    or all columns if ``whole_rows`` is set. The result is always equivalent to merging the current
    version of every batch exactly once, in order. To support this, rows record their feed and
    batch ID, and exports are retained for replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse_dir: str,
        table: str,
        feed: str,
        key: Sequence[str],
        whole_rows: bool,
    ):
        self.spark = spark
        self.feed = feed
        self.key = list(key)
        self.whole_rows = whole_rows
        name = f"{table}_{feed}"
        self.production = warehouse.production_table(
            spark, warehouse_dir, table, *key[:2]
        )
        self.staging = warehouse.staging_table(spark, warehouse_dir, name, coarse=True)
        self.merged = warehouse.merged_batches(spark, warehouse_dir, name)
        self._export_prefix = files.join(warehouse_dir, "exports", name)
        self._exported = Journal(spark, files.join(warehouse_dir, "exported", name))

    def load(self, batches: Mapping[str, DataFrame]) -> None:
        """Export and stage each batch, then merge all in one pass. Keys must be unique per batch."""
        previous_exports = self._export_schemas()
        for batch_id, df in batches.items():
            self.production.declare(df.schema)
            write_csv(df, f"{self._export_prefix}_{batch_id}", keep_empty=True)
        self._exported.append(
            {batch_id: df.schema.jsonValue() for batch_id, df in batches.items()}
        )
        self.production.declare("batch_id string, feed string")

        schemas = {batch_id: df.schema for batch_id, df in batches.items()}
        self.staging.stage(self._read_exports(schemas), "run_at", batches)
        self.staging.report(batches)
        staged = self.staging.read(batches)
        if self._only_adds(staged, schemas, previous_exports):
            self.production.rewrite(
                staged, lambda existing: self._fold(existing, staged, schemas)
            )
        else:
            self._rebuild(dict(previous_exports) | schemas)
        self.staging.purge(now=parse_batch_stamp(max(batches)))

    def _export_schemas(self) -> list[tuple[str, StructType]]:
        """Return the batch ID and schema of every export, with each batch's latest export last."""
        exports = [
            export for entry in self._exported.entries() for export in entry.items()
        ]
        return [(batch_id, StructType.fromJson(schema)) for batch_id, schema in exports]

    def _read_exports(self, schemas: Mapping[str, StructType]) -> DataFrame:
        return union_by_name(
            tag_rows(
                read_csv(
                    self.spark,
                    f"{self._export_prefix}_{batch_id}",
                    schema,
                    keep_empty=True,
                ),
                batch_id=batch_id,
                run_at=timestamp_ntz_literal(parse_batch_stamp(batch_id)),
            )
            for batch_id, schema in schemas.items()
        )

    def _only_adds(
        self,
        staged: DataFrame,
        schemas: Mapping[str, StructType],
        previous_exports: Sequence[tuple[str, StructType]],
    ) -> bool:
        """Return whether the batches can be merged incrementally.

        They must be the latest batches and overwrite everything their previous versions wrote.
        """
        overlapping_exports = [
            (batch_id, schema)
            for batch_id, schema in previous_exports
            if batch_id >= min(schemas)
        ]
        if not overlapping_exports:
            return True
        common_columns = set.intersection(
            *(set(schema.names) for schema in schemas.values())
        )
        if not all(
            batch_id in schemas and common_columns.issuperset(old_schema.names)
            for batch_id, old_schema in overlapping_exports
        ):
            return False
        previous_rows = self._own_rows().filter(F.col("batch_id").isin(*schemas))
        return previous_rows.join(staged, self.key, "anti").isEmpty()

    def _rebuild(self, schemas: Mapping[str, StructType]) -> None:
        """Delete this feed's rows from production and replay all its exports."""
        exports = self._read_exports(schemas)
        date_column = self.key[0]
        self.production.rewrite(
            exports.select(date_column).union(self._own_rows().select(date_column)),
            lambda existing: self._fold(
                existing.filter(F.col("feed") != self.feed), exports, schemas
            ),
        )

    def _own_rows(self) -> DataFrame:
        return self.production.read().filter(F.col("feed") == self.feed)

    def _fold(
        self, existing: DataFrame, updates: DataFrame, schemas: Mapping[str, StructType]
    ) -> DataFrame:
        """Upsert ``updates`` into ``existing`` by key.

        Each column takes its value from the latest batch that writes it, or keeps its existing
        value if none does.
        """
        updates = tag_rows(
            updates.drop("run_at", "expires_at"),
            feed=self.feed,
            _turn=F.col("batch_id"),
        )
        combined = union_by_name([tag_rows(existing, _turn=""), updates])
        columns_by_skipped_batches = {}
        for name in (name for name in existing.columns if name not in self.key):
            always_overwrite = self.whole_rows or name in METADATA_COLUMNS
            skipped_batches = [
                batch_id
                for batch_id, schema in schemas.items()
                if name not in schema.names
            ]
            columns_by_skipped_batches.setdefault(
                () if always_overwrite else tuple(skipped_batches), []
            ).append(named(name))
        if len(columns_by_skipped_batches) == 1:
            return latest_per_key(combined, self.key, ["_turn"]).drop("_turn")
        merge_order = F.col("_turn")
        aggregates = [
            F.max_by(
                F.struct(*columns),
                F.when(~merge_order.isin(*skipped_batches), merge_order),
            ).alias(f"_{index}")
            for index, (skipped_batches, columns) in enumerate(
                columns_by_skipped_batches.items()
            )
        ]
        merged = combined.groupBy(*self.key).agg(*aggregates)
        return merged.select(
            *self.key, *[f"_{index}.*" for index in range(len(aggregates))]
        )
