"""Parquet tables with a declared schema and additive schema evolution."""

import logging
import re
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.errors import SchemaConflictError, SourceError
from millrace.functions import named
from millrace.operators.cleaning import union_by_name
from millrace.operators.ordered import repartition_by_group_size, get_max_task_rows
from millrace.sources.literals import empty_table
from millrace.storage import files
from millrace.storage.journal import Journal
from millrace.tables.releases import ReleaseStore

log = logging.getLogger(__name__)

# Maps each stored type to the other types that can be upcast to it without loss.
_NARROWER_TYPES = {
    "smallint": {"tinyint"},
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
}
# Spark cannot hash types that contain a map or a variant.
_UNHASHABLE = re.compile(r"\b(map|variant)\b")
# Spark's name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The parent of the temporary folders that hold new partitions, and their commit marker file.
_INCOMING, _COMPLETE = "_incoming", "_COMPLETE"


class StoredTable(ABC):
    """A folder of Parquet files, read with the schema stored alongside them."""

    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._schemas = Journal(spark, files.join(folder, "_schema"))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._schemas.size() > 0

    def schema(self) -> StructType:
        """Return the table's current schema."""
        schema_json = self._schemas.last()
        if schema_json is None:
            raise SourceError(f"there is no table at {self.folder}")
        return StructType.fromJson(schema_json)

    def declare(self, schema: StructType | str) -> list[str]:
        """Create the table and its parent folders if absent; otherwise add any missing columns.

        Returns the names of the columns added to an existing table. They are appended to the
        schema and read as null in existing rows, which are not rewritten. Columns are never dropped
        or retyped: an incompatible type raises :class:`SchemaConflictError` and changes nothing.
        """
        incoming_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        if not self.exists():
            self._schemas.append(incoming_schema.jsonValue())
            log.info("created table %s", self.folder)
            return []
        current_schema = self.schema()
        stored_types = {
            field.name.lower(): field.dataType.simpleString()
            for field in current_schema
        }
        for field in incoming_schema:
            incoming_type = field.dataType.simpleString()
            stored_type = stored_types.get(field.name.lower())
            if stored_type and incoming_type not in {
                stored_type,
                "void",
                *_NARROWER_TYPES.get(stored_type, ()),
            }:
                raise SchemaConflictError(
                    f"{field.name} is {stored_type} in {self.folder}, not {incoming_type}"
                )
        new_columns = StructType(
            [
                field
                for field in incoming_schema
                if field.name.lower() not in stored_types
            ]
        )
        if new_columns.names:
            self._schemas.append(
                StructType(current_schema.fields + new_columns.fields).jsonValue()
            )
            log.info("added %s to %s", ", ".join(new_columns.names), self.folder)
        return new_columns.names

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table's current contents."""

    @abstractmethod
    def rewrite(
        self,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        in_ranges: bool = False,
    ) -> None:
        """Apply ``transform`` to the part of the table that ``batch_df`` can affect and overwrite it.

        A failed task or job leaves the table unchanged. Set ``in_ranges`` to skip a shuffle when
        the result is already range-partitioned by the partition column, one range per task.
        """


class PartitionedTable(StoredTable):
    """A table partitioned by ``partition_by``, with files sorted by ``cluster_by``.

    A rewrite reads and overwrites only the partitions affected by its batch. They are written to a
    temporary folder, committed with a marker file, and then moved into place. If a job is
    interrupted after the commit, readers see all of them and the next write finishes the move.
    Partitions written by an earlier run are archived rather than deleted.

    Rows are shuffled by partition before a write; otherwise every task would write a small file to
    every folder. Set ``coarse`` to skip that shuffle when writes span only a few partitions.
    A rewrite counts its rows first so that larger inputs use more tasks rather than larger tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str,
        cluster_by: Sequence[str] = (),
        coarse: bool = False,
    ):
        super().__init__(spark, folder)
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)
        self.coarse = coarse
        self._own_folders = files.OwnedFolders(spark)

    def partitions(self) -> dict[str | None, str]:
        """Return the folder of each stored partition, keyed by partition value as a string."""
        folders = self._partitions_in(self.folder)
        for temp_folder in self._complete_work():
            folders |= self._partitions_in(temp_folder)
        return folders

    def touched_by(self, batch_df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``batch_df`` as strings, one per output folder."""
        return list(self._sizes(batch_df))

    def read(self, partitions: Iterable[str | None] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        schema = self.schema()
        partition_folders = self.partitions()
        folders_by_parent = {}
        for value in (
            partition_folders
            if partitions is None
            else partition_folders.keys() & set(partitions)
        ):
            folders_by_parent.setdefault(
                partition_folders[value].rpartition("/")[0], []
            ).append(partition_folders[value])
        dfs = [
            self.spark.read.schema(schema).option("basePath", parent).parquet(*folders)
            for parent, folders in folders_by_parent.items()
        ]
        return union_by_name(dfs or [empty_table(self.spark, schema)]).to(schema)

    def append(self, df: DataFrame) -> list[str]:
        """Append ``df``, matching columns by name, and return the names of any new columns."""
        new_columns = self.declare(df.schema)
        self._move_complete_work()
        self._write(df, self.folder)
        return new_columns

    def replace_partitions(
        self,
        df: DataFrame,
        partitions_to_clear: Iterable[str | None] = (),
        in_ranges: bool = False,
    ) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        ``partitions_to_clear`` are overwritten even if ``df`` has no rows for them. All other
        partitions are left untouched. For ``in_ranges``, see :meth:`StoredTable.rewrite`.
        """
        self.declare(df.schema)
        temp_folder = files.join(self.folder, _INCOMING, uuid.uuid4().hex)
        self._own_folders.add(temp_folder)
        rows_written = self._write(df, temp_folder, in_ranges)
        self._move_complete_work()
        partition_folders = self.partitions()
        for value in (
            partition_folders.keys()
            & set(partitions_to_clear) - self._partitions_in(temp_folder).keys()
        ):
            files.make_folder(
                self.spark,
                files.join(temp_folder, partition_folders[value].rpartition("/")[2]),
            )
        files.write_text(self.spark, files.join(temp_folder, _COMPLETE), "")
        self._move_complete_work()
        self._own_folders.remove(temp_folder)
        return rows_written

    def rewrite(
        self,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        in_ranges: bool = False,
    ) -> None:
        has_partitions = bool(self.partitions())
        if self.coarse or in_ranges:
            affected_partitions = self.touched_by(batch_df) if has_partitions else []
            self.replace_partitions(
                transform(self.read(affected_partitions)),
                affected_partitions,
                in_ranges,
            )
            return
        row_counts = self._sizes(batch_df)
        affected_partitions = list(row_counts)
        existing_df = self.read(affected_partitions)
        if has_partitions:
            row_counts += self._sizes(existing_df)
        self._replace_in_bounded_tasks(
            transform(existing_df), affected_partitions, row_counts
        )

    def drop_own_partitions(self, partitions: Iterable[str | None]) -> list[str]:
        """Drop the given partitions if this instance wrote them, and return the skipped folders."""
        partition_folders = self.partitions()
        skipped_folders = []
        for folder in map(partition_folders.get, partitions):
            if folder in self._own_folders:
                self._own_folders.remove(folder)
            else:
                skipped_folders.append(folder)
        return skipped_folders

    def _partition_text(self) -> Column:
        return F.nullif(F.col(self.partition_by).cast("string"), F.lit(""))

    def _sizes(self, df: DataFrame) -> Counter[str | None]:
        """Count the rows of ``df`` per partition, keyed by partition value as a string."""
        counts_df = df.groupBy(self.partition_by).agg(F.count("*").alias("_rows"))
        row_counts = Counter()
        for value, count in counts_df.select(self._partition_text(), "_rows").collect():
            row_counts[value] += count
        return row_counts

    def _replace_in_bounded_tasks(
        self,
        df: DataFrame,
        partitions_to_clear: Iterable[str | None],
        max_row_counts: Counter[str | None],
        salt_columns: Sequence[Column] = (),
    ) -> int:
        """Run :meth:`replace_partitions`, sizing tasks from the per-partition ``max_row_counts``.

        Each task sorts everything it writes, so large partitions are split across tasks by row
        hash. ``salt_columns`` are included in the hash to spread duplicate rows.
        """
        if max_row_counts.total() <= get_max_task_rows(self.spark):
            return self.replace_partitions(df, partitions_to_clear)
        hash_columns = [
            named(name) for name, dtype in df.dtypes if not _UNHASHABLE.search(dtype)
        ]
        repartitioned_df = repartition_by_group_size(
            df,
            self._partition_text(),
            max_row_counts,
            F.xxhash64(*hash_columns, *salt_columns),
        )
        return self.replace_partitions(
            repartitioned_df, partitions_to_clear, in_ranges=True
        )

    def _partitions_in(self, parent: str) -> dict[str | None, str]:
        prefix, folders = f"{self.partition_by}=", {}
        for name in files.list_names(self.spark, parent):
            if name.startswith(prefix):
                value = unquote(name.removeprefix(prefix))
                folders[None if value == _NULL_PARTITION else value] = files.join(
                    parent, name
                )
        return folders

    def _complete_work(self) -> list[str]:
        incoming_folder = files.join(self.folder, _INCOMING)
        folders = [
            files.join(incoming_folder, name)
            for name in files.list_names(self.spark, incoming_folder)
        ]
        return [
            folder
            for folder in folders
            if files.exists(self.spark, files.join(folder, _COMPLETE))
        ]

    def _move_complete_work(self) -> None:
        for temp_folder in self._complete_work():
            for source in self._partitions_in(temp_folder).values():
                target = files.join(self.folder, source.rpartition("/")[2])
                if target in self._own_folders:
                    self._own_folders.remove(target)
                elif files.exists(self.spark, target):
                    files.archive_folder(self.spark, target)
                files.move(self.spark, source, target)
                if temp_folder in self._own_folders:
                    self._own_folders.add(target)

    def _write(self, df: DataFrame, folder: str, in_ranges: bool = False) -> int:
        output_df = df.to(self.schema())
        observation = Observation()
        if not (self.coarse or in_ranges):
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            output_df = output_df.hint("rebalance", self.partition_by)
        output_df = output_df.observe(observation, F.count("*").alias("rows"))
        output_df = output_df.sortWithinPartitions(self.partition_by, *self.cluster_by)
        output_df.write.parquet(folder, "append", self.partition_by)
        return observation.get["rows"]


class SnapshotTable(StoredTable):
    """A table that is overwritten atomically and in full, suited to dimensions and summaries.

    Of the snapshots it wrote, an instance retains the current one and the previous one, for
    in-flight readers. Snapshots from earlier runs are left untouched.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._releases = ReleaseStore(spark, folder)
        self._own_snapshots = files.OwnedFolders(spark)

    def read(self) -> DataFrame:
        schema = self.schema()
        release = self._releases.current()
        if release is None:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(release.folder)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.declare(df.schema)
        draft_folder = self._releases.new_draft()
        df.to(self.schema()).write.parquet(draft_folder)
        self._own_snapshots.add(self._releases.publish(draft_folder).folder)
        self._own_snapshots.keep_newest(2)

    def rewrite(
        self,
        batch_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        in_ranges: bool = False,
    ) -> None:
        self.replace(transform(self.read()))
