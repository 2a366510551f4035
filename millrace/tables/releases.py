"""Publish output folders atomically as versioned releases."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.errors import SourceError
from millrace.storage import files
from millrace.storage.journal import Journal


@dataclass(frozen=True)
class Release:
    """A published folder and the metadata recorded by the job that built it."""

    folder: str
    facts: dict


class ReleaseStore:
    """Versioned releases of an output, where the most recently published one is current.

    A release is written to a draft folder and committed atomically with one journal entry. Until
    then, readers see the complete previous release, even if the job fails partway through.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._journal = Journal(spark, files.join(folder, "_releases"))

    def new_draft(self) -> str:
        """Return a unique folder path for staging the next release."""
        return files.join(self.folder, "drafts", uuid.uuid4().hex)

    def publish(self, draft_folder: str, metadata: dict | None = None) -> Release:
        """Move ``draft_folder`` into the store and commit it as the current release.

        The folder must be on the same file system as the store.
        """
        name = f"release-{self._journal.size() + 1:06d}-{uuid.uuid4().hex[:8]}"
        release = Release(files.join(self.folder, name), metadata or {})
        files.make_folder(self.spark, self.folder)
        files.move(self.spark, draft_folder, release.folder)
        self._journal.append({"name": name, "facts": release.facts})
        return release

    def current(self) -> Release | None:
        """Return the latest published release, or ``None`` if there is none."""
        entry = self._journal.last()
        return entry and Release(files.join(self.folder, entry["name"]), entry["facts"])

    def superseded(self) -> list[str]:
        """Return the superseded release folders that still exist, oldest first, for cleanup."""
        existing_names = set(files.list_names(self.spark, self.folder))
        superseded_names = [entry["name"] for entry in self._journal.entries()[:-1]]
        return [
            files.join(self.folder, name)
            for name in superseded_names
            if name in existing_names
        ]


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Atomically replace the schema and data at ``folder`` with ``df`` and return the new table."""
    releases = ReleaseStore(df.sparkSession, folder)
    draft_folder = releases.new_draft()
    df.write.parquet(draft_folder)
    releases.publish(draft_folder, {"schema": df.schema.jsonValue()})
    return read_current(df.sparkSession, folder)


def read_current(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest table version that :func:`replace_table` committed at ``folder``."""
    release = ReleaseStore(spark, folder).current()
    if release is None:
        raise SourceError(f"there is no table at {folder}")
    return spark.read.schema(StructType.fromJson(release.facts["schema"])).parquet(
        release.folder
    )
