"""An append-only log of job activity, stored as sequentially numbered JSON files."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import files


@dataclass(frozen=True)
class Journal:
    """An ordered log of small entries. Concurrent writers are not supported.

    Appends are atomic: each entry is written to a hidden staging file and then renamed.
    """

    spark: SparkSession
    folder: str

    def append(self, entry: dict) -> None:
        """Append ``entry`` to the journal."""
        staging_path = files.join(self.folder, f"_draft-{uuid.uuid4().hex}")
        files.write_text(self.spark, staging_path, json.dumps(entry))
        files.move(
            self.spark,
            staging_path,
            files.join(self.folder, f"{self.size() + 1:010d}.json"),
        )

    def size(self) -> int:
        """Return the number of entries."""
        return len(self._names())

    def last(self) -> dict | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        names = self._names()
        return self._load(names[-1]) if names else None

    def entries(self) -> list[dict]:
        """Return all entries, oldest first."""
        return [self._load(name) for name in self._names()]

    def as_table(self, schema: str) -> DataFrame:
        """Read the entries as a DataFrame with the given schema."""
        return self.spark.read.schema(schema).json(self.folder)

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.folder)
            if name[0].isdigit()
        ]

    def _load(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, files.join(self.folder, name)))
