"""File operations on any Hadoop-compatible file system (local, HDFS, object stores).

These helpers handle paths and small metadata files. Table data always goes through Spark.
"""

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import SparkSession

from millrace.errors import UnsafeOverwriteError

# Prefixes of the files Spark writes to an output folder; checksum files add a leading dot.
_EXPORT_PREFIXES = ("part-", "_SUCCESS", "_temporary")

# Hidden sibling folder that archives previous versions of a replaced folder.
SUPERSEDED_DIR = ".superseded"


def join(folder: str, *names: str) -> str:
    """Append ``names`` to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def to_literal_path(uri: str) -> str:
    """Decode an ``inputFiles`` URI and escape glob characters so it matches only that file."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_head_bytes(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read the first ``size`` bytes of a file, decompressing it based on its extension."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
        hadoop_path
    )
    stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    try:
        return bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(size)
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def archive_folder(spark: SparkSession, folder: str) -> None:
    """Move ``folder`` into a hidden archive folder that readers ignore."""
    _, hadoop_path = _resolve_hadoop_path(spark, folder)
    archive_dir = join(hadoop_path.getParent().toString() or ".", SUPERSEDED_DIR)
    make_folder(spark, archive_dir)
    move(
        spark, folder, join(archive_dir, f"{hadoop_path.getName()}-{uuid.uuid4().hex}")
    )


def replace_export(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> None:
    """Replace the export in ``folder`` using ``write(path)``, which appends part files to ``path``.

    Any previous export stays in place until the new one is fully staged, and is then archived.
    Raises :class:`UnsafeOverwriteError` if ``folder`` contains anything other than an export.
    """
    names = list_names(spark, folder)
    if unexpected := [
        name for name in names if not name.lstrip(".").startswith(_EXPORT_PREFIXES)
    ]:
        raise UnsafeOverwriteError(
            f"{folder} holds {unexpected[0]!r}, which is not part of an export"
        )
    if not names:
        write(folder)
        return
    _, hadoop_path = _resolve_hadoop_path(spark, folder)
    staging_dir = join(
        hadoop_path.getParent().toString() or ".", f".draft-{uuid.uuid4().hex}"
    )
    write(staging_dir)
    archive_folder(spark, folder)
    move(spark, staging_dir, folder)


class OwnedFolders:
    """Tracks the folders created by the current run and restricts deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __contains__(self, folder: str) -> bool:
        return folder in self._folders

    def add(self, folder: str) -> None:
        """Track a folder that this run has just created."""
        self._folders.append(folder)

    def remove(self, folder: str) -> None:
        """Delete a tracked folder. Raises ``ValueError`` for any other path."""
        self._folders.remove(folder)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
        fs.delete(hadoop_path, True)

    def keep_newest(self, count: int) -> None:
        """Delete all tracked folders except the ``count`` most recently added."""
        for folder in self._folders[: max(len(self._folders) - count, 0)]:
            self.remove(folder)


def make_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
