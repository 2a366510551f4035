"""Shared scratch storage and helpers to materialize, checkpoint and cache DataFrames.

All scratch data is stored under ``spark.checkpoint.dir``, so it is accessible to every executor
and survives executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.errors import MillraceError
from millrace.session import is_local
from millrace.storage import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(sc.master):
        raise MillraceError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return files.join(
        get_shared_folder(spark), "millrace", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a temporary Parquet table that lasts until the application exits.

    Downstream steps benefit from column pruning and accurate size statistics for join planning.
    """
    return _write_temporary(
        rows, new_scratch_path(rows.sparkSession, "intermediate"), partition_by
    )


class IterationState:
    """Materialized state of an iterative job. Only the latest iteration's table is retained."""

    def __init__(self, spark: SparkSession):
        self._folders = files.OwnedFolders(spark)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` like :func:`materialize`, then delete the previous iteration's table."""
        folder = new_scratch_path(rows.sparkSession, "pass")
        materialized = _write_temporary(rows, folder)
        self._folders.add(folder)
        self._folders.keep_newest(1)
        return materialized


def _write_temporary(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    files.make_temporary_folder(spark, folder)
    rows.write.parquet(folder, mode="append", partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage; cheaper than a table for narrow rows."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed.

    Spark does not split skewed partitions in the final stage of a cached plan, so use
    :func:`materialize` for joins that may be skewed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
