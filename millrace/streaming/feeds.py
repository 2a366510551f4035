"""Read source tables as streams and process their available micro-batches."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import SourceError
from millrace.sources.parquet import table_path
from millrace.sources.schemas import SCHEMAS
from millrace.storage import files
from millrace.storage.scratch import cached
from millrace.streaming.sinks import ChangeLog

BatchHandler = Callable[[DataFrame, int], object]

# Trigger interval, e.g. "1 minute". If set, streams keep running instead of using availableNow.
INTERVAL_CONF_KEY = "spark.millrace.streamInterval"

# Each micro-batch reads all of a table's pending files, up to this many bytes.
BATCH_BYTES_CONF_KEY = "spark.millrace.streamBatchBytes"
_DEFAULT_BATCH_BYTES = 64 * 2**30

# By default, Spark ignores new files with a timestamp over a week older than the latest file seen.
_UNLIMITED_FILE_AGE = "36500d"

_NUM_SALT_BUCKETS = 256


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table as a stream with its declared schema.

    The table must be a folder that receives new rows as new files. A single file is rejected
    because rows appended to it would never be picked up.
    """
    folder = table_path(data_dir, name)
    if not files.is_folder(spark, folder):
        raise SourceError(
            f"a stream follows a folder of files, and {folder} is not one"
        )
    batch_bytes = spark.conf.get(BATCH_BYTES_CONF_KEY, str(_DEFAULT_BATCH_BYTES))
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(folder)


def deduplicate_stream(stream: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys`` over the lifetime of the stream, keeping only the keys in state.

    Streaming deduplication has no map-side combine. To limit skew, rows are first deduplicated
    within salt buckets, so a hot key sends at most one row per bucket to its final partition.
    """
    salted = stream.withColumn("_salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


def process_available_batches(
    stream: DataFrame,
    handler: BatchHandler,
    output_dir: str,
    output_mode: str = "append",
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each unprocessed micro-batch, then return.

    After a restart, the last batch may be replayed with the same ID and rows, so ``handler`` must
    be idempotent. Each batch is cached, so repeated reads do not recompute it.
    """
    spark = stream.sparkSession
    view_name = f"batch_{uuid.uuid4().hex}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE in their own session. A global temp view exposes the batch
        # to the caller's session, where AQE can split skewed joins and broadcast small tables.
        with cached(batch_df):
            batch_df.createOrReplaceGlobalTempView(view_name)
            try:
                handler(spark.table(f"global_temp.{view_name}"), batch_id)
            finally:
                spark.catalog.dropGlobalTempView(view_name)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", files.join(output_dir, "checkpoint"))
    interval = spark.conf.get(INTERVAL_CONF_KEY, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def upsert_stream_aggregates(
    change_log: ChangeLog, aggregation: DataFrame, output_dir: str
) -> None:
    """Run a streaming ``aggregation`` on available data, upserting each batch's changed groups."""
    change_log.declare(aggregation.schema)
    process_available_batches(aggregation, change_log.add, output_dir, "update")
