"""Fetch one payload per key from a remote service, with rate limiting."""

import logging
import math
import sys
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.joins import anti_join
from millrace.storage import files

log = logging.getLogger(__name__)

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[dict], tuple[int, str | None]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int64(),
        "payload": pa.string(),
        "error": pa.string(),
    }
)

# Payloads can be large, so emit them in small batches.
_RESPONSES_PER_BATCH = 500


def fetch_by_key(
    requests: DataFrame,
    keys: Sequence[str],
    fetch: Fetch,
    folder: str,
    requests_per_second: float = 5.0,
    workers: int = 10,
) -> DataFrame:
    """Send one request per distinct key and return the stored responses.

    Each response has the ``keys``, ``fetched_at`` (UTC), ``http_status``, ``payload`` and
    ``error``. ``fetch`` runs on the executors. It takes a request row as a dict and returns the
    HTTP status and body, or raises. Non-200 statuses and exceptions are recorded in that key's
    ``error`` column and do not affect other requests.

    Responses are persisted in ``folder``, so reading the result sends no requests and later calls
    fetch only the missing keys. A retried task fetches its keys again.

    The rate limit is split evenly across ``workers`` tasks, capped at the default parallelism.
    """
    if requests_per_second <= 0:
        raise ValueError("requests_per_second must be positive")
    spark = requests.sparkSession
    response_fields = from_arrow_schema(
        _RESPONSE_SCHEMA, prefer_timestamp_ntz=True
    ).fields
    schema = StructType([requests.schema[key] for key in keys] + response_fields)
    pending = requests.dropDuplicates(list(keys))
    if files.exists(spark, folder):
        existing_responses = spark.read.schema(schema).parquet(folder)
        pending = anti_join(pending, existing_responses, keys, match_nulls=True)

    workers = min(workers, spark.sparkContext.defaultParallelism)
    worker = _FetchWorker(list(keys), fetch, requests_per_second, workers)
    metrics = Observation()
    responses = pending.repartition(workers).mapInArrow(worker.answer, schema)
    responses = responses.observe(
        metrics, F.count("*").alias("keys"), F.count("error").alias("failed")
    )
    responses.write.mode("append").parquet(folder)
    log.info("asked for %(keys)d keys, of which %(failed)d failed", metrics.get)
    return spark.read.schema(schema).parquet(folder)


@dataclass(frozen=True)
class _FetchWorker:
    keys: list[str]
    fetch: Fetch
    requests_per_second: float
    workers: int

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rate_limiter = self._turns(TaskContext.get().partitionId())
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                requests = batch.slice(start, _RESPONSES_PER_BATCH)
                responses = [
                    self._ask(request)
                    for request, _ in zip(requests.to_pylist(), rate_limiter)
                ]
                columns = pa.RecordBatch.from_pylist(
                    responses, _RESPONSE_SCHEMA
                ).columns
                key_columns = requests.select(self.keys).columns
                yield pa.record_batch(
                    key_columns + columns, self.keys + _RESPONSE_SCHEMA.names
                )

    def _turns(self, worker_id: int) -> Iterator[None]:
        """Yield each time the rate limit allows this worker to send a request.

        Time is divided into one slot per allowed request. Slots are assigned round-robin, so the
        workers respect the global rate limit without coordination.
        """
        slot = 0
        while True:
            earliest_slot = max(
                slot + 1, math.ceil(time.time() * self.requests_per_second)
            )
            slot = earliest_slot + (worker_id - earliest_slot) % self.workers
            wait_seconds = slot / self.requests_per_second - time.time()
            if wait_seconds > 0:
                time.sleep(wait_seconds)
            yield

    def _ask(self, request: dict) -> dict:
        metadata = {"fetched_at": datetime.now(UTC).replace(tzinfo=None)}
        try:
            status, body = self.fetch(request)
        except TimeoutError:
            return metadata | {"error": "timeout"}
        except Exception as error:
            return metadata | {"error": f"{type(error).__name__}: {error}"}
        result = {"payload": body} if status == 200 else {"error": f"http_{status}"}
        return metadata | {"http_status": status} | result
