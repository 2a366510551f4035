"""Size-limited text batching for Python tasks, and per-worker cached state."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrays import slices

CHUNK_BYTES = 2**20

# Added to each row's text size, so a chunk of very short texts still has a bounded row count.
_ROW_OVERHEAD_BYTES = 256


def _estimate_row_bytes(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split a column into row slices of about ``target_bytes``. Individual texts are never split."""
    return slices(_estimate_row_bytes(texts), target_bytes)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into batches with about ``target_bytes`` of ``text``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_bytes = _estimate_row_bytes(batch["text"])
        for row_slice in slices(row_bytes, min(target_bytes, CHUNK_BYTES)):
            if buffer and buffered_bytes + row_bytes[row_slice].sum() > target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(batch[row_slice])
            buffered_bytes += row_bytes[row_slice].sum()
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk at a time."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts):
                yield func(texts[row_slice])

    text = F.col(text) if isinstance(text, str) else text
    return F.arrow_udf(map_chunks, return_type)(text.cast("string"))


class WorkerSingleton:
    """An object that each Python worker builds once from broadcast data and reuses across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments: object):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]

    def release(self) -> None:
        """Destroy the broadcast variable. Call this only when no further task will need it."""
        self._shared.destroy()
