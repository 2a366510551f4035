"""Exact token counts using a map-side, two-tier lookup; pre-tokens are never shuffled.

The first tier is a broadcast hash table with the token counts of the most frequent pre-tokens, at
nine bytes per slot. Misses fall back to the second tier, the worker's caching tokenizer.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import HashTable, row_sums
from millrace.llm.tasks import WorkerSingleton, map_texts, rebatch_by_bytes
from millrace.llm.tokenizing import CachingTokenizer, hash_pretokens, read_tokenizer

_CHUNK_BYTES = 8 * 2**20
_MAX_CACHED_PRETOKEN_LENGTH = 64


def with_token_counts(
    docs: DataFrame,
    tokenizer: str,
    tokenizer_dir: str | None = None,
    table_size: int = 2**17,
    sample_docs: int = 5_000,
) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, exactly matching the tokenizer's own library.

    No special tokens are added and long texts are not truncated. A null or empty text has 0
    tokens. All rows, including duplicates, and all columns are preserved; an existing
    ``n_tokens`` column is replaced.

    The lookup table holds the ``table_size`` most frequent pre-tokens in a random sample of about
    ``sample_docs`` documents. It is only an optimisation and does not affect the counts.
    """
    model = read_tokenizer(tokenizer, tokenizer_dir)
    table = _build_frequent_pretoken_table(docs, model, table_size, sample_docs)
    counter = WorkerSingleton(
        docs.sparkSession, _TwoTierCounter, table.keys, table.values, model
    )
    counts = map_texts("text", lambda texts: counter.get().count(texts), "bigint")
    return docs.withColumn("n_tokens", counts)


class _TwoTierCounter:
    def __init__(self, keys: np.ndarray, lengths: np.ndarray, model: tuple[str, bytes]):
        self._frequent = HashTable(keys, lengths)
        self._tokenizer = CachingTokenizer(*model)

    def count(self, texts: pa.Array) -> pa.Array:
        pretokens, offsets = self._tokenizer.pretokens(texts)
        lengths = self._frequent.get(hash_pretokens(pretokens)).astype(np.int64)
        misses = np.flatnonzero(lengths < 0)
        lengths[misses] = self._tokenizer.lengths_of(pretokens.take(misses))
        return pa.array(row_sums(lengths, offsets))


def _build_frequent_pretoken_table(
    docs: DataFrame, model: tuple[str, bytes], table_size: int, sample_docs: int
) -> HashTable:
    """Build the first-tier table in one task that streams the sample and keeps the top counts."""

    def find_top_pretokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenizer = CachingTokenizer(*model)
        top = pa.schema(
            {"values": pa.large_binary(), "counts": pa.int64()}
        ).empty_table()
        for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
            counts = tokenizer.pretokens(chunk["text"])[0].value_counts()
            counts = counts.filter(
                pc.less(pc.binary_length(counts.field(0)), _MAX_CACHED_PRETOKEN_LENGTH)
            )
            combined = pa.concat_tables([top, pa.Table.from_struct_array(counts)])
            totals = combined.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            totals = totals.rename_columns({"counts_sum": "counts"})
            top = totals.sort_by([("counts", "descending")])[:table_size]
        for batch in top.to_batches(2**14):
            keys = hash_pretokens(batch["values"]).view(np.int64)
            yield pa.record_batch(
                {"key": keys, "length": tokenizer.lengths_of(batch["values"])}
            )

    fraction = min(sample_docs / max(docs.count(), 1), 1.0)
    sample = (
        docs.select(F.col("text").cast("string"))
        .sample(fraction, seed=0)
        .repartition(1)
    )
    entries = sample.mapInArrow(find_top_pretokens, "key bigint, length bigint")
    entries = entries.filter(F.col("length") <= np.iinfo(np.int8).max).toArrow()
    keys, lengths = (column.to_numpy() for column in entries.columns)
    return HashTable.of(keys.view(np.uint64), lengths.astype(np.int8))
