"""Exact top-k BM25 search over a sharded inverted index.

A shard is the sequence of index segments read by one task. :mod:`wand` searches it using
corpus-wide document frequencies and mean document length, so scores are comparable across shards
and merging the per-shard results gives the exact top k. Searching never shuffles the index:
queries are broadcast to it in blocks of bounded size.

Documents of similar length share a shard, which keeps the block-max bounds tight. The shards with
the longest documents are searched first, and each query's k-th score from that pass becomes its
pruning threshold in the remaining shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays, wand
from millrace.llm.tasks import WorkerSingleton, map_texts
from millrace.llm.texts import split_words
from millrace.operators.cleaning import split_by
from millrace.storage import files
from millrace.storage.scratch import materialize, new_scratch_path

_SHARD_BYTES = 32 * 2**20
_DOC_BYTES = 256
_FIRST_PASS_FRACTION = 0.2
_SHARDS_PER_MERGE = 1024
_HIT_SCHEMA = "query_id bigint, rank bigint, doc_id bigint, score double"


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index: first-pass and remaining segments, document frequencies and the scorer."""

    leading: DataFrame
    others: DataFrame
    terms: DataFrame
    ranking: wand.Bm25

    def search(
        self, queries: DataFrame, k: int = 10, block_terms: int = 2**22
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``doc_id``, ``score``.

        ``queries`` must have ``query_id`` and ``text``; other columns are ignored. Each distinct
        word in the full text counts once. Ties are broken by lowest ``doc_id``. Only documents that
        match a query term are returned, so a null or blank query has no hits. Rows with the same id
        are merged into one query, and rows with a null id are dropped.

        About ``block_terms`` query terms and result slots are broadcast at a time.
        """
        if k < 1:
            raise ValueError("k must be positive")
        spark = queries.sparkSession
        query_terms = materialize(_extract_query_terms(queries))
        num_blocks = (
            query_terms.agg(F.sum(F.size("terms") + k)).first()[0] or 0
        ) // block_terms + 1
        query_terms = query_terms.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
        )
        query_terms = materialize(query_terms, partition_by="block")

        output_path = new_scratch_path(spark, "hits")
        files.make_temporary_folder(spark, output_path)
        for block in range(num_blocks):
            query_ids, batch_args = self._read_block(
                query_terms.filter(F.col("block") == block)
            )
            query_batch = WorkerSingleton(spark, wand.QueryBatch, *batch_args)
            min_scores = np.zeros(len(query_ids))
            first_pass = self._search_shards(
                self.leading, query_batch, query_ids, min_scores, k
            )
            first_pass = materialize(_merge_top_k(first_pass, k))
            with_k_hits = first_pass.filter(F.size("hits") == k)
            kth_scores = with_k_hits.select(
                "query_id", -F.col("hits")[k - 1]["loss"]
            ).toArrow()
            min_scores[np.searchsorted(query_ids, kth_scores[0].to_numpy())] = (
                kth_scores[1].to_numpy()
            )
            second_pass = self._search_shards(
                self.others, query_batch, query_ids, min_scores, k
            )
            _explode_ranked_hits(
                _merge_top_k(second_pass.union(first_pass), k)
            ).write.parquet(output_path, mode="append")
            query_batch.release()
        return spark.read.schema(_HIT_SCHEMA).parquet(output_path)

    def _read_block(self, block: DataFrame) -> tuple[np.ndarray, tuple]:
        """Collect a block's sorted query ids and ``QueryBatch`` arguments, dropping unindexed terms."""
        distinct_terms = block.select(F.explode("terms").alias("term")).distinct()
        indexed_terms = (
            self.terms.join(distinct_terms, "term")
            .toArrow()
            .sort_by([("holders", "descending")])
        )
        vocabulary = indexed_terms["term"].to_numpy().view(np.uint64)
        rows = block.select("query_id", "terms").toArrow().sort_by("query_id")
        hashes, offsets = arrays.from_list_array(rows["terms"])
        query_ids = rows["query_id"].to_numpy()
        hashes, offsets = arrays.distinct_per_row(
            hashes, offsets[arrays.run_offsets(query_ids)]
        )

        vocab_indices = np.arange(len(vocabulary), dtype=np.int32)
        term_ids = arrays.HashTable.of(vocabulary, vocab_indices).get(
            hashes.view(np.uint64)
        )
        term_ids, offsets = term_ids[term_ids >= 0], arrays.lengths_to_offsets(
            arrays.row_sums(term_ids >= 0, offsets)
        )
        batch_args = (
            vocabulary,
            self.ranking.idf(indexed_terms["holders"].to_numpy()),
            term_ids,
            offsets,
        )
        return query_ids[arrays.run_start_mask(query_ids)], batch_args

    def _search_shards(
        self,
        segments: DataFrame,
        query_batch: WorkerSingleton,
        query_ids: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ) -> DataFrame:
        """Return the ``hits`` per query and shard, with scores negated so the best sort first."""
        ranking = self.ranking

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            queries = query_batch.get()
            top_k = wand.TopK(min_scores, k)
            for segment_row in (
                batch[n : n + 1] for batch in batches for n in range(len(batch))
            ):
                wand.Segment(segment_row, queries, ranking).search(queries, top_k)
            is_hit = top_k.scores > 0
            columns = [-top_k.scores[is_hit], top_k.doc_ids[is_hit]]
            hits = pa.StructArray.from_arrays(columns, ["loss", "doc_id"])
            hits = arrays.to_list_array(
                hits, arrays.lengths_to_offsets(is_hit.sum(axis=1))
            )
            yield pa.record_batch({"query_id": query_ids, "hits": hits}).filter(
                is_hit[:, 0]
            )

        schema = "query_id bigint, hits array<struct<loss:double, doc_id:bigint>>"
        return segments.mapInArrow(search_shard, schema)


def build_index(docs: DataFrame, k1: float = 1.2, b: float = 0.75) -> SearchIndex:
    """Build an inverted index from each word in ``text`` to ``doc_id``; other columns are ignored.

    Null or blank texts count as empty documents. Duplicate rows are indexed, counted and returned
    separately. Rows with a null id are dropped because they could not be identified in results.
    An empty input produces an index that returns no hits.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        batches = wand.build_segments(shard["doc_id"].to_numpy(), shard["text"])
        segments = pa.Table.from_batches(batches)
        # The worker is reused for search, whose arrays cannot use memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()
        return segments.append_column(
            "octave", pa.repeat(shard["octave"][0], len(segments))
        )

    doc_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _DOC_BYTES
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    texts = texts.dropna(subset="doc_id").withColumn(
        "octave", F.floor(F.log2(doc_bytes))
    )
    bucket_bytes = np.zeros(32, np.int64)
    for size_bucket, num_bytes in (
        texts.groupBy("octave").agg(F.sum(doc_bytes)).collect()
    ):
        bucket_bytes[size_bucket] = num_bytes
    num_shards = F.lit((bucket_bytes // _SHARD_BYTES + 1).tolist())[F.col("octave")]
    texts = texts.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), num_shards)
    )
    schema = f"{wand.SEGMENT_SCHEMA}, octave bigint"
    segments = materialize(
        texts.groupBy("octave", "shard").applyInArrow(index_shard, schema), "octave"
    )

    segment_terms = segments.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    terms = materialize(
        segment_terms.groupBy("term").agg(F.sum("holders").alias("holders"))
    )
    entries = segments.select(F.inline(F.arrays_zip("doc_ids", "lengths")))
    docs_per_entry = F.size("doc_ids")
    doc_count, word_count = entries.agg(
        F.sum(docs_per_entry), F.sum(docs_per_entry * F.col("lengths"))
    ).first()
    mean_length = word_count / doc_count if word_count else 1.0
    cutoff_bucket = np.searchsorted(
        bucket_bytes.cumsum(), (1 - _FIRST_PASS_FRACTION) * bucket_bytes.sum()
    )
    leading, others = split_by(segments, F.col("octave") >= int(cutoff_bucket))
    return SearchIndex(leading, others, terms, wand.Bm25(doc_count, mean_length, k1, b))


def _extract_query_terms(queries: DataFrame) -> DataFrame:
    def hash_distinct_words(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        terms, offsets = arrays.distinct_per_row(
            words.hashes.view(np.int64), words.bounds
        )
        return arrays.to_list_array(terms, offsets)

    terms = map_texts("text", hash_distinct_words, "array<bigint>").alias("terms")
    valid_queries = queries.dropna(subset="query_id")
    return valid_queries.select(F.col("query_id").cast("bigint"), terms).distinct()


def _merge_top_k(shard_hits: DataFrame, k: int) -> DataFrame:
    """Merge per-shard top-k lists in two stages, so no single row collects every shard's hits."""
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")
    shard_hits = shard_hits.withColumn(
        "group", F.floor(F.spark_partition_id() / _SHARDS_PER_MERGE)
    )
    return (
        shard_hits.groupBy("query_id", "group")
        .agg(top_k)
        .groupBy("query_id")
        .agg(top_k)
    )


def _explode_ranked_hits(merged_hits: DataFrame) -> DataFrame:
    return merged_hits.select("query_id", F.posexplode("hits")).select(
        "query_id",
        (F.col("pos") + 1).cast("bigint").alias("rank"),
        "col.doc_id",
        (-F.col("col.loss")).alias("score"),
    )
