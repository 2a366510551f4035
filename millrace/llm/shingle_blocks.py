"""Prefix-filter blocking: any two documents with similar shingle sets share at least one block.

Shingles are globally ordered, with the corpus's frequent shingles last. Two similar sets must share
a shingle in their prefixes under that order, so comparing only prefixes misses no match. Documents
that share a prefix shingle are assigned to the block keyed by their minimum id, so near-duplicates
share many shingles but only a few blocks. Blocks for frequent shingles are looked up in a
size-limited broadcast table, so hot shingles are never shuffled.

Input rows have ``id``, ``text`` and a ``version`` that orders different texts with the same id.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    get_shard_id,
    unpack_messages,
)
from millrace.llm.signature_tree import TokenSets
from millrace.llm.tasks import WorkerSingleton, rebatch_by_bytes, iter_text_slices
from millrace.llm.texts import to_binary_array, build_shingle_sets, split_words
from millrace.storage.scratch import cached

_CHUNK_BYTES = 16 * 2**20
_SHARD_POSTINGS = 2**20
_MIN_REPEATS_PER_CHUNK = 3
_BINS_PER_OCTAVE = 256
_FREQUENT_FLAG = np.uint64(2**63)


def extract_shingles(texts: pa.Array, width: int) -> TokenSets:
    """Return the shingle set of each text."""
    chunks = [
        build_shingle_sets(split_words(texts[row_slice]), width)
        for row_slice in iter_text_slices(texts)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in chunks])
    return TokenSets(
        np.concatenate([tokens for tokens, _ in chunks]),
        arrays.lengths_to_offsets(sizes),
    )


def compute_shingle_stats(texts: DataFrame, width: int) -> DataFrame:
    """Return one row per corpus chunk, with its shingle set summaries and recurring shingles."""

    def compute_chunk_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
            sets = extract_shingles(chunk["text"], width)
            sizes = np.diff(sets.bounds)
            fingerprints = [
                xxhash.xxh3_128_digest(s)
                for s in np.split(sets.tokens, sets.bounds[1:-1])
            ]
            documents = pa.record_batch(
                {
                    "id": chunk["id"],
                    "version": chunk["version"],
                    "n_shingles": sizes,
                    "fingerprint": pa.array(fingerprints, pa.binary(), mask=sizes == 0),
                    "signature": to_binary_array(*sets.signatures()).cast(pa.binary()),
                }
            ).to_struct_array()
            recurring = _find_recurring_shingles(
                sets, chunk["id"].fill_null(0).to_numpy()
            )
            columns = [
                arrays.to_list_array(rows, [0, len(rows)])
                for rows in (documents, recurring)
            ]
            yield pa.record_batch(columns, ["documents", "recurring"])

    schema = """
        documents array<struct<
            id:bigint, version:bigint, n_shingles:bigint, fingerprint:binary, signature:binary>>,
        recurring array<struct<shingle:bigint, holders:bigint, block:bigint>>
    """
    return texts.mapInArrow(compute_chunk_stats, schema)


def _find_recurring_shingles(sets: TokenSets, ids: np.ndarray) -> pa.StructArray:
    """Return each recurring shingle with its document frequency and minimum document id."""
    shingles, doc_freqs = np.unique(sets.tokens, return_counts=True)
    shingles, doc_freqs = (
        column[doc_freqs >= _MIN_REPEATS_PER_CHUNK] for column in (shingles, doc_freqs)
    )
    indices = arrays.HashTable.of(shingles, np.arange(len(shingles))).get(sets.tokens)
    min_ids = np.full(len(shingles), np.iinfo(np.int64).max)
    np.minimum.at(
        min_ids,
        indices[indices >= 0],
        np.repeat(ids, np.diff(sets.bounds))[indices >= 0],
    )
    columns = [shingles.view(np.int64), doc_freqs, min_ids]
    return pa.StructArray.from_arrays(columns, ["shingle", "holders", "block"])


class _FrequentShingles:
    """A lookup table of each frequent shingle's rank (by ascending frequency) and block."""

    def __init__(self, shingles: np.ndarray, blocks: np.ndarray):
        self.ranks = arrays.HashTable.of(
            shingles, np.arange(len(shingles), dtype=np.int32)
        )
        self.blocks = blocks


def _broadcast_frequent_shingles(
    shingle_stats: DataFrame, limit: int
) -> WorkerSingleton:
    """Broadcast at most ``limit`` of the most frequent shingles.

    The cutoff comes from a histogram, so no task has to sort all shingles.
    """
    totals = shingle_stats.select(F.inline("recurring")).groupBy("shingle")
    totals = totals.agg(
        F.sum("holders").alias("holders"), F.min("block").alias("block")
    )
    frequency_bin = (
        F.floor(F.log2("holders")) * _BINS_PER_OCTAVE
        + F.col("shingle") % _BINS_PER_OCTAVE
    )
    with cached(totals.withColumn("grade", frequency_bin)) as binned:
        histogram = (
            binned.groupBy("grade").count().toArrow().sort_by([("grade", "descending")])
        )
        bins, counts = (column.to_numpy() for column in histogram.columns)
        cutoff_bin = int(bins[counts.cumsum() > limit].max(initial=0))
        frequent = binned.filter(F.col("grade") > cutoff_bin).toArrow()
    frequent = frequent.sort_by([("holders", "ascending"), ("shingle", "ascending")])
    shingles = frequent["shingle"].to_numpy().view(np.uint64)
    return WorkerSingleton(
        shingle_stats.sparkSession,
        _FrequentShingles,
        shingles,
        frequent["block"].to_numpy(),
    )


def assign_blocks(
    texts: DataFrame,
    shingle_stats: DataFrame,
    width: int,
    least: Fraction,
    frequent_shingles: int,
) -> DataFrame:
    """Return the ``blocks`` of each ``id`` that shares a prefix shingle with another document.

    ``least`` is the minimum Jaccard similarity for a match.
    """
    frequent = _broadcast_frequent_shingles(shingle_stats, frequent_shingles)
    prefix_size = F.floor(F.col("n_shingles") * float(1 - least)) + 1
    num_postings = (
        shingle_stats.select(F.inline("documents")).agg(F.sum(prefix_size)).first()[0]
        or 0
    )
    exchange = Exchange(num_postings // _SHARD_POSTINGS + 1)

    def shard_by_id(ids: np.ndarray) -> np.ndarray:
        return exchange.shard_of(arrays.mix64(ids.view(np.uint64)))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit (shingle hash, id, set size) per prefix shingle, or (block, id, 0) if it is frequent."""
        send = partial(exchange.send, TaskContext.get().partitionId())
        for chunk in rebatch_by_bytes(batches, _CHUNK_BYTES):
            sets = extract_shingles(chunk["text"], width)
            prefixes, rows = _select_prefix_shingles(sets, frequent.get(), least)
            ids = chunk["id"].to_numpy()
            is_frequent = prefixes >= _FREQUENT_FLAG
            blocks = frequent.get().blocks[prefixes[is_frequent] - _FREQUENT_FLAG]
            blocks, member_ids = _distinct_pairs(blocks, ids[rows[is_frequent]])
            yield from send(
                shard_by_id(member_ids), blocks, member_ids, 0 * member_ids
            ).to_batches()

            keys = arrays.mix64(prefixes[~is_frequent])
            order = np.argsort(keys)
            keys = keys[order]
            rows = rows[~is_frequent][order]
            yield from send(
                exchange.shard_of(keys), keys, ids[rows], sets.sizes(rows)
            ).to_batches()

    def assign_block_ids(shard: pa.Table) -> pa.Table:
        keys, ids, sizes = unpack_messages(shard)
        is_frequent = sizes == 0
        blocks, member_ids = _group_by_shingle_and_size(
            keys[~is_frequent], ids[~is_frequent], sizes[~is_frequent], least
        )
        blocks, ids = _distinct_pairs(
            np.append(blocks, keys[is_frequent]),
            np.append(member_ids, ids[is_frequent]),
        )
        return exchange.send(get_shard_id(shard), shard_by_id(ids), blocks, ids)

    def collect_blocks_per_id(shard: pa.Table) -> pa.Table:
        blocks, ids = _distinct_pairs(*unpack_messages(shard))
        offsets = arrays.run_offsets(ids)
        return pa.table(
            {"id": ids[offsets[:-1]], "blocks": arrays.to_list_array(blocks, offsets)}
        )

    postings = (
        texts.filter("id IS NOT NULL")
        .select("id", "text")
        .mapInArrow(emit_postings, MESSAGE_SCHEMA)
    )
    memberships = exchange.deliver(postings).applyInArrow(
        assign_block_ids, MESSAGE_SCHEMA
    )
    by_member = exchange.deliver(memberships)
    return by_member.applyInArrow(
        collect_blocks_per_id, "id bigint, blocks array<bigint>"
    )


def _select_prefix_shingles(
    sets: TokenSets, frequent: _FrequentShingles, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's prefix shingles and their row indices.

    A prefix is long enough that any similar set contains at least one of its shingles.
    """
    ranks = frequent.ranks.get(sets.tokens)
    tokens = np.where(ranks < 0, sets.tokens, ranks.astype(np.uint64) | _FREQUENT_FLAG)
    tokens, offsets = arrays.distinct_per_row(tokens, sets.bounds)
    sizes = np.diff(offsets)
    min_overlap = -(-sizes * least.numerator // least.denominator)
    prefix_sizes = np.minimum(sizes - min_overlap + 1, sizes)
    return tokens[arrays.concat_ranges(offsets[:-1], prefix_sizes)], arrays.owners(
        prefix_sizes
    )


def _distinct_pairs(
    blocks: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((blocks, ids))
    order = order[
        arrays.run_start_mask(blocks[order]) | arrays.run_start_mask(ids[order])
    ]
    return blocks[order], ids[order]


def _group_by_shingle_and_size(
    keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, least: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Group documents by shingle, splitting groups where a gap in set size rules out a match."""
    order = np.lexsort((sizes, keys))
    keys = keys[order]
    ids = ids[order]
    sizes = sizes[order]
    is_group_start = arrays.run_start_mask(keys)
    is_group_start[1:] |= sizes[:-1] * least.denominator < sizes[1:] * least.numerator
    starts = np.flatnonzero(is_group_start)
    counts = np.diff(starts, append=len(ids))
    non_singleton = np.repeat(counts > 1, counts)
    return (
        np.repeat(np.minimum.reduceat(ids, starts), counts)[non_singleton],
        ids[non_singleton],
    )
