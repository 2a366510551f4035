"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

A document is split only if it is longer than a sequence. The plan is built from the histogram of
piece lengths, which has at most one entry per length regardless of corpus size. Each sequence takes
the longest remaining piece, and a subset-sum search picks the other lengths that fill it best
(Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). Spark then ranks the
pieces of each length, and a piece's rank determines its sequence and offset.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.tasks import WorkerSingleton, rebatch_by_bytes
from millrace.llm.texts import to_binary_array, utf8_bytes
from millrace.llm.tokenizing import CachingTokenizer, read_tokenizer
from millrace.storage.scratch import materialize

_CHUNK_BYTES = 4 * 2**20

PackingPattern = tuple[list[int], int]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    eos_id: int,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split into pieces of up to ``capacity`` ids.

    Each piece has ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``, the last stored as
    little-endian unsigned 32-bit integers. Its ``salt`` is 0 unless the ``doc_id`` repeats within a
    batch, and prevents downstream skew from many identical rows landing in one task.

    A null or empty text yields only ``eos_id``. Every row is a separate document, even if its id is
    null or duplicated. Other columns are ignored, and empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    model = read_tokenizer(tokenizer, tokenizer_dir)
    encoder = WorkerSingleton(docs.sparkSession, CachingTokenizer, *model)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _CHUNK_BYTES):
            ids, offsets = encoder.get().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = arrays.owners(piece_counts)
            starts = (
                arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
                * capacity
            )
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "salt": _occurrence_indices(
                        batch["doc_id"].fill_null(0).to_numpy()
                    )[doc_indices],
                    "ids": to_binary_array(
                        ids, arrays.lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    metadata_schema = (
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, salt bigint"
    )
    return texts.mapInArrow(tokenize_and_split, f"{metadata_schema}, ids binary")


def _occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    indices = np.empty(len(values), np.int64)
    indices[order] = np.arange(len(values)) - np.searchsorted(
        values[order], values[order]
    )
    return indices


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, lanes: int = 1024
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Only ``length`` is required. Existing ``sequence_id`` and ``offset`` columns are replaced. Other
    columns pass through and break ties, so the layout is deterministic. Pieces of each length are
    ranked in ``lanes`` hash buckets, so a common length does not skew the work onto one task.
    """
    payload = pieces.drop("sequence_id", "offset")
    materialized = materialize(
        payload.select(F.col("length").cast("bigint"), F.struct("*").alias("piece"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    bucketed = materialized.withColumn(
        "lane", F.pmod(F.xxhash64("piece"), F.lit(lanes))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = bucketed.groupBy("length", "lane").count()
    bucket_offsets = bucket_offsets.select(
        "length", "lane", (running_count - F.col("count")).alias("before")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("piece")
    )
    ranked = bucketed.join(bucket_offsets, ["length", "lane"])
    ranked = ranked.withColumn("number", F.col("before") + rank_in_bucket - 1)
    placement = _piece_placement(
        plan_packing_patterns(histogram, capacity), F.col("length"), F.col("number")
    )
    return ranked.select("piece", placement.alias("place")).select("piece.*", "place.*")


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Group packed pieces into rows of ``sequence_id``, ``input_ids``, ``doc_ids`` and ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """

    @F.arrow_udf("array<int>")
    def pad_sequences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            data, byte_offsets = utf8_bytes(sequences)
            lengths = np.diff(byte_offsets) // 4
            offsets = arrays.lengths_to_offsets(
                np.where(np.bitwise_count(lengths) == 1, lengths, capacity)
            )
            ids = np.full(offsets[-1], pad_id, np.int32)
            ids[arrays.concat_ranges(offsets[:-1], lengths)] = data.view("<u4")
            yield arrays.to_list_array(ids, offsets)

    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        pad_sequences(concatenated_ids).alias("input_ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return (piece lengths, sequence count) patterns that cover the whole length histogram."""
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        selected = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        selected[longest] += 1
        repeats = min(remaining[length] // count for length, count in selected.items())
        patterns.append((sorted(selected.elements(), reverse=True), repeats))
        for length, count in selected.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
    return patterns


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding ``capacity``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. Copies of a length are added in
    groups of 1, 2, 4 and so on (binary splitting). Backtracking selects a group only if the target
    is unreachable without it, so the lengths listed first are preferred.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        if length > capacity:
            continue
        count = min(count, capacity // length)
        group_size = 1
        while count:
            group_size = min(group_size, count)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            count = count - group_size
            group_size = 2 * group_size
        if reachable >> capacity:
            break
    target = reachable.bit_length() - 1
    selected = Counter()
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += group_size
            target -= length * group_size
    return selected


def _piece_placement(
    patterns: list[PackingPattern], length: Column, rank: Column
) -> Column:
    """Map a piece's length and zero-based rank within that length to its sequence id and offset.

    Each slot in a pattern takes a consecutive range of ranks, one per sequence using that pattern.
    """
    slots, sequence_id = [], 0
    for lengths, repeats in patterns:
        offsets = arrays.lengths_to_offsets(lengths)
        slots += [
            (size, sequence_id, offset, repeats)
            for size, offset in zip(lengths, offsets)
        ]
        sequence_id += repeats
    sizes, first_sequence_ids, offsets, repeat_counts = (
        np.array(sorted(slots), np.int64).reshape(-1, 4).T
    )
    slot_starts = arrays.lengths_to_offsets(repeat_counts)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def lookup_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        global_ranks = (
            slot_starts[np.searchsorted(sizes, lengths.to_numpy())] + ranks.to_numpy()
        )
        slot = np.searchsorted(slot_starts, global_ranks, "right") - 1
        columns = [
            first_sequence_ids[slot] + global_ranks - slot_starts[slot],
            offsets[slot],
        ]
        return pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])

    return lookup_placement(length, rank)
