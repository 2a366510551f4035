"""Per-segment inverted indexes and batched block-max WAND search.

The pruning rule follows Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes"
(2011): a document is scored only if the upper bounds of the query's posting lists at that document
sum to at least the query's threshold, the k-th best score so far. Queries here are whole documents
with hundreds of terms, so the lists are not traversed one posting at a time. Instead, all pivots
in a segment are found at once for a batch of queries:

1. A query skips the segment if the sum of its lists' maxima is below its threshold.
2. Long lists are split into blocks at shared document boundaries, each with its maximum. In a
   short list every posting is its own block. A pivot is a document at which the sum of these block
   maxima reaches the threshold.
3. Long lists are read only at the pivots, highest upper bound first. The threshold rises as
   pivots are scored, which prunes the remaining ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from millrace.llm import arrays
from millrace.llm.tasks import iter_text_slices
from millrace.llm.texts import Words, split_words, utf8_bytes

# Duplicate texts share one entry that holds all their ids. Each duplicate counts towards a term's
# document frequency (``holders``), but the entry appears only once in a posting list.
SEGMENT_SCHEMA = """
    doc_ids array<array<bigint>>, lengths array<bigint>, terms array<bigint>, holders array<bigint>,
    sizes binary, postings binary, frequencies binary
"""

_SEGMENT_DOCS = 4096
_SEGMENT_WORDS = 2**21
_PROFILE_DIMENSIONS = 64
_QUERIES_PER_BATCH = 512
_POSTINGS_PER_BATCH = 2**16
_POSTINGS_PER_PAGE = 4

# Block maxima become loose bounds once a block's total length far exceeds the mean document length.
_BLOCK_LENGTH = 1.25
_MAX_BLOCK_DOCS = 16
_PIVOT_DENSITY_THRESHOLD = 0.01

# Reading one posting costs about as much as summing this many block maxima.
_BLOCKS_PER_POSTING = 400
_MAX_BOUNDED_LISTS = 2048
_MAX_BOUNDED_CELLS = 2**22

# Allows for rounding error in the upper bounds, which are summed in single precision.
_ROUNDING_SAFETY_FACTOR = 1.001

# Weights are quantised to multiples of this, so sums and ties are exact in any summation order.
_SCORE_RESOLUTION = 2.0**-30


def build_segments(
    doc_ids: np.ndarray, texts: pa.Array | pa.ChunkedArray
) -> Iterator[pa.RecordBatch]:
    """Index documents into segments, clustered by similarity and longest first to aid pruning.

    The texts are read in chunks and never copied in full.
    """
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    tokenized = (
        _tokenize_chunk(chunk[part])
        for chunk in chunks
        for part in iter_text_slices(chunk)
    )
    digests, hashes, lengths, tf_vectors = map(np.concatenate, zip(*tokenized))
    _, first_idx, inverse = np.unique(digests, return_index=True, return_inverse=True)
    offsets = arrays.lengths_to_offsets(np.bincount(inverse))
    ids = arrays.to_list_array(doc_ids[np.lexsort((doc_ids, inverse))], offsets)
    starts = arrays.lengths_to_offsets(lengths)[first_idx]
    lengths = lengths[first_idx]
    for cluster in _partition_documents(
        tf_vectors[first_idx], lengths, np.arange(len(ids))
    ):
        rows = cluster[np.argsort(-lengths[cluster], kind="stable")]
        yield _build_inverted_index(ids.take(rows), hashes, starts[rows], lengths[rows])


def _tokenize_chunk(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the texts' 128-bit digests, word hashes, word counts and term frequency vectors."""
    data, offsets = utf8_bytes(texts)
    digests = [xxhash.xxh3_128_digest(text) for text in np.split(data, offsets[1:-1])]
    words = split_words(texts)
    return (
        np.array(digests, "S16"),
        words.hashes,
        words.counts,
        _term_frequency_vectors(words).astype(np.float32),
    )


def _term_frequency_vectors(words: Words) -> np.ndarray:
    """Return a feature-hashed, unit-length term frequency vector for each text."""
    buckets = np.repeat(
        np.arange(len(words.counts)) * _PROFILE_DIMENSIONS, words.counts
    )
    buckets += words.hashes.astype(np.uint8) % _PROFILE_DIMENSIONS
    counts = np.bincount(buckets, minlength=len(words.counts) * _PROFILE_DIMENSIONS)
    return np.sqrt(
        counts.reshape(-1, _PROFILE_DIMENSIONS) / np.maximum(words.counts, 1)[:, None]
    )


def _partition_documents(
    tf_vectors: np.ndarray, lengths: np.ndarray, rows: np.ndarray
) -> list[np.ndarray]:
    """Bisect ``rows`` on their first principal component until every part fits in a segment."""
    if len(rows) == 1 or (
        len(rows) <= _SEGMENT_DOCS and lengths[rows].sum() <= _SEGMENT_WORDS
    ):
        return [rows]
    centred = tf_vectors[rows] - tf_vectors[rows].mean(axis=0)
    projection = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    split_idx = np.clip(
        np.count_nonzero(projection < 0), len(rows) // 8 + 1, len(rows) * 7 // 8
    )
    left, right = np.split(rows[np.argsort(projection)], [split_idx])
    return _partition_documents(tf_vectors, lengths, left) + _partition_documents(
        tf_vectors, lengths, right
    )


def _build_inverted_index(
    doc_ids: pa.Array, hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    encoded = pa.array(
        hashes[arrays.concat_ranges(starts, lengths)].view(np.int64)
    ).dictionary_encode()
    term_doc_keys = np.multiply(
        encoded.indices.to_numpy(), len(lengths), dtype=np.int64
    )
    term_doc_keys += np.arange(len(lengths), dtype=np.uint16).repeat(lengths)
    term_doc_keys.sort()
    runs = arrays.run_offsets(term_doc_keys)
    term_doc_keys = term_doc_keys[runs[:-1]]
    frequencies = np.diff(runs)
    list_ids, postings = np.divmod(
        term_doc_keys, len(lengths), out=(term_doc_keys, runs[:-1])
    )
    id_counts = doc_ids.value_lengths().to_numpy()
    return pa.record_batch(
        {
            "doc_ids": arrays.to_list_array(doc_ids, [0, len(doc_ids)]),
            "lengths": [lengths],
            "terms": [encoded.dictionary.to_numpy()],
            "holders": [np.bincount(list_ids, id_counts[postings]).astype(np.int64)],
            "sizes": [arrays.compress_ints(np.bincount(list_ids))],
            "postings": [arrays.compress_ints(postings)],
            "frequencies": [arrays.compress_ints(frequencies)],
        }
    )


@dataclass(frozen=True)
class Bm25:
    """The BM25 ranking function, with corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def idf(self, holders: np.ndarray) -> np.ndarray:
        """Return the IDF, always positive, for the document frequencies in ``holders``."""
        return np.log1p((self.documents - holders + 0.5) / (holders + 0.5))

    def weights(
        self, idf: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's quantised score contribution."""
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        raw_weights = idf * frequencies * (self.k1 + 1) / (frequencies + length_norm)
        return (
            np.maximum(np.rint(raw_weights / _SCORE_RESOLUTION), 1) * _SCORE_RESOLUTION
        )


class QueryBatch:
    """Queries as lists of ``terms``, which are indices into a vocabulary with a global ``idf``."""

    def __init__(
        self,
        vocabulary: np.ndarray,
        idf: np.ndarray,
        terms: np.ndarray,
        offsets: np.ndarray,
    ):
        self.places = arrays.HashTable.of(
            vocabulary, np.arange(len(idf), dtype=np.int32)
        )
        self.idf = idf
        self.terms = terms
        self.bounds = offsets
        self.sizes = np.diff(offsets)
        self.askers = np.bincount(terms, minlength=len(idf))


class TopK:
    """Each query's running top k documents that meet its minimum score; ties go to the lower id."""

    def __init__(self, min_scores: np.ndarray, k: int):
        self.thresholds = np.maximum(min_scores, _SCORE_RESOLUTION)
        self.scores = np.zeros((len(min_scores), k))
        self.doc_ids = np.zeros((len(min_scores), k), np.int64)
        self.k, self.offers = k, 0

    def offer(
        self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray
    ) -> None:
        """Merge scored (query, document) pairs into the top k. They must be grouped by query."""
        self.offers += len(scores)
        qualifies = scores >= self.thresholds[queries]
        if not qualifies.any():
            return
        is_run_start = arrays.run_start_mask(queries[qualifies])
        updated = queries[qualifies][is_run_start]
        rows = np.append(
            np.arange(len(updated)).repeat(self.k), np.cumsum(is_run_start) - 1
        )
        scores = np.append(self.scores[updated], scores[qualifies])
        doc_ids = np.append(self.doc_ids[updated], doc_ids[qualifies])
        order = np.lexsort((doc_ids, -scores, rows.astype(np.int16)))
        top_idx = order[
            np.flatnonzero(arrays.run_start_mask(rows[order]))[:, None]
            + np.arange(self.k)
        ]
        self.scores[updated], self.doc_ids[updated] = scores[top_idx], doc_ids[top_idx]
        self.thresholds[updated] = np.maximum(
            self.thresholds[updated], self.scores[updated, -1]
        )


class Segment:
    """A stored segment's posting lists for a query batch's terms, with weights and upper bounds.

    ``lists`` maps a query term to its posting list, or to -1 if absent. The most used lists come
    first, and only those have block maxima. A document's ``cell`` is its index when ordered by
    position within its block, then by block.
    """

    def __init__(self, stored: pa.RecordBatch, queries: QueryBatch, bm25: Bm25):
        self.doc_ids, self.id_bounds = arrays.from_list_array(
            stored["doc_ids"][0].values
        )
        lengths, terms = (
            stored[name][0].values.to_numpy() for name in ("lengths", "terms")
        )
        sizes = arrays.decompress_ints(stored["sizes"][0].as_py())
        target_block_docs = _BLOCK_LENGTH * bm25.mean_length // max(lengths.mean(), 1)
        self.block_docs = int(np.clip(target_block_docs, 1, _MAX_BLOCK_DOCS))
        self.blocks = -(-len(lengths) // self.block_docs)

        term_ids = queries.places.get(terms.view(np.uint64))
        starts = arrays.lengths_to_offsets(sizes)
        matched = np.flatnonzero(term_ids >= 0)
        matched = matched[
            np.argsort(-queries.askers[term_ids[matched]] * sizes[matched])
        ]
        term_ids = term_ids[matched]
        self.sizes = sizes[matched]
        offsets = arrays.lengths_to_offsets(self.sizes)
        self.lists = np.full(len(queries.idf), -1, np.int32)
        self.lists[term_ids] = np.arange(len(term_ids))

        postings = arrays.decompress_ints(stored["postings"][0].as_py()).astype(
            np.uint16
        )
        frequencies = arrays.decompress_ints(stored["frequencies"][0].as_py())
        block_ids, pos_in_block = np.divmod(
            np.arange(len(lengths), dtype=np.uint16), self.block_docs
        )
        cells = pos_in_block * self.blocks + block_ids
        doc_totals = np.zeros(len(lengths))
        self.list_maxima = np.zeros(len(term_ids) + 1)

        # Lists are read in whole pages, which are padded with zero-weight postings.
        self.page_bounds = arrays.lengths_to_offsets(
            -(-self.sizes // _POSTINGS_PER_PAGE)
        )
        self.weights = np.zeros((self.page_bounds[-1], _POSTINGS_PER_PAGE))
        self.cells = np.zeros(self.weights.shape, np.uint16)

        n_bounded = min(
            _MAX_BOUNDED_CELLS // len(lengths), _MAX_BOUNDED_LISTS, len(term_ids)
        )
        self.by_document = np.zeros((self.blocks * self.block_docs, n_bounded))
        self.doc_maxima = np.zeros(
            (n_bounded, self.block_docs * self.blocks), np.float32
        )
        for part in arrays.slices(self.sizes, _POSTINGS_PER_BATCH):
            sizes = self.sizes[part]
            posting_idx = arrays.concat_ranges(starts[matched[part]], sizes)
            docs = postings[posting_idx].astype(np.int64)
            idf = queries.idf[term_ids[part]].repeat(sizes)
            weights = bm25.weights(idf, frequencies[posting_idx], lengths[docs])
            doc_totals += np.bincount(docs, weights, minlength=len(lengths))
            self.list_maxima[part] = np.maximum.reduceat(
                weights, offsets[part] - offsets[part.start]
            )
            paged_idx = arrays.concat_ranges(
                self.page_bounds[part] * _POSTINGS_PER_PAGE, sizes
            )
            self.weights.ravel()[paged_idx], self.cells.ravel()[paged_idx] = (
                weights,
                cells[docs],
            )

            list_ids = (
                arrays.owners(sizes[: max(n_bounded - part.start, 0)]) + part.start
            )
            docs = docs[: len(list_ids)]
            weights = weights[: len(list_ids)]
            self.by_document[docs, list_ids] = self.doc_maxima[
                list_ids, cells[docs]
            ] = weights
        self.greatest_score = doc_totals.max()
        by_block = self.doc_maxima.reshape(n_bounded, self.block_docs, self.blocks)
        self.block_maxima = (
            by_block.max(axis=1) if self.block_docs > 1 else self.doc_maxima
        )

    def search(self, queries: QueryBatch, top_k: TopK) -> None:
        """Update ``top_k`` with every document in this segment that ranks in a query's top k."""
        list_ids = np.empty_like(queries.terms)
        upper_bounds = np.empty(len(queries.sizes))
        for part in arrays.slices(queries.sizes, _POSTINGS_PER_BATCH):
            offsets = queries.bounds[part.start : part.stop + 1]
            span = slice(offsets[0], offsets[-1])
            list_ids[span] = self.lists.take(queries.terms[span])
            upper_bounds[part] = arrays.row_sums(
                self.list_maxima.take(list_ids[span]), offsets - offsets[0]
            )
        active = np.flatnonzero(
            np.minimum(upper_bounds, self.greatest_score) >= top_k.thresholds
        )
        # Group queries with similar upper bounds, since a batch shares one choice of long lists.
        active = active[np.argsort(upper_bounds[active])]
        for start in range(0, len(active), _QUERIES_PER_BATCH):
            batch = active[start : start + _QUERIES_PER_BATCH]
            batch_lists = list_ids.take(
                arrays.concat_ranges(queries.bounds[batch], queries.sizes[batch])
            )
            self._search(batch, arrays.owners(queries.sizes[batch]), batch_lists, top_k)

    def _search(
        self, batch: np.ndarray, rows: np.ndarray, list_ids: np.ndarray, top_k: TopK
    ) -> None:
        """Search one batch, where query ``batch[rows[i]]`` uses posting list ``list_ids[i]``."""
        n_long = self._count_long(len(batch), list_ids)
        short_idx = np.flatnonzero(list_ids >= n_long)
        short_scores = self._short_scores(
            len(batch), rows.take(short_idx), list_ids.take(short_idx)
        )
        long_idx = np.flatnonzero((list_ids >= 0) & (list_ids < n_long))
        rows = rows.take(long_idx)
        list_ids = list_ids.take(long_idx)
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        query_matrix = np.zeros((len(batch), n_long), np.float32)
        query_matrix.ravel()[rows * n_long + list_ids] = 1

        active, upper_bounds = self._ceilings(
            short_scores, query_matrix, top_k.thresholds[batch]
        )
        for active_idx, cells in _iter_pivots(upper_bounds, batch[active], top_k):
            rows, docs = (
                active[active_idx],
                cells % self.blocks * self.block_docs + cells // self.blocks,
            )
            scores = short_scores[rows, cells]
            sizes = offsets[rows + 1] - offsets[rows]
            for part in arrays.slices(sizes, _POSTINGS_PER_BATCH):
                flat_idx = np.repeat(
                    docs[part] * self.by_document.shape[1], sizes[part]
                )
                flat_idx += list_ids.take(
                    arrays.concat_ranges(offsets[rows[part]], sizes[part])
                )
                weights = self.by_document.take(flat_idx)
                scores[part] += arrays.row_sums(
                    weights, arrays.lengths_to_offsets(sizes[part])
                )
            starts, ends = (
                self.id_bounds.take(idx, mode="clip") for idx in (docs, docs + 1)
            )
            id_counts = np.minimum(ends - starts, top_k.k)
            ids = self.doc_ids[arrays.concat_ranges(starts, id_counts)]
            top_k.offer(batch[rows].repeat(id_counts), scores.repeat(id_counts), ids)

    def _count_long(self, n_queries: int, list_ids: np.ndarray) -> int:
        """Count the leading lists that are cheaper to bound by block than to read, for a batch."""
        n_bounded = len(self.block_maxima)
        query_counts = np.bincount(
            list_ids.clip(-1, n_bounded) + 1, minlength=n_bounded + 2
        )[1:-1]
        savings = (
            query_counts * self.sizes[:n_bounded] * _BLOCKS_PER_POSTING
            - n_queries * self.blocks
        )
        return int(arrays.lengths_to_offsets(savings).argmax())

    def _short_scores(
        self, n_queries: int, rows: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        """Return the partial scores from the short lists, indexed by query and cell."""
        starts = self.page_bounds.take(list_ids)
        sizes = self.page_bounds.take(list_ids + 1) - starts
        scores = np.zeros((n_queries, self.block_docs * self.blocks))
        for part in arrays.slices(sizes, _POSTINGS_PER_BATCH // _POSTINGS_PER_PAGE):
            pages = arrays.concat_ranges(starts[part], sizes[part])
            flat_idx = np.repeat(
                rows[part] * scores.shape[1], sizes[part] * _POSTINGS_PER_PAGE
            )
            flat_idx += self.cells.take(pages, axis=0).ravel()
            np.add.at(
                scores.ravel(), flat_idx, self.weights.take(pages, axis=0).ravel()
            )
        return scores

    def _ceilings(
        self, short_scores: np.ndarray, query_matrix: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the queries that have a pivot, and their score upper bounds for each cell."""
        n_long = query_matrix.shape[1]
        upper_bounds = short_scores.astype(np.float32)
        by_block = upper_bounds.reshape(len(query_matrix), self.block_docs, self.blocks)
        by_block += (query_matrix @ self.block_maxima[:n_long])[:, None]
        active = np.flatnonzero(
            upper_bounds.max(axis=1) * _ROUNDING_SAFETY_FACTOR >= thresholds
        )
        if self.block_docs > 1:
            # If block maxima leave many pivots, per-document bounds are cheaper than scoring them.
            pivots = upper_bounds[active] >= thresholds[active, None].astype(np.float32)
            dense = active[
                pivots.sum(axis=1, dtype=np.int16)
                > _PIVOT_DENSITY_THRESHOLD * pivots.shape[1]
            ]
            upper_bounds[dense] = (
                short_scores[dense] + query_matrix[dense] @ self.doc_maxima[:n_long]
            )
            active = np.flatnonzero(
                upper_bounds.max(axis=1) * _ROUNDING_SAFETY_FACTOR >= thresholds
            )
        return active, upper_bounds[active].astype(np.float64) * _ROUNDING_SAFETY_FACTOR


def _iter_pivots(
    upper_bounds: np.ndarray, queries: np.ndarray, top_k: TopK
) -> Iterator[tuple]:
    """Yield growing batches of pivots that still meet the query's threshold, best bounds first."""
    batch_size = top_k.k
    while len(queries):
        cutoffs = top_k.thresholds[queries]
        over_limit = (
            np.count_nonzero(upper_bounds >= cutoffs[:, None], axis=1) > 4 * batch_size
        )
        if over_limit.any():
            cutoffs[over_limit] = np.partition(
                upper_bounds[over_limit], -batch_size, axis=1
            )[:, -batch_size]
        pivots = np.divmod(
            np.flatnonzero(upper_bounds >= cutoffs[:, None]), upper_bounds.shape[1]
        )
        yield pivots
        if not over_limit.any():
            return
        upper_bounds[pivots], batch_size = 0, 8 * batch_size
