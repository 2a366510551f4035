"""Score texts with an n-gram language model smoothed by deleted interpolation.

The probability of a token is a mixture of the uniform distribution and the maximum-likelihood
estimates of each order (Jelinek and Mercer, 1980). Contexts are bucketed by frequency, and each
bucket has its own mixture weights. To learn them, a subset of the training texts is held out
("deleted") from the counts, and expectation-maximisation (EM) fits the weights to that subset.

The model is never collected on one machine. The corpus is split into blocks and the n-grams are
partitioned into shards. Each block sends its distinct n-grams and local counts to their shards and
receives the global counts back, so even the most frequent n-gram is shuffled only once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from millrace.errors import ConvergenceError
from millrace.llm import arrays
from millrace.llm.exchange import (
    MESSAGE_SCHEMA,
    Exchange,
    get_shard_id,
    unpack_messages,
)
from millrace.llm.tasks import rebatch_by_bytes
from millrace.llm.texts import split_words
from millrace.operators.ordered import with_global_row_number
from millrace.storage.scratch import materialize

_BLOCK_BYTES = 12 * 2**20
_SHARD_NGRAMS = 2**21
_STEP_TOKENS = 2**17

# Block roles: held-out training texts, retained training texts, and texts that are only scored.
_ROLES = _DELETED, _RETAINED, _SCORED_ONLY = range(3)

# Sentinel hashes for the end-of-text token and the start-of-text context.
_END, _START = arrays.mix64(np.array([1, 2], np.uint64))

_SMOOTHING_PSEUDOCOUNT = 0.1
_COUNT_CLASSES = 64
_BINS_PER_OCTAVE = 4
_EM_TOLERANCE = 1e-7
_MAX_EM_ITERATIONS = 10_000

_BLOCK_SCHEMA = "role bigint, doc_ids array<bigint>, lengths array<bigint>, words binary, tokens binary"
_SCORE_SCHEMA = """
    doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, base_score double, score double
"""


def score_texts(
    docs: DataFrame, train: Column, order: int = 2, deleted_one_in: int = 10
) -> DataFrame:
    """Train an n-gram model of ``order`` on the rows matching ``train``, and score all ``docs``.

    A text's tokens are its words plus an end-of-text token. Returns one row per input row:

    - ``doc_id``, and ``trained``, which is false where ``train`` is false or null;
    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens``;
    - ``base_score``, the text's log10 probability under an add-0.1 unigram baseline;
    - ``score``, its log10 probability under the model.

    One in ``deleted_one_in`` training texts is held out to fit the weights. The split is by text
    hash, so duplicates land on the same side. The final counts include the held-out texts.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Rows with
    null or duplicate ids are counted and scored like any other. Other columns are ignored. Without
    training rows every token is the unknown word, so all scores are 0. Empty input returns no rows.
    """
    if not 1 <= order <= 3 or deleted_one_in < 2:
        raise ValueError("order must be 1 to 3, and deleted_one_in at least 2")
    text = F.col("text").cast("string")
    is_held_out = F.pmod(F.xxhash64(text), F.lit(deleted_one_in)) == 0
    role = (
        F.when(train & is_held_out, _DELETED)
        .when(train, _RETAINED)
        .otherwise(_SCORED_ONLY)
    )
    texts = docs.select(F.col("doc_id").cast("bigint"), text, role.alias("role"))
    blocks = _build_numbered_blocks(texts)

    role_stats = np.zeros((len(_ROLES), 3), np.int64)
    by_role = blocks.select("role", F.posexplode("lengths")).groupBy("role")
    for row in by_role.agg(
        F.sum("col"), F.count("*"), F.count_if(F.col("pos") == 0)
    ).collect():
        role_stats[row.role] = row[1:]
    token_counts, text_counts, block_counts = role_stats.T.tolist()
    shard_exchange = Exchange(sum(token_counts) * order // _SHARD_NGRAMS + 1)
    block_exchange = Exchange(sum(block_counts))

    requests = blocks.mapInArrow(
        lambda batches: _emit_count_requests(batches, order, shard_exchange),
        MESSAGE_SCHEMA,
    )
    responses = shard_exchange.deliver(requests).applyInArrow(
        lambda shard: _aggregate_shard_counts(shard, block_exchange),
        f"{MESSAGE_SCHEMA}, words bigint",
    )
    responses = materialize(responses)
    vocab_size = responses.agg(F.sum("words")).first()[0] or 0
    retained_totals = _CorpusTotals(
        token_counts[_RETAINED], text_counts[_RETAINED], vocab_size
    )
    train_totals = _CorpusTotals(
        sum(token_counts[:_SCORED_ONLY]), sum(text_counts[:_SCORED_ONLY]), vocab_size
    )

    held_out = blocks.where(F.col("role") == _DELETED).groupBy("block")
    held_out = held_out.cogroup(
        block_exchange.deliver(responses, below=block_counts[_DELETED])
    )
    weights = fit_weights(*_build_held_out_histogram(held_out, retained_totals, order))
    cogrouped = blocks.groupBy("block").cogroup(block_exchange.deliver(responses))
    scores = cogrouped.applyInArrow(
        lambda block, block_responses: _score_block(
            _Block.of(block), block_responses, train_totals, weights
        ),
        _SCORE_SCHEMA,
    )
    scores = scores.withColumn(
        "train_tokens", F.lit(train_totals.tokens).cast("bigint")
    )
    return scores.select(*scores.columns[:4], "train_tokens", "base_score", "score")


@dataclass(frozen=True)
class _CorpusTotals:
    """Token count, text count and vocabulary size used to normalise n-gram counts."""

    tokens: int
    texts: int
    words: int


@dataclass(frozen=True)
class _Block:
    """A batch of texts with the same role, stored as flat token hashes with per-text offsets."""

    number: int
    role: int
    doc_ids: pa.Array
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "_Block":
        row = {name: rows[name][0] for name in rows.column_names}
        word_hashes = arrays.decompress_ints(row["words"].as_py(), np.uint64)
        tokens = word_hashes[arrays.decompress_ints(row["tokens"].as_py())]
        offsets = arrays.lengths_to_offsets(row["lengths"].values.to_numpy())
        return cls(
            row["block"].as_py(),
            row["role"].as_py(),
            row["doc_ids"].values,
            tokens,
            offsets,
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return keys of the (k + 1)-grams ending at each token in row ``k``; unigram keys are odd."""
        keys = np.tile(self.tokens | 1, (order, 1))
        for k in range(1, order):
            contexts = _lag_values(keys[k - 1], self.bounds, _START + k)
            keys[k] = arrays.mix64(contexts * arrays.GOLDEN_GAMMA + self.tokens) << 1
        return keys

    def counts(
        self, order: int, responses: pa.Table, retained_only: bool
    ) -> Iterator[tuple]:
        """Yield the global n-gram counts and text offsets for each chunk of texts."""
        positions, total_counts, retained_counts = unpack_messages(responses)
        counts_by_rank = np.empty_like(total_counts)
        counts_by_rank[positions] = retained_counts if retained_only else total_counts
        del positions, total_counts, retained_counts
        counts = counts_by_rank[_dense_ranks(self.ngrams(order).ravel())].reshape(
            order, -1
        )
        for chunk in arrays.slices(np.diff(self.bounds), _STEP_TOKENS):
            offsets = self.bounds[chunk.start : chunk.stop + 1]
            yield counts[:, offsets[0] : offsets[-1]], offsets - offsets[0]


def _lag_values(values: np.ndarray, offsets: np.ndarray, fill_value: int) -> np.ndarray:
    """Return the previous token's value, or ``fill_value`` at the start of each text."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each key among the sorted distinct keys."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(arrays.run_start_mask(keys[order]), dtype=np.int32) - 1
    return ranks


def _build_numbered_blocks(texts: DataFrame) -> DataFrame:
    """Split texts into materialized blocks, numbered from 0 in role order."""
    blocks = texts.mapInArrow(_split_into_blocks, _BLOCK_SCHEMA)
    blocks = materialize(blocks.withColumn("id", F.monotonically_increasing_id()))
    row_numbers = with_global_row_number(
        blocks.select("role", "id"), ["role", "id"], "number"
    )
    return blocks.join(
        materialize(row_numbers.selectExpr("id", "number - 1 AS block")), "id"
    )


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BLOCK_BYTES):
        for role in sorted(batch["role"].unique().to_pylist()):
            texts = batch.filter(pc.equal(batch["role"], role))
            words = split_words(texts["text"])
            encoded = pa.array(
                np.insert(words.hashes, words.bounds[1:], _END)
            ).dictionary_encode()
            yield pa.record_batch(
                {
                    "role": [role],
                    "doc_ids": arrays.to_list_array(texts["doc_id"], [0, len(texts)]),
                    "lengths": [words.counts + 1],
                    "words": [arrays.compress_ints(encoded.dictionary.to_numpy())],
                    "tokens": [arrays.compress_ints(encoded.indices.to_numpy())],
                }
            )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shard_exchange: Exchange
) -> Iterator[pa.RecordBatch]:
    """Send each block's distinct n-grams to their shards, with count, position and sender id."""
    for block in (
        _Block.of(batch[i : i + 1]) for batch in batches for i in range(len(batch))
    ):
        ngrams, counts = np.unique(block.ngrams(order), return_counts=True)
        sender_ids = np.broadcast_to(
            block.number * len(_ROLES) + block.role, len(ngrams)
        )
        columns = (ngrams, counts, np.arange(len(ngrams)), sender_ids)
        yield from shard_exchange.send(
            block.number, shard_exchange.shard_of(ngrams), *columns
        ).to_batches()


def _aggregate_shard_counts(shard: pa.Table, block_exchange: Exchange) -> pa.Table:
    """Sum a shard's n-gram counts. The first response also holds its training vocabulary size."""
    ngrams, counts, positions, sender_ids = unpack_messages(shard)
    (block_ids, roles), ranks = np.divmod(
        sender_ids.astype(np.int32), len(_ROLES)
    ), _dense_ranks(ngrams)
    total_counts = np.bincount(ranks, counts * (roles != _SCORED_ONLY))
    retained_counts = np.bincount(ranks, counts * (roles == _RETAINED))[ranks] * (
        roles == _DELETED
    )
    responses = block_exchange.send(
        get_shard_id(shard), block_ids, positions, total_counts[ranks], retained_counts
    )
    vocab_size = np.count_nonzero(
        total_counts[np.flatnonzero(np.bincount(ranks[ngrams & 1 == 1]))]
    )
    return responses.append_column("words", [[vocab_size] + [0] * (len(responses) - 1)])


def _estimate_probabilities(
    counts: np.ndarray, offsets: np.ndarray, totals: _CorpusTotals
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its probability under the uniform model and each order.

    A bucket encodes the length of the longest observed context and the log2 bin of its count.
    """
    order, num_tokens = counts.shape
    buckets = np.zeros(num_tokens, np.int64)
    estimates = np.zeros((order + 1, num_tokens))
    estimates[0] = 1 / (totals.words + 1)
    context_counts = np.full(num_tokens, totals.tokens)
    for k in range(order):
        seen = context_counts > 0
        np.divide(counts[k], context_counts, out=estimates[k + 1], where=seen)
        np.add(
            np.frexp(context_counts)[1],
            (k + 1) * _COUNT_CLASSES,
            out=buckets,
            where=seen,
        )
        context_counts = _lag_values(counts[k], offsets, totals.texts)
    return buckets, estimates


def _build_held_out_histogram(
    held_out: PandasCogroupedOps, retained_totals: _CorpusTotals, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a histogram of the held-out tokens as buckets, estimates and frequencies.

    Estimates use the retained counts and are quantised on a log scale to bound the number of cells.
    """
    shape = [(order + 1) * _COUNT_CLASSES] + [_COUNT_CLASSES * _BINS_PER_OCTAVE] * order

    def build_block_histogram(block: pa.Table, responses: pa.Table) -> pa.Table:
        cells = []
        for counts, offsets in _Block.of(block).counts(
            order, responses, retained_only=True
        ):
            buckets, estimates = _estimate_probabilities(
                counts, offsets, retained_totals
            )
            neg_log_probs = -np.log2(
                estimates[1:], out=np.zeros(counts.shape), where=counts > 0
            )
            levels = np.rint(neg_log_probs * _BINS_PER_OCTAVE).astype(np.int64) + (
                counts > 0
            )
            cells.append(np.ravel_multi_index([buckets, *levels], shape))
        return pa.table(
            list(np.unique(np.concatenate(cells), return_counts=True)), ["cell", "n"]
        )

    histogram = held_out.applyInArrow(build_block_histogram, "cell bigint, n bigint")
    histogram = histogram.groupBy("cell").sum("n").toArrow().sort_by("cell")
    buckets, *levels = np.unravel_index(histogram[0].to_numpy(), shape)
    estimates = [
        (level > 0) * 2.0 ** ((1 - level) / _BINS_PER_OCTAVE) for level in levels
    ]
    uniform = np.full(len(buckets), 1 / (retained_totals.words + 1))
    return buckets, np.array([uniform, *estimates]), histogram[1].to_numpy()


def fit_weights(
    buckets: np.ndarray, estimates: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by component and bucket, using EM to maximise the events' likelihood.

    A component whose context is unseen in a bucket has zero weight there. The others each get a
    pseudocount of one, so a bucket with no observations weights them equally.
    """
    components = np.arange(len(estimates))
    pseudocounts = (components[:, None] <= components.repeat(_COUNT_CLASSES)).astype(
        float
    )
    weights, log_likelihood = pseudocounts / pseudocounts.sum(axis=0), -np.inf
    for _ in range(_MAX_EM_ITERATIONS):
        weighted_probs = weights[:, buckets] * estimates
        mixture = weighted_probs.sum(axis=0)
        previous = log_likelihood
        log_likelihood = frequencies @ np.log(mixture) / max(frequencies.sum(), 1)
        if abs(log_likelihood - previous) < _EM_TOLERANCE:
            return weights
        expected_counts = [
            np.bincount(buckets, p * frequencies / mixture, weights.shape[1])
            for p in weighted_probs
        ]
        weights = (pseudocounts + expected_counts) / (
            pseudocounts + expected_counts
        ).sum(axis=0)
    raise ConvergenceError(
        f"the mixture weights were still moving after {_MAX_EM_ITERATIONS} steps"
    )


def _score_block(
    block: _Block, responses: pa.Table, totals: _CorpusTotals, weights: np.ndarray
) -> pa.Table:
    chunk_sums = []
    for counts, offsets in block.counts(
        len(weights) - 1, responses, retained_only=False
    ):
        buckets, estimates = _estimate_probabilities(counts, offsets, totals)
        baseline = (counts[0] + _SMOOTHING_PSEUDOCOUNT) / (
            totals.tokens + _SMOOTHING_PSEUDOCOUNT * (totals.words + 1)
        )
        mixture = sum(
            weight[buckets] * estimate for weight, estimate in zip(weights, estimates)
        )
        token_metrics = (counts[0] > 0, np.log10(baseline), np.log10(mixture))
        chunk_sums.append(
            [arrays.row_sums(values, offsets) for values in token_metrics]
        )
    known_counts, base_scores, scores = map(np.concatenate, zip(*chunk_sums))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trained": np.full(len(known_counts), block.role != _SCORED_ONLY),
            "n_tokens": np.diff(block.bounds),
            "n_known": known_counts,
            "base_score": base_scores,
            "score": scores,
        }
    )
