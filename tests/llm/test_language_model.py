"""Tests for the deleted interpolation language model against a pure-Python reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import exchange, jobs, language_model
from millrace.llm.language_model import fit_weights, score_texts
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    load_column_by_id,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal


def extract_ngrams(text: str | None, order: int) -> list[list[tuple]]:
    """Return the n-grams of length 1 to ``order`` ending at each token."""
    tokens = [0] * order + words_of(text) + [1]
    ends = range(order + 1, len(tokens) + 1)
    return [[tuple(tokens[end - n : end]) for n in range(1, order + 1)] for end in ends]


def compute_reference_scores(
    rows: list[tuple], order: int, weights: np.ndarray
) -> list[tuple]:
    train_ngrams = [
        g
        for _, text, is_train in rows
        if is_train
        for ngrams in extract_ngrams(text, order)
        for g in ngrams
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    total_tokens = context_counts[()]
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    scored_rows = []
    for doc_id, text, is_train in rows:
        known_tokens, base_score, score = 0, 0.0, 0.0
        for ngrams in extract_ngrams(text, order):
            known_tokens += counts[ngrams[0]] > 0
            base_score += math.log10(
                (counts[ngrams[0]] + 0.1) / (total_tokens + 0.1 * (vocab_size + 1))
            )
            ngrams = [ngram for ngram in ngrams if context_counts[ngram[:-1]]]
            bucket = 64 * len(ngrams) + context_counts[ngrams[-1][:-1]].bit_length()
            estimates = [1 / (vocab_size + 1)] + [
                counts[ngram] / context_counts[ngram[:-1]] for ngram in ngrams
            ]
            assert weights[: len(estimates), bucket].sum() == pytest.approx(1)
            score += math.log10(weights[: len(estimates), bucket] @ estimates)
        scored_rows.append(
            (
                doc_id,
                bool(is_train),
                len(words_of(text)) + 1,
                known_tokens,
                total_tokens,
                base_score,
                score,
            )
        )
    return scored_rows


@pytest.fixture
def fitted(monkeypatch) -> list[np.ndarray]:
    """Capture the interpolation weights of each model fitted during the test."""
    captured_weights = []

    def fit_weights_spy(*histogram):
        captured_weights.append(fit_weights(*histogram))
        return captured_weights[-1]

    monkeypatch.setattr(language_model, "fit_weights", fit_weights_spy)
    return captured_weights


def test_expectation_maximisation_recovers_mixture_weights_per_bucket():
    components = np.array([[0.25] * 4, [0.7, 0.1, 0.1, 0.1], [0.0, 0.0, 0.1, 0.9]])
    mixtures = {130: [0.2, 0.5, 0.3], 140: [0.1, 0.1, 0.8]}
    counts = np.concatenate(
        [10**6 * (mixture @ components) for mixture in mixtures.values()]
    )
    weights = fit_weights(np.repeat(list(mixtures), 4), np.tile(components, 2), counts)
    assert weights[:, list(mixtures)].T == pytest.approx(
        np.array([*mixtures.values()]), abs=0.01
    )
    assert weights[:, 70] == pytest.approx([0.5, 0.5, 0])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_across_blocks_and_shards_with_edge_cases(
    table, monkeypatch, fitted, order
):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 3000)
    monkeypatch.setattr(language_model, "_SHARD_NGRAMS", 3000)
    monkeypatch.setattr(language_model, "_STEP_TOKENS", 100)
    monkeypatch.setattr(exchange, "_FAN_OUT", 6)
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 60)) for _ in range(200)]
    texts += (
        EDGE_CASE_TEXTS * 2 + [generate_text(rng, 5000), "ba " * 2000] + [texts[1]] * 50
    )
    rows = [(n, text, n % 5 > 0) for n, text in enumerate(texts)]
    rows += [rows[1], (None, "ba de", True), (-1, "ba de", None)]
    conflicting_columns = {name: F.lit("x") for name in ("role", "block", "score")}
    docs_df = table(f"{DOCS_SCHEMA}, learn boolean", *rows).withColumns(
        conflicting_columns
    )
    result_df = score_texts(docs_df, F.col("learn"), order, deleted_one_in=4)
    assert_rows_equal(result_df, compute_reference_scores(rows, order, fitted[0]))


def test_model_learns_word_order(table):
    rng = random.Random(0)
    starts = [rng.randrange(50) for _ in range(300)]
    texts = [
        " ".join(f"w{(s + n) % 50}" for n in range(rng.randint(5, 30))) for s in starts
    ]
    docs_df = table(
        DOCS_SCHEMA,
        *enumerate(texts),
        (-1, "w1 w2 w3 w4 w5 w6"),
        (-2, "w6 w5 w4 w3 w2 w1"),
    )
    scores_df = (
        score_texts(docs_df, F.col("doc_id") >= 0)
        .filter("NOT trained")
        .orderBy("doc_id")
    )
    reversed_row, ordered_row = scores_df.collect()
    assert ordered_row.score > ordered_row.base_score + 5 > reversed_row.score + 10


def test_handles_empty_training_set_and_empty_input(table):
    assert_rows_equal(
        score_texts(table(DOCS_SCHEMA, (1, "a b")), F.lit(False)),
        [(1, False, 3, 0, 0, 0.0, 0.0)],
    )
    assert score_texts(table(DOCS_SCHEMA), F.lit(True)).collect() == []


def test_job_outperforms_baseline_on_ten_percent_holdout(spark, corpus_dir):
    texts = load_column_by_id(corpus_dir, "documents", "text")
    held_out_ids = {n for n in texts if zlib.crc32(str(n).encode()) % 10 == 0}
    rows = jobs.language_model_scores(spark, corpus_dir).filter("held_out").collect()
    assert {row.doc_id for row in rows} == held_out_ids
    assert rows[0].train_tokens == sum(
        len(words_of(texts[n])) + 1 for n in texts.keys() - held_out_ids
    )
    assert sum(row.score for row in rows) > 0.95 * sum(row.base_score for row in rows)
