"""Tests for the positive-unlabelled (PU) text quality classifier."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.quality import estimate_prior, fit_quality_model, risk_gradient
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    load_column_by_id,
    generate_text,
)


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9, 1.0])
def test_recovers_class_prior_from_overlapping_score_distributions(prior):
    rng = np.random.default_rng(0)
    n_positives = round(50_000 * prior)
    unlabelled = np.append(
        rng.normal(0.7, 0.08, n_positives), rng.normal(0.3, 0.1, 50_000 - n_positives)
    )
    scores = rng.normal(0.7, 0.08, 20_000), unlabelled
    histograms = [np.histogram(values, 200, (0, 1))[0] for values in scores]
    assert estimate_prior(*histograms) == pytest.approx(prior, abs=0.02)


@pytest.mark.parametrize("shift", [0.0, -3.0], ids=["unbiased", "held at zero"])
def test_non_negative_risk_gradient_matches_finite_differences(shift):
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(50, 3))
    unlabelled = rng.normal(shift, size=(80, 3))

    def compute_risk(weights):
        positive_mean, unlabelled_mean = (
            np.mean(1 / (1 + np.exp(-x @ weights))) for x in (positives, unlabelled)
        )
        return 0.7 * (1 - positive_mean) + max(unlabelled_mean - 0.7 * positive_mean, 0)

    weights = np.array([0.5, 0.2, 0.3])
    expected = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert risk_gradient(positives, unlabelled, 0.7)(weights) == pytest.approx(
        expected, abs=1e-6
    )


def test_rejects_low_quality_text_without_negative_labels(table):
    rng = random.Random(0)

    # Generators for synthetic, deliberately corrupted text.
    noise_generators = [
        lambda: " ".join(str(rng.randrange(10**6)) for _ in range(80)),
        lambda: rng.randbytes(300).hex(),
        lambda: "".join(f"<td>{word}</td>" for word in generate_text(rng, 60).split()),
        lambda: f"{generate_text(rng, 3)} " * 40,
    ]
    texts = [generate_text(rng, rng.randint(20, 300)) for _ in range(600)]
    texts += [
        generate_noise() for generate_noise in noise_generators for _ in range(100)
    ]
    docs_df = table(DOCS_SCHEMA, *enumerate(texts))
    model = fit_quality_model(docs_df, docs_df.filter("doc_id < 200"), sample_size=700)
    accepted_ids = {
        row.doc_id for row in docs_df.filter(model.score("text") >= 0.5).collect()
    }
    assert model.prior == pytest.approx(0.6, abs=0.08)
    assert len(accepted_ids ^ set(range(600))) <= 5


def test_holdout_accuracy_without_label_leakage(spark, corpus_dir):
    labels = load_column_by_id(corpus_dir, "labels", "quality")
    rows = jobs.quality_scores(spark, corpus_dir).collect()
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(rows) == 1000 and np.mean(is_correct) >= 0.97
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )

    docs_df, labels_df = (
        jobs.read_corpus_table(spark, corpus_dir, n) for n in ("documents", "labels")
    )
    flipped_label = F.when(jobs.in_fold(3, 1), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    model = jobs.train_corpus_quality_model(
        docs_df.repartition(5), labels_df.withColumn("quality", flipped_label)
    )
    retrained_scores = dict(docs_df.select("doc_id", model.score("text")).collect())
    assert retrained_scores == {row.doc_id: row.score for row in rows}


def test_handles_edge_case_rows_and_conflicting_columns(table):
    long_text = generate_text(random.Random(0), 300_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
        (51, "A b."),
        (51, "A b."),
        (None, "No id."),
    ]
    docs_df = table(DOCS_SCHEMA, *rows).withColumns(
        {"features": F.lit(1), "trusted": F.lit("x")}
    )
    model = fit_quality_model(
        docs_df, table("doc_id bigint", (50,), (51,), (51,), (None,), (0,), (99,))
    )
    scored_rows = docs_df.select("text", model.score("text")).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        (score > 0) == (text not in EDGE_CASE_TEXTS[:4]) and score <= 1
        for text, score in scored_rows
    )


def test_empty_training_set_gives_neutral_score_to_text_with_words(table):
    model = fit_quality_model(table(DOCS_SCHEMA), table("doc_id bigint"))
    scores = (
        table(DOCS_SCHEMA, (1, "Some words."), (2, None))
        .select(model.score("text"))
        .collect()
    )
    assert [score for (score,) in scores] == [0.5, 0.0]
