"""Tests for language identification with hyperdimensional profiles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.language import ProfileSpace, fit_language_profiles
from tests.llm.support import EDGE_CASE_TEXTS, load_column_by_id, generate_text

EXAMPLES_SCHEMA = "text string, lang string"

# Syllables for three synthetic languages. The first two use the same letters in different orders.
SYLLABLES = {"aa": "tak rem sil", "bb": "kat mer lis", "cc": "жа по ни ку"}


def test_profile_is_weighted_sum_of_bound_trigrams():
    space = ProfileSpace(256)
    normalized_text = " abab ab é "
    counts = Counter(
        normalized_text[start : start + 3] for start in range(len(normalized_text) - 2)
    )
    codes = [
        sum(ord(c) << 21 * position for position, c in enumerate(trigram))
        for trigram in counts
    ]
    expected = np.rint(4 * np.sqrt(list(counts.values()))) @ space.bind(np.array(codes))
    actual = space.profiles(pa.array(["other words", "ABab, 12 ab -- É!", "42", None]))
    assert np.array_equal(actual[1], expected) and not actual[2:].any()


def test_binding_is_sensitive_to_character_order():
    space = ProfileSpace()
    ngrams = np.unique(space.ngrams(pa.array(["abc acb bca aab baa"]))[0])
    vectors = space.bind(ngrams).astype(float)
    similarities = vectors @ vectors.T / space.dimensions
    assert np.abs(similarities - np.eye(len(ngrams))).max() < 0.1


def test_identifies_synthetic_languages_with_edge_cases_and_conflicting_columns(table):
    rng = random.Random(0)
    train_rows = [
        (generate_text(rng, 60, SYLLABLES[lang]), lang) for lang in list(SYLLABLES) * 10
    ]
    train_rows += [train_rows[0]] * 40 + [
        (None, "aa"),
        ("123", "dd"),
        ("no language", None),
    ]
    train_df = table(EXAMPLES_SCHEMA, *train_rows).withColumns(
        {"count": F.lit("x"), "ngram": F.lit("x")}
    )
    profiles = fit_language_profiles(train_df)
    assert profiles.languages == ("aa", "bb", "cc")
    assert np.array_equal(
        profiles.prototypes, fit_language_profiles(train_df.coalesce(1)).prototypes
    )

    test_rows = [
        (generate_text(rng, n, SYLLABLES[k]), k)
        for k in SYLLABLES
        for n in (4, 200_000)
    ]
    test_rows += [(text, "und") for text in (None, "", " ", "12 + 3", "🙂", "\u0301")]
    test_rows += [(text, None) for text in EDGE_CASE_TEXTS[4:]]
    predictions = (
        table(EXAMPLES_SCHEMA, *test_rows)
        .select("lang", profiles.identify("text"))
        .collect()
    )
    for expected, (lang, score) in predictions:
        assert lang == expected if expected else lang in SYLLABLES
        assert score == 0 if lang == "und" else 0 <= score <= 1


def test_handles_ties_empty_training_set_and_too_many_languages(table):
    tied_df = table(EXAMPLES_SCHEMA, ("same words", "zz"), ("same words", "aa"))
    assert tied_df.select(fit_language_profiles(tied_df).identify("text")).first()[
        0
    ] == ("aa", 1.0)
    assert tied_df.select(
        fit_language_profiles(table(EXAMPLES_SCHEMA)).identify("text")
    ).first()[0] == ("und", 0)
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_profiles(tied_df, max_languages=1)


def test_held_out_accuracy(spark, corpus_dir):
    langs, texts = (
        load_column_by_id(corpus_dir, "documents", name) for name in ("lang", "text")
    )
    rows = jobs.document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(texts)
    assert all(
        (r.lang_pred != "und") == any(map(str.isalpha, texts[r.doc_id])) for r in rows
    )
    is_correct = [
        r.lang_pred == langs[r.doc_id]
        for r in rows
        if r.held_out and r.lang_pred != "und"
    ]
    assert len(is_correct) > 150 and np.mean(is_correct) >= 0.98
