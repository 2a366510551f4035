"""Tests for block-max WAND search against brute-force BM25 scoring."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import arrays, jobs, jobs_sql, wand
from millrace.llm.search import build_index
from millrace.llm.texts import split_words
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text, words_of
from tests.support import assert_matches_sql

QUERIES_SCHEMA = "query_id bigint, text string"


def brute_force_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    doc_term_freqs = [(doc_id, Counter(words_of(text))) for doc_id, text in docs]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    mean_length = sum(term_freqs.total() for _, term_freqs in doc_term_freqs) / len(
        docs
    )
    hits = []
    for query_id, text in queries:
        scores, query_terms = [], set(words_of(text))
        for doc_id, term_freqs in doc_term_freqs:
            length_norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
            weights = [
                math.log(
                    1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                * (term_freqs[term] * 2.2 / (term_freqs[term] + length_norm))
                for term in query_terms & term_freqs.keys()
            ]
            scores += [(-math.fsum(weights), doc_id)] if weights else []
        top_k = enumerate(sorted(scores)[:k], 1)
        hits += [
            (query_id, rank, doc_id, pytest.approx(-neg_score))
            for rank, (neg_score, doc_id) in top_k
        ]
    return hits


def test_pruning_skips_most_documents_without_changing_results():
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(5, 120)) for _ in range(6000)]
    query_texts = [generate_text(rng, 6) for _ in range(20)]
    doc_terms = split_words(pa.array(texts))
    query_terms = split_words(pa.array(query_texts))
    doc_term_hashes = arrays.distinct_per_row(doc_terms.hashes, doc_terms.bounds)[0]
    query_term_hashes, offsets = arrays.distinct_per_row(
        query_terms.hashes, query_terms.bounds
    )
    vocabulary, term_indices = np.unique(query_term_hashes, return_inverse=True)
    bm25 = wand.Bm25(len(texts), doc_terms.counts.mean())
    idf = bm25.idf(
        np.array([np.count_nonzero(doc_term_hashes == term) for term in vocabulary])
    )
    queries = wand.QueryBatch(vocabulary, idf, term_indices, offsets)
    top_k = wand.TopK(np.zeros(len(query_texts)), 1)
    for segment_data in wand.build_segments(np.arange(len(texts)), pa.array(texts)):
        wand.Segment(segment_data, queries, bm25).search(queries, top_k)
    actual = [
        (n, 1, top_k.doc_ids[n, 0], top_k.scores[n, 0]) for n in range(len(query_texts))
    ]
    assert actual == brute_force_search(
        list(enumerate(texts)), list(enumerate(query_texts)), 1
    )
    assert top_k.offers < 0.01 * len(texts) * len(query_texts)


def test_duplicate_documents_share_one_segment_entry():
    (segment_data,) = wand.build_segments(
        np.arange(9000)[::-1], pa.array(["a b"] * 9000)
    )
    assert segment_data["doc_ids"][0].as_py() == [list(range(9000))]
    assert segment_data["holders"][0].as_py() == [9000, 9000]


def test_indexing_a_shard_does_not_copy_its_texts():
    texts = pa.array([f"{n} " + ("long" * 7 + " ") * 100 for n in range(3000)])
    baseline_bytes = pa.total_allocated_bytes()
    for _ in wand.build_segments(np.arange(len(texts)), texts):
        assert pa.total_allocated_bytes() - baseline_bytes < texts.nbytes / 10


def test_segment_load_peak_memory_is_under_twice_retained_memory():
    words = " ".join(map(str, range(1000)))
    texts = pa.array([f"{words} {n}" for n in range(1000)])
    (segment_data,) = wand.build_segments(np.arange(1000), texts)
    vocabulary = split_words(pa.array([words])).hashes
    queries = wand.QueryBatch(
        vocabulary, np.ones(1000), np.arange(1000), np.array([0, 1000])
    )
    tracemalloc.start()
    segment = wand.Segment(segment_data, queries, wand.Bm25(1000, 1001))
    retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert segment.sizes.sum() == 1000 * 1000
    assert peak_bytes < 2 * retained_bytes


@pytest.mark.parametrize("k, block_terms", [(3, 2**22), (40, 1500)])
def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(
    table, monkeypatch, k, block_terms
):
    monkeypatch.setattr(wand, "_SEGMENT_DOCS", 40)
    monkeypatch.setattr(wand, "_BLOCK_LENGTH", 4)
    monkeypatch.setattr(wand, "_BLOCKS_PER_POSTING", 20)
    rng = random.Random(k)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(400)]
    texts += EDGE_CASE_TEXTS + [generate_text(rng, 20_000)] + [texts[0]] * 200
    queries = list(
        enumerate(texts[:20] + EDGE_CASE_TEXTS + [texts[-201], "unheard of"])
    )
    rng.shuffle(texts)
    docs = [(300 - n, text) for n, text in enumerate(texts)]
    result_df = build_index(table(DOCS_SCHEMA, *docs)).search(
        table(QUERIES_SCHEMA, *queries), k, block_terms
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_search(
        docs, queries, k
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(table):
    docs = [(1, "a b"), (1, "a b"), (2, "c"), (3, None)]
    conflicting_columns = {name: F.lit("x") for name in ("terms", "block", "score")}
    index = build_index(
        table(DOCS_SCHEMA, *docs, (None, "a")).withColumns(conflicting_columns)
    )
    queries_df = table(
        QUERIES_SCHEMA, (7, "a"), (7, "a"), (7, "c a"), (None, "a")
    ).withColumns(conflicting_columns)
    assert sorted(map(tuple, index.search(queries_df).collect())) == brute_force_search(
        docs, [(7, "a c")], 9
    )
    assert index.search(table(QUERIES_SCHEMA)).collect() == []


def test_empty_index_returns_no_results(table):
    assert (
        build_index(table(DOCS_SCHEMA))
        .search(table(QUERIES_SCHEMA, (1, "a")))
        .collect()
        == []
    )


def test_job_matches_reference_sql(spark, corpus_dir):
    result_df = jobs.similar_documents(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, jobs_sql.SIMILAR_DOCUMENTS)
