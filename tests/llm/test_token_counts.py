"""Tests for cached tokenization and two-tier token counting against the tokenizer libraries."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.token_counts import with_token_counts
from millrace.llm.tokenizing import CachingTokenizer, read_tokenizer
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    load_column_by_id,
    generate_text,
)
from tests.support import assert_rows_equal, get_executed_plan

TOKENIZER_FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    "\u2003",
    "\x1c",
    "▁",
    "the",
    "a",
    "'s",
    "7",
]
FRAGMENTS += [".", "é", "日", "<|endoftext|>", "<s>"]


@cache
def small_cache(name: str) -> CachingTokenizer:
    return CachingTokenizer(*read_tokenizer(name), cache_size=16)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_pretokenization_and_caching_preserve_token_ids(library_ids, name):
    reference_encode = library_ids(name)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
        )
    )
    def assert_ids_match(texts):
        ids, offsets = small_cache(name).encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == list(map(reference_encode, texts))

    assert_ids_match()


def test_rank_based_merging_matches_library_for_all_supported_characters(library_ids):
    text = " ".join(f"a{c}b {c}{c} 1{c} .{c}\n{c}" for c in map(chr, range(0x600)))
    assert small_cache(TOKENIZER_FILES[1]).encode(pa.array([text]))[
        0
    ].tolist() == library_ids(TOKENIZER_FILES[1])(text)


@pytest.mark.parametrize("name", TOKENIZER_FILES[:2])
def test_common_tokenizers_pretokenize_at_word_boundaries(name):
    assert np.diff(
        small_cache(name).pretokens(pa.array(["a b  c", None]))[1]
    ).tolist() == [3, 0]


@pytest.mark.parametrize(
    "name, table_size",
    [(TOKENIZER_FILES[0], 2**17), (TOKENIZER_FILES[0], 0), (TOKENIZER_FILES[1], 20)],
)
def test_edge_case_counts_match_library_for_any_lookup_table_size(
    table, library_ids, name, table_size
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(random.Random(0), 250_000)),
        (4, "a"),
        (4, "a"),
    ]
    docs_df = table(DOCS_SCHEMA, *rows).withColumns(
        {"n_tokens": F.lit("x"), "key": F.lit("kept")}
    )
    encode = library_ids(name)
    expected = [(*row, len(encode(row[1])), "kept") for row in rows]
    assert_rows_equal(with_token_counts(docs_df, name, table_size=table_size), expected)


def test_empty_input_returns_no_rows(table):
    assert with_token_counts(table(DOCS_SCHEMA), TOKENIZER_FILES[0]).collect() == []


def test_job_returns_exact_counts_without_shuffle(spark, corpus_dir, library_ids):
    encode = library_ids(TOKENIZER_FILES[0])
    texts = load_column_by_id(corpus_dir, "documents", "text")
    counts = {doc_id: len(encode(text)) for doc_id, text in texts.items()}
    result_df = jobs.document_token_counts(spark, corpus_dir)
    assert_rows_equal(
        result_df,
        [(n, len(texts[n].encode()), counts[n], counts[n] > 4096) for n in texts],
    )
    assert "Exchange" not in get_executed_plan(result_df)
