"""Tests for BPE-dropout using SentencePiece, a reference encoder and round-trip checks."""

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import arrays, jobs
from millrace.llm.merge_dropout import SentencePieceCodec, Vocabulary
from millrace.llm.tokenizing import read_tokenizer
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    load_column_by_id,
    generate_text,
)
from tests.support import get_executed_plan

MODEL = "piece_bpe_32k.model"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "the",
    "a",
    "in",
    "er",
    "tion",
    "=" * 40,
    ".",
    "é",
    "日",
    "🦩",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=read_tokenizer(MODEL)[1])


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(read_tokenizer(MODEL)[1])


def encode(
    vocabulary, texts: list[str], dropout: float, key: int = 5
) -> list[list[int]]:
    ids, offsets = vocabulary.encode(
        texts, np.full(len(texts), key, np.uint64), dropout
    )
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


def reference_bpe_encode(library, text: str, dropout: float, key: int = 5) -> list[str]:
    """Encode the whole text by repeatedly applying the top-scoring merge not dropped by the hash."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁") if text else ""))
    while True:
        candidates = []
        for index, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            if merged_id := library.piece_to_id(left + right):
                hash_input = (key + offset) * int(arrays.GOLDEN_GAMMA) % 2**64
                hash_input ^= library.piece_to_id(left) << 32 | merged_id
                if (
                    arrays.mix64(np.array([hash_input], np.uint64))[0] >> 32
                    >= dropout * 2**32
                ):
                    candidates.append(
                        (-library.get_score(merged_id), index, offset, left + right)
                    )
        if not candidates:
            return [piece for _, piece in symbols]
        _, index, offset, piece = min(candidates)
        symbols[index : index + 2] = [(offset, piece)]


@settings(deadline=None)
@given(TEXTS | st.lists(st.text(st.characters(exclude_characters="▁", codec="utf-8"))))
def test_ids_match_sentencepiece_without_dropout(library, vocabulary, texts):
    assert encode(vocabulary, texts, 0) == [library.encode(text) for text in texts]


@settings(deadline=None, max_examples=50)
@given(TEXTS, st.sampled_from([0.1, 0.5, 1.0]))
def test_ids_match_reference_encoder_with_dropout(library, vocabulary, texts, dropout):
    for text, ids in zip(texts, encode(vocabulary, texts, dropout)):
        expected_ids = library.piece_to_id(reference_bpe_encode(library, text, dropout))
        assert [n for n in ids if not library.is_byte(n)] == [
            n for n in expected_ids if n
        ]
        assert library.decode(ids) == text


@settings(deadline=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8")) | st.sampled_from(EDGE_CASE_TEXTS[1:-1])
    )
)
def test_arbitrary_text_round_trips(vocabulary, texts):
    id_lists = pa.array(encode(vocabulary, texts, 0.3), pa.list_(pa.int32()))
    assert vocabulary.decode(id_lists).to_pylist() == texts


def test_very_long_word_matches_sentencepiece(library, vocabulary):
    word = "intheater" * 30_000
    assert encode(vocabulary, [word], 0) == [library.encode(word)]


def test_merges_are_dropped_at_configured_rate(library, vocabulary):
    (ids,) = encode(vocabulary, [" ".join("a" * 20_000)], 0.1)
    assert ids.count(library.piece_to_id("a")) == pytest.approx(2000, abs=150)


def test_edge_case_encoding_depends_on_seed_and_key_but_not_partitioning(spark, table):
    long_text = generate_text(random.Random(0), 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (50, long_text),
        (50, long_text),
    ]
    docs_df = table(DOCS_SCHEMA, *rows).withColumn("ids", F.lit("x"))
    codec = SentencePieceCodec(spark, MODEL)

    def encode_by_doc_id(df, seed):
        encoded_df = df.withColumn(
            "ids", codec.encode("text", 0.1, seed, F.col("doc_id"))
        )
        decoded_rows = encoded_df.withColumn("back", codec.decode("ids")).collect()
        assert len(decoded_rows) == len(rows) and all(
            row.back == row.text for row in decoded_rows
        )
        return {row.doc_id: row.ids for row in decoded_rows}

    baseline = encode_by_doc_id(docs_df, 1)
    assert baseline[0] is None and baseline[1] == []
    assert baseline == encode_by_doc_id(docs_df.repartition(2), 1)
    assert baseline[None] != baseline[50] != encode_by_doc_id(docs_df, 2)[50]
    assert table(DOCS_SCHEMA).select(codec.decode(codec.encode("text"))).collect() == []


def test_decode_handles_null_special_and_invalid_ids(vocabulary, library):
    word_ids = library.encode("word")
    id_lists = pa.array(
        [None, [], [1, *word_ids, 2], [32_000], [-1], [None], [258]],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(id_lists).to_pylist() == [
        None,
        "",
        "word",
        None,
        None,
        None,
        "\ufffd",
    ]


def test_job_output_decodes_with_sentencepiece(spark, corpus_dir, library):
    texts = load_column_by_id(corpus_dir, "documents", "text")
    rows = jobs.sampled_segmentations(spark, corpus_dir).collect()
    assert {row.doc_id: library.decode(row.ids) for row in rows} == texts
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in rows)
    baseline_count = sum(map(len, library.encode(list(texts.values()))))
    assert (
        1.05 * baseline_count < sum(row.n_tokens for row in rows) < 1.4 * baseline_count
    )


def test_job_encodes_and_decodes_in_one_python_worker(spark, table, tmp_path):
    docs_df = table(DOCS_SCHEMA, *enumerate(EDGE_CASE_TEXTS))
    codec = SentencePieceCodec(spark, MODEL)
    # Add a synthetic row with an invalid UTF-8 byte, which cannot round-trip.
    docs_df = docs_df.union(spark.sql("SELECT 99L, CAST(X'61FF' AS string)"))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.sampled_segmentations(spark, str(tmp_path))
    plan = get_executed_plan(result_df)
    assert plan.count("ArrowEvalPython") == plan.count("piece_ids(") == 1

    encoded_df = docs_df.withColumn("ids", codec.encode("text", key=F.col("doc_id")))
    expected_df = encoded_df.select(
        "doc_id", "ids", codec.decode("ids").eqNullSafe(F.col("text"))
    )
    rows = result_df.drop("n_tokens").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, expected_df.collect()))
    assert [row.doc_id for row in rows if not row.lossless] == [99]
