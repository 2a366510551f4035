"""Tests for minimum bin slack packing: solver versus brute force, and layout round trips."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    tokenize_into_pieces,
    pack_pieces,
    plan_packing_patterns,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    load_column_by_id,
    generate_text,
)
from tests.support import assert_rows_equal

TOKENIZER = "byte_bpe_50k.json"
HISTOGRAMS = st.dictionaries(st.integers(1, 40), st.integers(1, 6), max_size=5)


def get_validated_sequence_lengths(pieces: list) -> list[int]:
    """Return each sequence's length, asserting that pieces and sequence IDs are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert sorted(lengths) == list(range(len(lengths)))
    return [lengths[sequence_id] for sequence_id in sorted(lengths)]


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 90))
def test_subset_sum_matches_brute_force_optimum(available, capacity):
    selected = solve_subset_sum(available, capacity)
    candidates = product(
        *[range(0, size * (count + 1), size) for size, count in available.items()]
    )
    assert sum(selected.elements()) == max(
        total for total in map(sum, candidates) if total <= capacity
    )
    assert selected <= Counter(available)


@settings(deadline=None)
@given(HISTOGRAMS, st.sampled_from([1, 10**9]))
def test_plan_assigns_each_piece_once_with_bounded_pattern_count(histogram, scale):
    histogram = {length: count * scale for length, count in histogram.items()}
    patterns = plan_packing_patterns(histogram, 40)
    assigned = Counter()
    for lengths, repeats in patterns:
        assert sum(lengths) <= 40
        assigned += {length: lengths.count(length) * repeats for length in lengths}
    assert assigned == Counter(histogram) and len(patterns) <= 30


def test_plan_finds_exact_fit_missed_by_first_fit_decreasing():
    assert plan_packing_patterns({4: 2, 3: 4}, 10) == [([4, 3, 3], 2)]


def test_edge_case_rows_round_trip_through_packed_sequences(table, library_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(random.Random(0), 3000)),
    ] + [(40, "a b c")] * 300
    docs_df = table(DOCS_SCHEMA, *rows).withColumns(
        {"length": F.lit("x"), "ids": F.lit("x")}
    )
    pieces_df = tokenize_into_pieces(docs_df, TOKENIZER, 1, 64).withColumns(
        {"lane": F.lit(0), "offset": F.lit(9)}
    )
    packed_df = pack_pieces(pieces_df, 64, lanes=5)
    packed_rows = packed_df.collect()
    assert_rows_equal(pack_pieces(pieces_df.repartition(3), 64, lanes=5), packed_rows)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 0, 64).collect()
    }
    encode, texts = library_ids(TOKENIZER), dict(rows)
    expected = {doc_id: encode(text) + [1] for doc_id, text in texts.items()}
    for piece in packed_rows:
        ids = sequences[piece.sequence_id].input_ids[
            piece.offset : piece.offset + piece.length
        ]
        assert ids == expected[piece.doc_id][piece.start : piece.start + 64]
        assert piece.doc_tokens == len(expected[piece.doc_id])
    expected_starts = [
        (n, start) for n, _ in rows for start in range(0, len(expected[n]), 64)
    ]
    assert Counter((piece.doc_id, piece.start) for piece in packed_rows) == Counter(
        expected_starts
    )
    assert max(get_validated_sequence_lengths(packed_rows)) == 64


@pytest.mark.parametrize("text, padded", [("a b c", 4), ("a b", 16)])
def test_sequence_is_padded_unless_length_is_power_of_two(table, text, padded):
    packed_df = pack_pieces(
        tokenize_into_pieces(table(DOCS_SCHEMA, (1, text)), TOKENIZER, 1, 16), 16
    )
    assert len(assemble_sequences(packed_df, 0, 16).first().input_ids) == padded


def test_handles_empty_input_and_rejects_oversized_piece(table):
    assert jobs.build_packing_layout(table(DOCS_SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(table("length bigint", (9,)), 8)


def test_job_packs_all_tokens_with_under_one_percent_padding(
    spark, corpus_dir, library_ids
):
    encode, expected = library_ids(TOKENIZER), []
    for doc_id, text in load_column_by_id(corpus_dir, "documents", "text").items():
        ids = np.array(encode(text) + [1], "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    pieces = jobs.packed_pieces(spark, corpus_dir).collect()
    assert_rows_equal([piece[:5] for piece in pieces], expected)
    lengths = get_validated_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)
