"""Tests for the NumPy primitives against pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import arrays
from millrace.llm.tasks import rebatch_by_bytes
from millrace.llm.texts import build_shingle_sets, split_words
from tests.llm.support import EDGE_CASE_TEXTS, words_of

UINT64_VALUES = st.integers(0, 2**64 - 1)
TEXTS = st.lists(
    st.none() | st.text("abAB \t\né\x00", max_size=60), min_size=1, max_size=8
)


@settings(deadline=None)
@given(
    st.sets(UINT64_VALUES | st.integers(0, 20)),
    st.lists(UINT64_VALUES | st.integers(0, 20)),
)
def test_hash_table_lookup_matches_dict(keys, extra_keys):
    expected = {key: index for index, key in enumerate(keys)}
    hash_table = arrays.HashTable.of(
        np.array(list(keys), np.uint64), np.arange(len(keys))
    )
    lookup_keys = [*keys, *extra_keys]
    assert hash_table.get(np.array(lookup_keys, np.uint64)).tolist() == [
        expected.get(k, -1) for k in lookup_keys
    ]


@settings(deadline=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)))
def test_integer_compression_round_trips(values):
    assert (
        arrays.decompress_ints(
            arrays.compress_ints(np.array(values, np.int64))
        ).tolist()
        == values
    )


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = texts + EDGE_CASE_TEXTS[:-1]
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert actual.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = actual.hashes.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_set_sizes_match_reference(texts, width):
    _, offsets = build_shingle_sets(split_words(pa.array(texts, pa.string())), width)
    for size, words in zip(np.diff(offsets), map(words_of, texts)):
        starts = range(max(len(words) - width + 1, bool(words)))
        assert size == len({tuple(words[start : start + width]) for start in starts})


def test_rebatch_by_bytes_limits_batch_size_and_preserves_rows():
    texts = ["x" * 700] * 50 + ["y" * 9000, None] + [""] * 100
    batches = pa.table({"text": texts}).to_batches(7)
    actual = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 4000)]
    assert sum(actual, []) == texts
    assert ["y" * 9000] in actual and max(map(len, actual)) <= 16
