"""Vectorised extraction of words, shingles and characters. Null texts are treated as empty.

A word is a run of bytes other than ASCII whitespace, with A-Z lowercased. Words and shingles are
identified by 64-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    distinct_per_row,
    mix64,
    concat_ranges,
)
from millrace.llm.tasks import iter_text_slices

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 32


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and row offsets of a string or binary column."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap a ragged array as an Arrow binary array containing each row's raw bytes."""
    offset_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    buffers = [None, offset_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of the texts and each text's offsets."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(np.int64)
    return points, lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts))
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Short spans are read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            windows[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ next_bytes)
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenised texts: each word's hash and byte length, and each text's offsets into them."""

    hashes: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> Words:
    """Tokenise a non-empty array of texts into words."""
    chunks = [
        _split_chunk_words(texts[row_slice]) for row_slice in iter_text_slices(texts)
    ]
    hashes, sizes, counts = map(np.concatenate, zip(*chunks))
    return Words(hashes, sizes, lengths_to_offsets(counts))


def _split_chunk_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = utf8_bytes(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    counts = np.diff(np.searchsorted(starts, offsets))
    return hash_spans(data, starts, sizes), sizes.astype(np.int32), counts


def build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles of ``width`` words as a ragged array.

    A text with fewer words yields one shingle, and a text without words yields none. Shingles are
    encoded as integers below 2**63 so that longer ones sort first, because those are the least
    likely to recur by chance.
    """
    word_counts = words.counts
    offsets = lengths_to_offsets(word_counts + width - 1)
    hashes = np.zeros(offsets[-1] + width, np.uint64)
    sizes = np.zeros(offsets[-1] + width, np.int32)
    positions = concat_ranges(offsets[:-1], word_counts)
    hashes[positions], sizes[positions] = words.hashes, words.sizes

    shingle_hashes = hashes[: offsets[-1]].copy()
    shingle_bytes = sizes[: offsets[-1]].copy()
    for shift in range(1, width):
        shingle_hashes *= GOLDEN_GAMMA
        shingle_hashes += hashes[shift : shift + offsets[-1]]
        shingle_bytes += sizes[shift : shift + offsets[-1]]
    length_sort_key = (63 - np.minimum(shingle_bytes, 63)).astype(np.uint64)
    shingles = (length_sort_key << 57) | (mix64(shingle_hashes) >> 7)

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    return distinct_per_row(
        shingles[concat_ranges(offsets[:-1], shingle_counts)],
        lengths_to_offsets(shingle_counts),
    )
