"""Language-agnostic text features for the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from millrace.llm import arrays
from millrace.llm.texts import build_shingle_sets, split_words, utf8_bytes

# ASCII character classes. All other bytes fall into one additional class.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".?",
    ",;:",
    "\"'()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHARACTER_CLASSES = len(_CHARACTER_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, chars in enumerate(_CHARACTER_CLASSES, 1) if chr(byte) in chars),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTH_BINS = 16
_REPETITION_NGRAM_SIZES = (1, 2, 5)

FEATURE_COUNT = (
    _NUM_CHARACTER_CLASSES**2 + _WORD_LENGTH_BINS + len(_REPETITION_NGRAM_SIZES) + 2
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, with values in [0, 1]; all zeros if it has no words.

    The features cover character-class bigram frequencies, word length frequencies, word and n-gram
    repetition rates, and the inverse square root of the word count.
    """
    words = split_words(texts)
    word_counts = words.counts
    clamped_counts = np.maximum(word_counts, 1)

    data, offsets = utf8_bytes(texts)
    classes = _BYTE_TO_CLASS.take(data)
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[offsets < len(data)]] = _BYTE_TO_CLASS[ord(" ")]

    repeats_previous = ~arrays.run_start_mask(words.hashes)
    repeats_previous[words.bounds[words.bounds < len(repeats_previous)]] = False
    columns = [
        _sqrt_frequencies(
            prev_classes * _NUM_CHARACTER_CLASSES + classes,
            np.diff(offsets),
            _NUM_CHARACTER_CLASSES**2,
        ),
        _sqrt_frequencies(
            np.minimum(words.sizes, _WORD_LENGTH_BINS) - 1,
            word_counts,
            _WORD_LENGTH_BINS,
        ),
        arrays.row_sums(repeats_previous, words.bounds) / clamped_counts,
        1 / np.sqrt(clamped_counts),
    ]
    for ngram_size in _REPETITION_NGRAM_SIZES:
        distinct_counts = np.diff(build_shingle_sets(words, ngram_size)[1])
        columns.append(
            1 - distinct_counts / np.maximum(word_counts - ngram_size + 1, 1)
        )
    return (np.column_stack(columns) * (word_counts > 0)[:, None]).astype(np.float32)


def _sqrt_frequencies(
    values: np.ndarray, lengths: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the square root of each bin's relative frequency in each row.

    The square root stabilises the variance, so rare and common bins have similar noise.
    """
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths) + values
    counts = np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )
    return np.sqrt(counts / np.maximum(lengths, 1)[:, None])
