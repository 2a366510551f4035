"""Language identification with hyperdimensional profiles.

Follows Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter
has a random sign vector. An n-gram is encoded by binding its letter vectors: rotating each by its
position and multiplying them. A text or language profile is built by bundling (summing) its n-gram
vectors, and each text is assigned the language whose profile has the highest cosine similarity.

N-grams are weighted by the square root of their count so that repeated words and heavily duplicated
documents do not dominate. Weights are integers, so profiles do not depend on summation order.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.tasks import map_texts, rebatch_by_bytes
from millrace.llm.texts import code_points, decode_strings

UNDETERMINED = "und"

_SPACE_CODE_POINT = ord(" ")
_LETTER_BITS = 21
_VALUES_PER_BATCH = 2**21
_RESULT_TYPE = pa.struct({"lang": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class ProfileSpace:
    """A vector space defined by its ``dimensions``, n-gram ``width`` and random ``seed``."""

    dimensions: int = 2048
    width: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.dimensions < 256 or self.dimensions % 64 or not 1 <= self.width <= 3:
            raise ValueError(
                "dimensions must be a multiple of 64 from 256 on, and width 1 to 3"
            )

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the integer-encoded lowercase character n-grams and the row index of each.

        Separators between words collapse to a single space. Texts without letters have no n-grams.
        """
        points, offsets = code_points([f" {text} " for text in decode_strings(texts)])
        symbols, is_letter = _build_symbol_table(points)
        has_letter = arrays.row_sums(is_letter[points], offsets) > 0
        symbols = symbols[points]
        keep_mask = (symbols != _SPACE_CODE_POINT) | arrays.run_start_mask(symbols)
        keep_mask[offsets[:-1]] = True
        symbols = symbols[keep_mask]
        lengths = arrays.row_sums(keep_mask, offsets)

        codes = symbols.copy()
        for position in range(1, self.width):
            codes[:-position] |= symbols[position:] << (position * _LETTER_BITS)
        counts = np.where(has_letter, lengths - self.width + 1, 0)
        return codes[
            arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts)
        ], arrays.owners(counts)

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's vector. Signs are stored as bits, so multiplication is an XOR."""
        word_indices = np.arange(self.dimensions // 64, dtype=np.uint64)
        word_seeds = arrays.mix64(
            word_indices * arrays.GOLDEN_GAMMA + np.uint64(self.seed)
        )
        bits = np.zeros((len(ngrams), len(word_indices)), np.uint64)
        for position in range(self.width):
            letters = (
                (ngrams >> (position * _LETTER_BITS)) % 2**_LETTER_BITS
            ).astype(np.uint64)
            bits ^= np.roll(
                arrays.mix64(letters[:, None] * arrays.GOLDEN_GAMMA + word_seeds),
                position,
                axis=1,
            )
        return 1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)

    def profiles(self, texts: pa.Array) -> np.ndarray:
        """Return each text's profile: the weighted sum of its n-gram vectors."""
        text_profiles = np.zeros((len(texts), self.dimensions))
        batch_size = _VALUES_PER_BATCH // max(self.dimensions, len(texts)) + 1
        for ngrams, counts in _iter_ngram_counts(
            *self.ngrams(texts), len(texts), batch_size
        ):
            text_profiles += _ngram_weights(counts) @ self.bind(ngrams).astype(
                np.float32
            )
        return text_profiles


def _build_symbol_table(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its normalized symbol and a letter flag."""
    counts = np.bincount(points)
    symbols = np.full(len(counts), _SPACE_CODE_POINT)
    is_letter = np.zeros(len(counts), bool)
    for point in np.flatnonzero(counts):
        category = unicodedata.category(chr(point))[0]
        if category in "LM":
            symbols[point], is_letter[point] = (
                ord(chr(point).lower()[0]),
                category == "L",
            )
    return symbols, is_letter


def _iter_ngram_counts(
    ngrams: np.ndarray, rows: np.ndarray, row_count: int, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of up to ``batch_size`` distinct n-grams with their per-row counts."""
    encoded = pa.array(ngrams).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    flat_indices = encoded.indices.to_numpy().astype(np.int64) * row_count + rows
    index_dtype = np.promote_types(
        np.min_scalar_type(len(distinct) * row_count), np.uint32
    )
    flat_indices, counts = np.unique(
        flat_indices.astype(index_dtype), return_counts=True
    )
    flat_indices = flat_indices.astype(np.int64)
    for start in range(0, len(distinct), batch_size):
        batch_ngrams = distinct[start : start + batch_size]
        batch_slice = slice(
            *np.searchsorted(
                flat_indices, [start * row_count, (start + batch_size) * row_count]
            )
        )
        count_matrix = np.zeros((len(batch_ngrams), row_count), np.int32)
        count_matrix.ravel()[flat_indices[batch_slice] - start * row_count] = counts[
            batch_slice
        ]
        yield batch_ngrams, count_matrix.T


def _ngram_weights(counts: np.ndarray) -> np.ndarray:
    return np.rint(4 * np.sqrt(counts.astype(np.float32)))


@dataclass(frozen=True)
class LanguageProfiles:
    """The sorted ``languages`` and a unit-length prototype for each."""

    space: ProfileSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``lang`` and its cosine similarity ``score`` in [0, 1].

        Texts are never truncated. Null texts and texts without letters get ``und`` with a score of
        0, as do all texts if the model has no languages. Ties resolve to the first language.
        """
        return map_texts(text, self._nearest, "lang string, score double")

    def _nearest(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            text_profiles = self.space.profiles(texts)
            norms = np.linalg.norm(text_profiles, axis=1)
            is_nonzero = norms > 0
            cosines = np.round(
                text_profiles[is_nonzero] @ self.prototypes.T / norms[is_nonzero, None],
                12,
            )
            labels[is_nonzero] = np.array(self.languages, object)[
                cosines.argmax(axis=1)
            ]
            scores[is_nonzero] = cosines.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], type=_RESULT_TYPE
        )


def fit_language_profiles(
    examples: DataFrame, space: ProfileSpace = ProfileSpace(), max_languages: int = 2000
) -> LanguageProfiles:
    """Fit one prototype vector per language from the n-grams in ``examples``.

    Only ``text`` and ``lang`` are read. Rows with a null in either are dropped, and duplicate rows
    are counted each time. Empty input produces a model with no languages. The prototypes are
    serialized with every task, so more than ``max_languages`` languages raises ``ValueError``.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            langs = batch["lang"].dictionary_encode()
            labels, (ngrams, rows) = langs.dictionary, space.ngrams(batch["text"])
            rows = langs.indices.to_numpy()[rows]
            batch_size = _VALUES_PER_BATCH // len(labels)
            for batch_ngrams, counts in _iter_ngram_counts(
                ngrams, rows, len(labels), batch_size
            ):
                lang_idx, ngram_idx = np.nonzero(counts)
                columns = [
                    labels.take(lang_idx),
                    batch_ngrams[ngram_idx],
                    counts[lang_idx, ngram_idx],
                ]
                yield pa.record_batch(columns, ["lang", "ngram", "count"])

    def build_partial_profile(rows: pa.Table) -> pa.Table:
        total = np.zeros(space.dimensions)
        for batch in rows.to_batches(_VALUES_PER_BATCH // space.dimensions + 1):
            weights = _ngram_weights(batch["count"].to_numpy()).astype(np.float64)
            total += weights @ space.bind(batch["ngram"].to_numpy())
        return pa.table({"lang": rows["lang"][:1], "bundle": [total]})

    def merge_partial_profiles(rows: pa.Table) -> pa.Table:
        partials = arrays.from_list_array(rows["bundle"])[0].reshape(len(rows), -1)
        return pa.table({"lang": rows["lang"][:1], "bundle": [partials.sum(axis=0)]})

    labelled = examples.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).dropna()
    counts = labelled.mapInArrow(count_ngrams, "lang string, ngram bigint, count int")
    counts = counts.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
    schema = "lang string, bundle array<double>"
    salted = counts.withColumn("salt", F.pmod(F.xxhash64("ngram"), F.lit(64)))
    partial_profiles = salted.groupBy("lang", "salt").applyInArrow(
        build_partial_profile, schema
    )
    profiles = partial_profiles.groupBy("lang").applyInArrow(
        merge_partial_profiles, schema
    )
    profiles = profiles.orderBy("lang").limit(max_languages + 1).toArrow()
    if len(profiles) > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")
    prototypes = arrays.from_list_array(profiles["bundle"])[0].reshape(
        len(profiles), space.dimensions
    )
    prototypes = prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles(space, tuple(profiles["lang"].to_pylist()), prototypes)
