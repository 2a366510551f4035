"""Near-duplicate detection by cosine similarity, prefiltered with tiled int8 dot products.

A unit vector ``x`` is quantized as ``s * q + r``: a scale, int8 codes and a residual with known
norm ``e``. By Cauchy-Schwarz, the dot product of two quantized vectors is within
``e1 + e2 + e1 * e2`` of their cosine similarity. This bound decides nearly every pair, and only
pairs whose error interval contains the threshold are recomputed in double precision. The result
matches an exact all-pairs comparison.

Each tile is quantized once and replicated to its tile pairs as a single row of codes. A
full-precision vector is shuffled only to the tile pairs in which it has a candidate match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.linking import (
    LINK_COUNT_SCHEMA,
    TILE_PAIR_KEYS,
    LinkAccumulator,
    hash_to_tile,
    replicate_to_tile_pairs,
    deduplicate_by_fingerprint,
    split_tile_pair,
    tile_range,
    with_components,
)
from millrace.operators.joins import lookup_join
from millrace.storage.scratch import materialize

_MAX_QUANTIZED_VALUE = 127
_VALUES_PER_BATCH = 2**20
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 1024

# Per-vector overhead in addition to the int8 codes: an id, a scale and an error.
_VECTOR_BYTES = 24

_TILE_SCHEMA = """
    length int, tiles bigint, tile bigint,
    ids array<bigint>, codes binary, scales array<double>, errors array<double>
"""
_TILE_PAIR_GROUP_KEYS = ("length", *TILE_PAIR_KEYS)
_CANDIDATE_SCHEMA = (
    "length int, low_tile bigint, high_tile bigint, tile bigint, id bigint"
)

# Covers rounding error in the prefilter's single-precision products and comparisons.
_ROUNDING_TOLERANCE = 1e-6


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.95, tile_bytes: int = 2**23
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and mark one per cluster as kept.

    ``vectors`` must have ``vec_id`` and ``embedding``; other columns are ignored. Returns one row
    per id with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in the connected
    component) and ``kept``.

    Vectors that are null, empty or all zero, or contain a null, NaN or infinity, are never linked.
    Vectors of different dimensions are never linked, and identical valid vectors always are. Rows
    are deduplicated by id, keeping the minimum valid vector. Rows with a null id have no links,
    get a null ``component_id`` and are kept. Empty input produces empty output.

    Each task holds either two quantized tiles of up to roughly ``tile_bytes`` each, or their
    candidate vectors. Tile size does not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    rows = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"),
        _valid_vector_or_null("embedding").alias("vector"),
    )
    unique_by_id = (
        rows.filter("id IS NOT NULL").groupBy("id").agg(F.min("vector").alias("vector"))
    )
    fingerprint = F.struct(F.xxhash64("vector"), F.xxhash64(F.size("vector"), "vector"))
    items = unique_by_id.unionByName(rows.filter("id IS NULL")).withColumn(
        "fingerprint", F.when(F.col("vector").isNotNull(), fingerprint)
    )
    items = materialize(items.withColumn("length", F.size("vector")))
    distinct = materialize(deduplicate_by_fingerprint(items, "length", "vector"))

    tiles = _build_quantized_tiles(distinct, tile_bytes)
    tile_pairs = replicate_to_tile_pairs(
        tiles, F.col("tile"), tile_range(F.col("tiles"))
    ).groupBy(*_TILE_PAIR_GROUP_KEYS)
    candidates = tile_pairs.applyInArrow(
        lambda tile_pair: _find_tile_candidates(tile_pair, threshold), _CANDIDATE_SCHEMA
    )
    tile_pairs = candidates.join(
        distinct.select("id", "copies", "vector"), "id"
    ).groupBy(*_TILE_PAIR_GROUP_KEYS)
    link_counts = materialize(
        tile_pairs.applyInArrow(
            lambda tile_pair: _join_tiles(tile_pair, threshold), LINK_COUNT_SCHEMA
        )
    )
    return with_components(
        items.select("id", "fingerprint"), distinct, link_counts
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def _valid_vector_or_null(name: str) -> Column:
    """Return the vector if it is finite and nonzero, else null. Spark orders NaN above infinity."""
    is_finite = F.forall(name, lambda value: F.abs(value.cast("double")) < float("inf"))
    return F.when(is_finite & F.exists(name, lambda value: value != 0), F.col(name))


@dataclass(frozen=True)
class Quantised:
    """Unit vectors quantized as int8 ``codes`` times ``scales``, with residual norms ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> "Quantised":
        """Quantize unit vectors using a separate scale for each row."""
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def operand(self, rows: np.ndarray) -> np.ndarray:
        """Return the codes of ``rows`` in the narrowest dtype that keeps BLAS products exact."""
        fits_float32 = _MAX_QUANTIZED_VALUE**2 * self.codes.shape[1] <= 2**24
        return self.codes[rows].astype(np.float32 if fits_float32 else np.float64)


def quantization_error_bound(
    left_errors: np.ndarray, right_errors: np.ndarray
) -> np.ndarray:
    """Return the maximum difference between a quantized dot product and the exact cosine."""
    return left_errors + right_errors + left_errors * right_errors + _ROUNDING_TOLERANCE


def _build_quantized_tiles(distinct: DataFrame, tile_bytes: int) -> DataFrame:
    """Group vectors of the same dimension into quantized tiles, one row per tile.

    The minimum tile count is chosen so that there are enough tile pairs to fill all task slots.
    """
    min_tiles = (
        math.isqrt(2 * distinct.sparkSession.sparkContext.defaultParallelism) + 1
    )
    tiles_by_size = F.ceil(F.sum(F.col("length") + _VECTOR_BYTES) / tile_bytes)
    num_tiles = F.least(
        F.greatest(tiles_by_size, F.lit(min_tiles)), F.count("*")
    ).alias("tiles")
    tile_counts = distinct.groupBy("length").agg(num_tiles)
    with_tile_counts = lookup_join(
        distinct.select("id", "length", "vector"), tile_counts, ["length"]
    )
    assignments = with_tile_counts.withColumn("tile", hash_to_tile(F.col("tiles")))
    return assignments.groupBy("length", "tile").applyInArrow(
        _quantize_tile, _TILE_SCHEMA
    )


def _quantize_tile(tile: pa.Table) -> pa.Table:
    vectors, norms = _vectors_and_norms(tile)
    quantized = Quantised.of(vectors / norms[:, None])
    return pa.table(
        {
            **{name: tile[name][:1] for name in ("length", "tiles", "tile")},
            "ids": [tile["id"].to_numpy()],
            "codes": [quantized.codes.tobytes()],
            "scales": [quantized.scales],
            "errors": [quantized.errors],
        }
    )


def _find_tile_candidates(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return one row per vector that has a candidate match in this pair of quantized tiles."""
    (ids, offsets), (scales, _), (errors, _) = (
        arrays.from_list_array(tile_pair[name]) for name in ("ids", "scales", "errors")
    )
    codes = np.frombuffer(b"".join(tile_pair["codes"].to_pylist()), np.int8).reshape(
        len(ids), -1
    )
    quantized = Quantised(codes, scales, errors)
    is_candidate = np.zeros(len(ids), bool)
    assignments = tile_pair.select([*_TILE_PAIR_GROUP_KEYS, "tile"]).take(
        arrays.owners(np.diff(offsets))
    )
    for rows, columns, _, candidate_mask in _iter_candidate_blocks(
        quantized, *split_tile_pair(assignments), threshold
    ):
        is_candidate[rows[candidate_mask.any(axis=1)]] = is_candidate[
            columns[candidate_mask.any(axis=0)]
        ] = True
    return assignments.append_column("id", pa.array(ids)).filter(is_candidate)


def _join_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    vectors, norms = _vectors_and_norms(tile_pair)
    quantized = Quantised.of(vectors / norms[:, None])
    accumulator = LinkAccumulator(tile_pair)
    pairs_per_batch = max(_VALUES_PER_BATCH // vectors.shape[1], 1)
    for rows, columns, products, candidate_mask in _iter_candidate_blocks(
        quantized, *split_tile_pair(tile_pair), threshold
    ):
        hits = np.flatnonzero(candidate_mask)
        a = rows[hits // len(columns)]
        b = columns[hits % len(columns)]
        margins = products.ravel()[hits] * quantized.scales[a] - threshold
        error_bounds = quantization_error_bound(
            quantized.errors[a], quantized.errors[b]
        )
        is_linked = margins > error_bounds
        for borderline in _split_into_batches(
            np.flatnonzero(np.abs(margins) <= error_bounds), pairs_per_batch
        ):
            dots = np.einsum("ij,ij->i", vectors[a[borderline]], vectors[b[borderline]])
            is_linked[borderline] = (
                dots / (norms[a[borderline]] * norms[b[borderline]]) >= threshold
            )
        accumulator.add(a[is_linked], b[is_linked])
    return accumulator.table()


def _vectors_and_norms(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = (
        arrays.from_list_array(rows["vector"])[0]
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.linalg.norm(vectors, axis=1)


def _iter_candidate_blocks(
    quantized: Quantised, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the blocks of the tiles' dot-product matrix that contain candidate pairs.

    Each block is a tuple of row indices, column indices, dot products (without the row scales
    applied) and a candidate mask. When a tile is joined with itself, each pair is marked once.
    """
    for columns in _split_into_batches(right, _BLOCK_COLUMNS):
        operand = quantized.operand(columns).T
        scales = quantized.scales[columns].astype(np.float32)
        max_error = quantized.errors[columns].max()
        for rows in _split_into_batches(
            left[left < columns[-1]] if left is right else left, _BLOCK_ROWS
        ):
            products = quantized.operand(rows) @ operand
            products *= scales
            row_thresholds = (
                threshold - quantization_error_bound(quantized.errors[rows], max_error)
            ) / quantized.scales[rows]
            candidate_mask = products >= row_thresholds[:, None].astype(np.float32)
            if left is right and rows[-1] >= columns[0]:
                candidate_mask &= rows[:, None] < columns
            if candidate_mask.any():
                yield rows, columns, products, candidate_mask


def _split_into_batches(rows: np.ndarray, size: int) -> list[np.ndarray]:
    return [rows[start : start + size] for start in range(0, len(rows), size)]
