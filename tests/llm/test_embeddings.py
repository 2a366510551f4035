"""Tests for the int8 prefilter against brute-force cosine similarity in double precision."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs, jobs_sql
from millrace.llm.embeddings import (
    Quantised,
    cluster_embeddings,
    quantization_error_bound,
)
from tests.llm.support import find_connected_components
from tests.support import assert_matches_sql, assert_rows_equal

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("length", [1, 3, 64, 1500])
def test_quantization_error_bound_holds_for_all_pairs(length):
    vectors = l2_normalize(np.random.default_rng(length).standard_cauchy((200, length)))
    quantized = Quantised.of(vectors)
    codes = quantized.operand(np.arange(200))
    assert quantized.codes.dtype == np.int8
    assert np.array_equal(
        codes @ codes.T, quantized.codes.astype(int) @ quantized.codes.T.astype(int)
    )
    errors = np.abs(
        codes @ codes.T * np.outer(quantized.scales, quantized.scales)
        - vectors @ vectors.T
    )
    assert (
        errors <= quantization_error_bound(quantized.errors[:, None], quantized.errors)
    ).all()


@pytest.mark.parametrize("tile_bytes", [2**23, 1500])
def test_matches_brute_force_near_similarity_threshold(table, tile_bytes):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(12, 24)))
    vectors = centroids.repeat(30, axis=0) + rng.normal(0, 0.055, (360, 24))
    vectors = np.vstack(
        [vectors * rng.uniform(0.01, 100, (360, 1)), vectors[[0] * 150]]
    )
    vectors = vectors.astype(np.float32).astype(np.float64)
    ids = rng.permutation(len(vectors)) - 100
    similarities = l2_normalize(vectors) @ l2_normalize(vectors).T
    assert np.count_nonzero(np.abs(similarities - 0.95) < 1e-3) > 50
    edges = [(ids[a], ids[b]) for a, b in np.argwhere(np.triu(similarities >= 0.95, 1))]
    expected = find_connected_components(ids.tolist(), edges)

    vectors_df = table(VECTORS_SCHEMA, *zip(ids.tolist(), vectors.tolist()))
    actual_df = cluster_embeddings(vectors_df, tile_bytes=tile_bytes)
    assert_rows_equal(
        actual_df,
        [
            (n, degree, component_id, n == component_id)
            for n, (component_id, degree) in expected.items()
        ],
    )


def test_finds_injected_near_duplicates_in_multi_block_tiles(spark):
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.normal(size=(12_000, 48)))
    vectors[-300:] = vectors[:300] + rng.normal(0, 0.01, (300, 48))
    arrow_table = pa.table({"vec_id": np.arange(12_000), "embedding": list(vectors)})
    matched_df = cluster_embeddings(spark.createDataFrame(arrow_table)).filter(
        "n_links > 0"
    )
    originals = [(n, 1, n, True) for n in range(300)]
    assert_rows_equal(
        matched_df, originals + [(11_700 + n, 1, n, False) for n in range(300)]
    )


def test_handles_edge_case_vectors_and_ids_and_conflicting_columns(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (1, None),
        (2, [1e300, 1.0]),
        (3, [1e-320, 0.0]),
    ]
    rows += [(4, [1.0, 0.0, 0.0]), (5, [-1.0, 0.0]), (None, [1.0, 0.0])]
    conflicting_columns = {
        name: F.lit("x") for name in ("id", "vector", "tile", "kept")
    }
    vectors_df = table("vec_id bigint, embedding array<double>", *rows).withColumns(
        conflicting_columns
    )
    singletons = [(n, 0, n, True) for n in (4, 5, None, *range(10, 22))]
    assert_rows_equal(
        cluster_embeddings(vectors_df),
        singletons + [(n, 2, 1, n == 1) for n in (1, 2, 3)],
    )


def test_handles_empty_table(table):
    assert cluster_embeddings(table(VECTORS_SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    actual_df = jobs.near_duplicate_vectors(spark, corpus_dir)
    assert_matches_sql(actual_df, corpus_dir, jobs_sql.NEAR_DUPLICATE_VECTORS)
