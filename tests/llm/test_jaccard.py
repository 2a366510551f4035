"""Tests for the signature-tree similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.llm import (
    exchange,
    jaccard,
    jobs,
    jobs_sql,
    shingle_blocks,
    signature_tree,
)
from millrace.llm.arrays import lengths_to_offsets
from millrace.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_connected_components,
    apply_random_edits,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows_equal


def as_sets(sets: list[set]) -> signature_tree.TokenSets:
    tokens = np.array(
        [token for token_set in sets for token in sorted(token_set)], np.uint64
    )
    return signature_tree.TokenSets(tokens, lengths_to_offsets(list(map(len, sets))))


def find_tree_pairs(sets, left, right, threshold) -> list[tuple]:
    batches = signature_tree.find_similar_pairs(as_sets(sets), left, right, threshold)
    return sorted((min(pair), max(pair)) for a, b in batches for pair in zip(a, b))


def candidates(sets, left, right, threshold) -> set[tuple]:
    signature_words, offsets = as_sets(sets).signatures()
    signatures = [
        signature.tobytes() for signature in np.split(signature_words, offsets[1:-1])
    ]
    sizes = np.array(list(map(len, sets)))
    batches = signature_tree.find_candidate_pairs(
        signatures, sizes, left, right, threshold
    )
    return {(min(pair), max(pair)) for a, b in batches for pair in zip(a, b)}


def are_similar(a: set, b: set, threshold: Fraction) -> bool:
    return bool(a & b) and len(a & b) >= threshold * len(a | b)


def brute_force_clusters(
    texts: dict, width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if are_similar(shingle_sets[a], shingle_sets[b], threshold)
    ]
    return [
        (n, len(shingle_sets[n]), *node_info)
        for n, node_info in find_connected_components(shingle_sets, edges).items()
    ]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.sampled_from(range(0, 160, 16))), min_size=2, max_size=40),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_tree_traversal_matches_brute_force(sets, threshold):
    indices = np.arange(len(sets))
    left, right = np.array_split(indices, 2)
    joins = [
        ((indices, indices), combinations(indices, 2)),
        ((left, right), product(left, right)),
    ]
    for sides, pairs in joins:
        expected = [
            (a, b) for a, b in pairs if are_similar(sets[a], sets[b], threshold)
        ]
        assert find_tree_pairs(sets, *sides, threshold) == expected
        assert candidates(sets, *sides, threshold) >= set(expected)


def test_signatures_distinguish_near_duplicates_from_shared_boilerplate():
    rng = random.Random(0)
    boilerplate, *bodies = (
        rng.sample(range(2**60), n) for n in [100, *range(150, 350, 5)]
    )
    sets = [{*boilerplate, *body[start:]} for body in bodies for start in (0, 20)]
    indices = np.arange(len(sets))
    expected_pairs = {(n, n + 1) for n in range(0, len(sets), 2)}
    assert candidates(sets, indices, indices, Fraction(3, 4)) == expected_pairs


def test_tree_traversal_prunes_sets_sharing_only_boilerplate(monkeypatch):
    sets = [
        {*range(20), *range(100 * (n // 2 + 1), 100 * (n // 2 + 1) + 60)}
        for n in range(512)
    ]
    comparison_counts = []
    original_may_match = signature_tree._may_match

    def may_match_spy(first, a, *args):
        comparison_counts.append(len(a))
        return original_may_match(first, a, *args)

    monkeypatch.setattr(signature_tree, "_may_match", may_match_spy)
    indices = np.arange(512)
    expected_pairs = [(n, n + 1) for n in range(0, 512, 2)]
    assert find_tree_pairs(sets, indices, indices, Fraction(3, 4)) == expected_pairs
    assert sum(comparison_counts) < 512 * 511 / 2 / 50

    monkeypatch.setattr(signature_tree, "_LEAF_BITS", 2**17)
    assert find_tree_pairs(sets, indices, indices, Fraction(3, 4)) == expected_pairs


@pytest.fixture(scope="module")
def texts() -> dict:
    """Build a corpus of near-threshold clusters, transitive matches, heavy duplication, boilerplate and edge cases."""
    rng = random.Random(1)
    boilerplate = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one  TWO",
        "one two three",
        long_text,
    ]
    corpus += [
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) // 2],
    ]
    for num_words in (12, 30, 80, 200):
        base_text = generate_text(rng, num_words)
        corpus += [
            apply_random_edits(rng, base_text, rng.randint(0, num_words // 25 + 1))
            for _ in range(25)
        ]
    chain_words = generate_text(rng, 400).split()
    corpus += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    corpus += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 40))}" for _ in range(60)
    ]
    corpus += [boilerplate] * 100 + ["a b c d e f g", "a b c d e f g h"]
    rng.shuffle(corpus)
    return {7 * index - 500: text for index, text in enumerate(corpus)}


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"frequent_shingles": 30, "tile_shingles": 4000},
        {"width": 2, "threshold": 0.5},
    ],
)
def test_clusters_and_link_counts_match_brute_force(table, texts, options):
    actual_df = cluster_by_jaccard(table(DOCS_SCHEMA, *texts.items()), **options)
    threshold = Fraction(options.get("threshold", 0.75))
    assert_rows_equal(
        actual_df, brute_force_clusters(texts, options.get("width", 5), threshold)
    )


def test_clusters_without_link_counts_match_with_small_tiles_and_fan_out(
    table, texts, monkeypatch
):
    monkeypatch.setattr(shingle_blocks, "_SHARD_POSTINGS", 3000)
    monkeypatch.setattr(exchange, "_FAN_OUT", 4)
    actual_df = cluster_by_jaccard(
        table(DOCS_SCHEMA, *texts.items()), count_links=False, tile_shingles=1500
    )
    assert_rows_equal(actual_df, [row[:3] for row in brute_force_clusters(texts)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(table, monkeypatch):
    template = generate_text(random.Random(0), 100)
    join_row_counts = []
    original_join = jaccard._join

    def join_spy(assignments_df, *args):
        join_row_counts.append(assignments_df.count())
        return original_join(assignments_df, *args)

    monkeypatch.setattr(jaccard, "_join", join_spy)
    docs_df = table(DOCS_SCHEMA, *[(n, f"{template} page {n}") for n in range(3000)])
    actual_df = cluster_by_jaccard(docs_df, count_links=False, tile_shingles=512 * 60)
    assert_rows_equal(actual_df.groupBy("component_id").count(), [(0, 3000)])
    assert sum(join_row_counts) <= 3 * 3000


def test_handles_null_and_duplicate_ids_and_conflicting_columns(table):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (None, "a b"),
        (None, "a b"),
        (3, None),
        (3, None),
    ]
    rows += [(4, "this one"), (4, "or that")]
    conflicting_columns = {
        name: F.lit("x") for name in ("id", "row", "count", "component_id", "a.b")
    }
    docs_df = table(DOCS_SCHEMA, *rows).withColumns(conflicting_columns)
    expected = [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (3, 0, 3, 0),
        (4, 1, 4, 0),
        *[(None, 1, None, 0)] * 2,
    ]
    assert_rows_equal(cluster_by_jaccard(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "row"),
        [(n, "x") for n in (1, 3, 4, None, None)],
    )


def test_handles_empty_table(table):
    assert drop_near_duplicates(table(DOCS_SCHEMA)).collect() == []


def test_job_matches_reference_sql(spark, corpus_dir):
    actual_df = jobs.near_duplicate_texts(spark, corpus_dir)
    assert_matches_sql(actual_df, corpus_dir, jobs_sql.NEAR_DUPLICATE_TEXTS)
