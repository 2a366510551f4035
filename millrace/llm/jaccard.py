"""Exact Jaccard similarity self-join on word shingles, using dual traversal of signature trees.

A single tree over the whole corpus would have saturated bitmaps, so documents are first assigned
to blocks (:mod:`shingle_blocks`) and large blocks are split into tiles. Each tile pair is then
joined with :mod:`signature_tree`: compact signatures select the candidates, which are verified
exactly against their texts. Documents with identical shingle sets are deduplicated to one
representative before the join.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import from_list_array
from millrace.llm.linking import (
    LINK_COUNT_SCHEMA,
    TILE_PAIR_KEYS,
    LinkAccumulator,
    hash_to_tile,
    replicate_to_tile_pairs,
    deduplicate_by_fingerprint,
    find_component_roots,
    split_tile_pair,
    tile_range,
    with_components,
)
from millrace.llm.shingle_blocks import (
    assign_blocks,
    compute_shingle_stats,
    extract_shingles,
)
from millrace.llm.signature_tree import (
    PairBatches,
    TokenSets,
    find_candidate_pairs,
    find_similar_pairs,
)
from millrace.operators.joins import anti_join, lookup_join, semi_join
from millrace.storage.scratch import materialize

# When sizing tiles, each document counts as at least this many shingles.
_MIN_WEIGHT = 512


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    count_links: bool = True,
    frequent_shingles: int = 2**19,
    tile_shingles: int = 2**20,
) -> DataFrame:
    """Cluster documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``docs`` must have ``doc_id`` and ``text``; other columns are ignored. Returns one row per id
    with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the connected component)
    and ``n_links``.

    A text shorter than ``width`` words forms one shingle. Null or blank texts have no shingles and
    are never linked. The threshold is inclusive. Rows are deduplicated by id, keeping the text
    with the smallest hash. Rows with a null id have no links and get a null ``component_id``.
    Texts are never truncated, and empty input produces empty output.

    Counting links requires comparing all distinct texts in a group. With ``count_links=False``,
    ``n_links`` is omitted and a large cluster of near duplicates is processed in linear time.
    ``frequent_shingles`` limits the broadcast table size and ``tile_shingles`` limits the tile
    size; neither affects the result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string")
    )
    texts = texts.withColumn("version", _version("text"))

    shingle_stats = materialize(compute_shingle_stats(texts, width))
    doc_stats = shingle_stats.select(F.inline("documents"))
    items = _deduplicate_by_id(doc_stats, "n_shingles", "fingerprint")
    items = items.unionByName(doc_stats.filter("id IS NULL").select(items.columns))
    distinct = materialize(deduplicate_by_fingerprint(items, "n_shingles"))

    members = assign_blocks(
        texts, shingle_stats, width, min_similarity, frequent_shingles
    )
    members = members.join(distinct.drop("fingerprint"), "id")
    assignments = _build_block_assignments(
        members.join(_deduplicate_by_id(doc_stats, "signature"), "id"), tile_shingles
    )

    num_tiles = F.col("tiles")
    adjacent_tiles = F.array_distinct(
        F.array(*[F.pmod(F.col("tile") + n, num_tiles) for n in (-1, 0, 1)])
    )
    paired_tiles = tile_range(num_tiles) if count_links else adjacent_tiles
    link_counts = _join(
        replicate_to_tile_pairs(assignments, hash_to_tile(num_tiles), paired_tiles),
        texts,
        width,
        min_similarity,
    )
    if (
        not count_links
        and not (large_block_rows := assignments.filter(num_tiles > 3)).isEmpty()
    ):
        remaining_pairs = _remaining_tile_pairs(
            large_block_rows, link_counts, tile_shingles
        )
        link_counts = link_counts.union(
            _join(remaining_pairs, texts, width, min_similarity)
        )

    components = with_components(items, distinct, link_counts).withColumnRenamed(
        "id", "doc_id"
    )
    return components.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep one row, with the minimum id, from each :func:`cluster_by_jaccard` cluster.

    All columns are preserved, and rows with a null id are always kept.
    """
    components = cluster_by_jaccard(docs, width, threshold, count_links=False)
    near_duplicate_ids = materialize(
        components.filter("doc_id != component_id").select("doc_id")
    )
    retained_docs = anti_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        near_duplicate_ids,
        ["doc_id"],
    )
    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    repeated_ids = materialize(id_counts.filter("count > 1").select("doc_id"))
    if not repeated_ids.isEmpty():
        versions = semi_join(retained_docs, repeated_ids, ["doc_id"]).groupBy("doc_id")
        deduplicated = versions.agg(F.min_by("row", _version("row.text")).alias("row"))
        retained_docs = anti_join(retained_docs, repeated_ids, ["doc_id"]).unionByName(
            deduplicated
        )
    return retained_docs.select("row.*")


def _version(text: str) -> Column:
    """Return the text hash used as a tiebreaker between rows with the same id."""
    return F.xxhash64(F.col(text).cast("string"))


def _deduplicate_by_id(rows: DataFrame, *columns: str) -> DataFrame:
    first = F.min_by(F.struct(*columns), "version").alias("first")
    return (
        rows.filter("id IS NOT NULL").groupBy("id").agg(first).select("id", "first.*")
    )


def _weight() -> Column:
    return F.sum(F.greatest("n_shingles", F.lit(_MIN_WEIGHT)))


def _build_block_assignments(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per member and ``block``.

    Each row has the block's tile count (``tiles``) and the member's preceding blocks (``earlier``).
    A pair is counted only in the first block it shares, so a block is redundant if all its members
    have the same, earlier first block.
    """
    assignments = materialize(members).withColumn("block", F.explode("blocks"))
    first_block = F.array_min("blocks")
    is_redundant = (F.min(first_block) == F.max(first_block)) & (
        F.max(first_block) < F.col("block")
    )
    blocks = assignments.groupBy("block").agg(
        F.least(F.ceil(_weight() / tile_shingles), F.count("*")).alias("tiles"),
        ((F.count("*") > 1) & ~is_redundant).alias("wanted"),
    )
    assignments = lookup_join(
        assignments, blocks.filter("wanted").drop("wanted"), ["block"], "inner"
    )
    earlier_blocks = F.filter("blocks", lambda block: block < F.col("block"))
    return assignments.withColumn("earlier", earlier_blocks).drop("blocks")


def _remaining_tile_pairs(
    seats: DataFrame, link_counts: DataFrame, tile_shingles: int
) -> DataFrame:
    """Re-tile blocks after the adjacent-tile pass and return the tile pairs left to compare.

    Each block's largest component is already connected, so its tiles are paired only with those
    of the block's other members.
    """
    seats = lookup_join(seats, find_component_roots(link_counts), ["id"]).withColumn(
        "root", F.coalesce("root", "id")
    )
    component_weights = seats.groupBy("block", "root").agg(_weight().alias("weight"))
    blocks = component_weights.groupBy("block").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_shingles).alias("open_tiles"),
    )
    seats = lookup_join(seats, blocks.filter("open_tiles > 0"), ["block"], "inner")
    num_tiles = F.col("tiles")
    is_unresolved = F.col("root") != F.col("largest")
    unresolved_tiles = F.least("open_tiles", num_tiles)
    return replicate_to_tile_pairs(
        seats,
        F.when(is_unresolved, hash_to_tile(unresolved_tiles)).otherwise(
            unresolved_tiles + hash_to_tile(num_tiles)
        ),
        tile_range(
            F.when(is_unresolved, unresolved_tiles + num_tiles).otherwise(
                unresolved_tiles
            )
        ),
    )


def _join(seats: DataFrame, texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Count links in all tile pairs, joining texts only to rows that pass the prefilter."""
    group_keys = ("block", *TILE_PAIR_KEYS)
    seats = seats.select(
        *group_keys, "tile", "id", "copies", "earlier", "n_shingles", "signature"
    )
    candidates = seats.groupBy(*group_keys).applyInArrow(
        lambda tile_pair: _find_tile_candidates(tile_pair, least),
        seats.drop("signature").schema.toNullable(),
    )
    tile_pairs = candidates.join(_deduplicate_by_id(texts, "text"), "id").groupBy(
        *group_keys
    )
    link_counts = tile_pairs.applyInArrow(
        lambda tile_pair: _join_tiles(tile_pair, width, least), LINK_COUNT_SCHEMA
    )
    return materialize(link_counts)


def _find_tile_candidates(tile_pair: pa.Table, least: Fraction) -> pa.Table:
    """Return the rows of a tile pair that pass the signature prefilter."""
    signatures = tile_pair["signature"].to_numpy()
    sizes = tile_pair["n_shingles"].to_numpy()
    is_candidate = np.zeros(len(tile_pair), bool)
    for a, b in _drop_already_compared_pairs(
        tile_pair,
        find_candidate_pairs(signatures, sizes, *split_tile_pair(tile_pair), least),
    ):
        is_candidate[a] = is_candidate[b] = True
    return tile_pair.drop_columns("signature").filter(is_candidate)


def _join_tiles(tile_pair: pa.Table, width: int, least: Fraction) -> pa.Table:
    shingle_sets = extract_shingles(tile_pair["text"].combine_chunks(), width)
    accumulator = LinkAccumulator(tile_pair)
    for a, b in _drop_already_compared_pairs(
        tile_pair, find_similar_pairs(shingle_sets, *split_tile_pair(tile_pair), least)
    ):
        accumulator.add(a, b)
    return accumulator.table()


def _drop_already_compared_pairs(
    tile_pair: pa.Table, batches: PairBatches
) -> PairBatches:
    """Yield only the row pairs that do not share an earlier block."""
    block_bitmaps = None
    for a, b in (batch for batch in batches if len(batch[0])):
        if block_bitmaps is None:
            earlier_blocks = TokenSets(*from_list_array(tile_pair["earlier"]))
            rows = np.arange(len(tile_pair))
            block_bitmaps = earlier_blocks.bitmaps(
                rows, earlier_blocks.shared_tokens(rows, rows)
            )
        is_new = ~(block_bitmaps[a] & block_bitmaps[b]).any(axis=1)
        yield a[is_new], b[is_new]
