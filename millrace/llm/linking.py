"""Shared similarity join helpers: bounded-size tiles, link counts and connected components.

Identical items are deduplicated and compared once, through a representative. Each task compares one
pair of tiles and emits one row per linked item, so the full edge list is never materialized.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.graph import build_star_forest
from millrace.operators.joins import lookup_join

LINK_COUNT_SCHEMA = "id bigint, root bigint, links bigint"
TILE_PAIR_KEYS = ("low_tile", "high_tile")


def deduplicate_by_fingerprint(items: DataFrame, *group_cols: str) -> DataFrame:
    """Return the minimum ``id`` and ``copies`` count per non-null fingerprint and ``group_cols``."""
    valid_items = items.filter("id IS NOT NULL AND fingerprint IS NOT NULL")
    return valid_items.groupBy("fingerprint", *group_cols).agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )


def hash_to_tile(num_tiles: Column) -> Column:
    """Assign each row to one of ``num_tiles`` tiles by hashing ``id``."""
    return F.pmod(F.xxhash64("id"), num_tiles)


def tile_range(num_tiles: Column) -> Column:
    """Return the tile ids from 0 to ``num_tiles - 1``. ``num_tiles`` must be positive."""
    return F.sequence(F.lit(0).cast("bigint"), num_tiles - 1)


def replicate_to_tile_pairs(
    items: DataFrame, tile: Column, other_tiles: Column
) -> DataFrame:
    """Assign each item to ``tile`` and replicate it for every tile it must be compared with."""
    replicated = items.withColumn("tile", tile).withColumn(
        "other", F.explode(other_tiles)
    )
    pair_cols = (F.least("tile", "other"), F.greatest("tile", "other"))
    return replicated.withColumns(dict(zip(TILE_PAIR_KEYS, pair_cols))).drop("other")


def split_tile_pair(tile_pair: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each tile's row indices, or the same array twice for a tile paired with itself."""
    tile_ids = tile_pair["tile"].to_numpy()
    low, high = (tile_pair[name][0].as_py() for name in TILE_PAIR_KEYS)
    left = np.flatnonzero(tile_ids == low)
    return left, left if low == high else np.flatnonzero(tile_ids == high)


class LinkAccumulator:
    """Counts links and tracks connected components within one tile pair using union-find."""

    def __init__(self, tile_pair: pa.Table):
        self._ids = tile_pair["id"].to_numpy()
        self._copies = tile_pair["copies"].to_numpy()
        self._links = np.zeros(len(tile_pair), np.int64)
        self._root = np.arange(len(tile_pair))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between rows ``left[i]`` and ``right[i]``. Pass each link only once."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        root = self._root
        while (disjoint := root[left] != root[right]).any():
            left = root[left[disjoint]]
            right = root[right[disjoint]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root[:] = root[root]

    def table(self) -> pa.Table:
        """Return each linked id, its local component's minimum id and its copy-weighted link count."""
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, self._root, self._ids)
        has_links = self._links > 0
        columns = (
            self._ids[has_links],
            min_ids[self._root[has_links]],
            self._links[has_links],
        )
        return pa.table(list(columns), ["id", "root", "links"])


def find_component_roots(link_counts: DataFrame) -> DataFrame:
    """Map each linked ``id`` to its component's minimum id as ``root``, omitting the roots."""
    return build_star_forest(link_counts.select("id", "root")).toDF("id", "root")


def with_components(
    items: DataFrame, representatives: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to ``items`` from their representatives' link counts."""
    combined = representatives.select(
        "id", "fingerprint", (F.col("copies") - 1).alias("links")
    )
    for df in (link_counts.select("id", "links"), find_component_roots(link_counts)):
        combined = combined.unionByName(df, allowMissingColumns=True)
    components = combined.groupBy("id").agg(
        F.max("fingerprint").alias("fingerprint"),
        F.sum("links").alias("n_links"),
        F.coalesce(F.min("root"), "id").alias("component_id"),
    )
    has_id = F.col("id").isNotNull()
    return lookup_join(items, components.drop("id"), ["fingerprint"]).withColumns(
        {
            "n_links": F.coalesce(F.when(has_id, F.col("n_links")), F.lit(0)),
            "component_id": F.coalesce(F.when(has_id, F.col("component_id")), "id"),
        }
    )
