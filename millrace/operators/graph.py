"""Connected components for graphs of any size and diameter.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The iteration count grows logarithmically with path
length, and the number of edges never exceeds that of the input.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.errors import ConvergenceError
from millrace.operators.joins import lookup_join, with_group_aggregates
from millrace.storage.scratch import IterationState

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_ITERATIONS = 100


def link_by_shared_columns(
    df: DataFrame, node_column: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes with the same values in ``keys``.

    Each node is linked to its group's minimum node, so n nodes need n edges rather than all pairs.
    """
    hubs = df.groupBy(*keys).agg(
        F.min(node_column).alias("hub"), F.max(node_column).alias("_greatest")
    )
    hubs = hubs.filter("hub < _greatest")
    return lookup_join(df, hubs, keys, "inner").select(node_column, "hub")


def connected_components(
    nodes: DataFrame, edges: DataFrame, links_per_chunk: int = 2_000_000
) -> DataFrame:
    """Add ``cluster_id`` (the minimum reachable node) and ``cluster_size`` to distinct ``nodes``.

    The first column of ``nodes`` and both columns of ``edges`` must be bigint IDs. Each task
    holds about ``links_per_chunk`` edges in memory at a time.
    """
    node_column = nodes.columns[0]
    roots = build_star_forest(edges, links_per_chunk).toDF(node_column, "cluster_id")
    sizes = roots.groupBy("cluster_id").agg((F.count("*") + 1).alias("cluster_size"))
    labelled = lookup_join(nodes, roots, [node_column]).withColumn(
        "cluster_id", F.coalesce("cluster_id", node_column)
    )
    return lookup_join(labelled, sizes, ["cluster_id"]).fillna({"cluster_size": 1})


def build_star_forest(edges: DataFrame, links_per_chunk: int = 2_000_000) -> DataFrame:
    """Contract ``edges`` until every ``node`` has its component's minimum node as ``parent``.

    Root nodes appear only in the ``parent`` column.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    state = IterationState(edges.sparkSession)
    for _ in range(_MAX_ITERATIONS):
        edges = edges.filter("node != parent").distinct()
        edges = state.store(
            edges.mapInArrow(
                lambda batches: _contract_chunks(batches, links_per_chunk),
                "node bigint, parent bigint",
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))
    raise ConvergenceError(
        f"components were still merging after {_MAX_ITERATIONS} passes"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    return lookup_join(edges, min_parents, ["parent"]).select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return with_group_aggregates(edges, ["node"], least=F.min("parent")).select(
        child.alias("node"), F.col("least").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "id")
    node_status = endpoints.groupBy("id").agg(
        F.expr("bool_or(role = 'node') AND count(*) > 1 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of a partition's edges locally to reduce the number of shuffles."""
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= chunk_size:
            yield _contract_to_stars(pa.Table.from_batches(chunk))
            chunk, num_edges = [], 0
    if num_edges:
        yield _contract_to_stars(pa.Table.from_batches(chunk))


def _contract_to_stars(edges: pa.Table) -> pa.RecordBatch:
    """Convert ``edges`` to a star forest with the same components, using union-find."""
    ids, endpoints = np.unique(
        [column.to_numpy() for column in edges.columns], return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while not np.array_equal(root[left], root[right]):
        left_root, right_root = root[left], root[right]
        np.minimum.at(
            root, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    is_child = ids != ids[root]
    return pa.record_batch({"node": ids[is_child], "parent": ids[root[is_child]]})
