"""Deterministic k-means clustering, independent of input order and partitioning."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.errors import ConvergenceError
from millrace.learning.regression import assemble_features, standardize_columns
from millrace.storage.scratch import cached

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 500_000
_MAX_ITERATIONS = 1_000


def fit_clusters(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    k: int,
    num_runs: int = 2,
) -> Column:
    """Fit k-means on the standardised ``features`` and return a nearest-cluster expression.

    MLlib samples initial centroids per partition, so rows are first repartitioned and sorted by
    their unique ``keys``. The lowest-cost model of ``num_runs`` initialisations is kept. Clusters
    are numbered from 0 in sorted centroid order.
    """
    scaled_cols = standardize_columns(df, features)
    if not scaled_cols:
        return F.lit(0).cast("long")
    num_partitions = max(_MIN_PARTITIONS, math.ceil(df.count() / _ROWS_PER_PARTITION))
    features_df = assemble_features(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys), scaled_cols
    )
    with cached(features_df.select("features")) as vectors:
        # The default block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(k=k, maxIter=_MAX_ITERATIONS, tol=5e-3, solver="row")
        models = [kmeans.setSeed(seed).fit(vectors) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise ConvergenceError(
            f"the centres were still moving after {_MAX_ITERATIONS} steps"
        )
    distances = F.array(
        *[
            sum(
                (value - coordinate) ** 2
                for value, coordinate in zip(scaled_cols.values(), centroid)
            )
            for centroid in sorted(
                centroid.round(8).tolist() for centroid in best_model.clusterCenters()
            )
        ]
    )
    return F.array_position(distances, F.array_min(distances)) - 1
