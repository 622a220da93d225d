"""K-means clustering of news days, refined to convergence, with clusters numbered by size."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    count,
    expr,
    get,
    lit,
    struct,
)

from marketsignals.functions.stats import VARIATION_TOLERANCE
from marketsignals.operators.articles import NEWS_DAY_KEY
from marketsignals.operators.matrices import to_lists, to_matrix
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import small_table

NUM_CLUSTERS = 8
MAX_REASSIGNED_FRACTION = 0.005

_MAX_LLOYD_ITERATIONS = 100
# Round coordinates to this many decimals so points that differ only by floating-point noise are equal.
_DECIMALS = 12


def _centroid_distances(centroids: np.ndarray) -> Column:
    """Compute distances from ``point`` to each centroid in a UDF, as the equivalent SQL is too large to compile."""

    @arrow_udf("array<double>")
    def distances(points: pa.Array) -> pa.Array:
        matrix = to_matrix(points, centroids.shape[1])
        return to_lists(
            np.column_stack(
                [np.linalg.norm(matrix - centroid, axis=1) for centroid in centroids]
            )
        )

    return distances("point")


def _assign_clusters(
    points: DataFrame, centroids: np.ndarray, output_col: str = "nearest"
) -> DataFrame:
    """Add the ``distances`` to all centroids and the index of the nearest one."""
    with_distances = points.withColumn("distances", _centroid_distances(centroids))
    return with_distances.withColumn(
        output_col, expr("int(array_position(distances, array_min(distances)) - 1)")
    )


def _summarize_clusters(assigned: DataFrame, dimensions: int) -> list[Row]:
    """Collect the size, mean, first member and farthest point of each non-empty cluster, ordered by index."""
    summaries = assigned.groupBy("nearest").agg(
        count("*").alias("members"),
        array(*(expr(f"avg(point[{axis}])") for axis in range(dimensions))).alias(
            "mean"
        ),
        F.min(struct(*NEWS_DAY_KEY)).alias("first"),
        F.max(struct(array_min("distances").alias("distance"), "point")).alias(
            "outermost"
        ),
    )
    return sorted(summaries.collect())


def _refine_clusters(
    points: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Run Lloyd iterations until no cluster is empty and the fraction of reassigned points is within tolerance.

    MLlib stops when the centroids barely move, and may leave a cluster empty. Empty clusters are
    reinitialized here at the point farthest from its centroid.
    """
    for _ in range(_MAX_LLOYD_ITERATIONS):
        assigned = _assign_clusters(points, centroids)
        summaries = _summarize_clusters(assigned, centroids.shape[1])
        all_non_empty = len(summaries) == len(centroids)
        centroids = np.array([cluster.mean for cluster in summaries])
        outlier = max(cluster.outermost for cluster in summaries)
        if len(summaries) < num_clusters and outlier.distance > VARIATION_TOLERANCE:
            centroids = np.vstack([centroids, outlier.point])
        elif all_non_empty:
            num_reassigned = (
                _assign_clusters(assigned, centroids, "preferred")
                .filter("preferred != nearest")
                .count()
            )
            if num_reassigned <= MAX_REASSIGNED_FRACTION * sum(
                cluster.members for cluster in summaries
            ):
                return assigned, summaries
    raise RuntimeError(f"the clusters did not settle in {_MAX_LLOYD_ITERATIONS} steps")


def cluster_days(
    news_days: DataFrame,
    feature_cols: Sequence[str],
    num_clusters: int = NUM_CLUSTERS,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Return each news day's ``cluster`` and ``distance`` to its centroid, and a table of the centroids.

    Clusters are numbered from 1 by descending size, with ties broken by their first member.
    """
    point = array(
        *(
            expr(f"rint({name} * 1e{_DECIMALS}) / 1e{_DECIMALS}")
            for name in feature_cols
        )
    )
    points = materialize(
        news_days.select(*NEWS_DAY_KEY, point.alias("point")), "points"
    )
    centroid_schema = "cluster int, members bigint, centre array<double>"
    if points.isEmpty():
        empty_assignments = points.selectExpr(
            *NEWS_DAY_KEY, "0 AS cluster", "0D AS distance"
        )
        return empty_assignments, small_table(
            news_days.sparkSession, [], centroid_schema
        )

    vectors = points.select(array_to_vector("point").alias("features"))
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
    assigned, summaries = _refine_clusters(
        points, np.array(model.clusterCenters()), num_clusters
    )
    by_size = sorted(summaries, key=lambda cluster: (-cluster.members, cluster.first))
    cluster_ids = [by_size.index(cluster) + 1 for cluster in summaries]
    assignments = assigned.select(
        *NEWS_DAY_KEY,
        get(lit(cluster_ids), "nearest").alias("cluster"),
        get(
            _centroid_distances(np.array([cluster.mean for cluster in summaries])),
            "nearest",
        ).alias("distance"),
    )
    centroids = [
        (cluster_id, cluster.members, cluster.mean)
        for cluster_id, cluster in enumerate(by_size, start=1)
    ]
    return assignments, small_table(news_days.sparkSession, centroids, centroid_schema)
