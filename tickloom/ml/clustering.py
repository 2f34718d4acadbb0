"""K-means clustering that enforces convergence and non-empty clusters."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numeric import has_variation

SEED = 17
MAX_ITERATIONS = 100


def _nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``number``)."""
    candidates = [
        F.struct(
            sum(
                (F.col(name) - coord) ** 2 for name, coord in zip(features, centroid)
            ).alias("distance"),
            F.lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return F.array_min(F.array(*candidates))


def k_means(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each point to a ``cluster``, labelled with the cluster's minimum ``key``.

    Produces ``k`` clusters, or one per distinct point if there are fewer. A point's distance to its
    own cluster mean exceeds its distance to any other by at most ``2 * tolerance``. MLlib provides
    the initial fit but guarantees neither property, so its result is checked and refined as needed.
    ``points`` is scanned several times and should be materialised.
    """
    if points.isEmpty():
        return points.withColumn("cluster", F.col(key))
    point = F.array(*features)
    estimator = KMeans(k=k, tol=tolerance / 2, maxIter=MAX_ITERATIONS, seed=SEED)
    model = estimator.fit(points.select(array_to_vector(point).alias("features")))
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    for _ in range(MAX_ITERATIONS):
        assigned = points.withColumn("_nearest", _nearest_centroid(features, centroids))
        clusters = (
            assigned.groupBy("_nearest.number")
            .agg(
                F.min(key).alias("name"),
                F.array(*map(F.avg, features)).alias("mean"),
                F.when(has_variation(point), F.max("_nearest.distance")).alias("reach"),
                F.max_by(point, "_nearest.distance").alias("outermost"),
            )
            .collect()
        )
        means = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.reach is not None]
        if len(clusters) < k and splittable:
            centroids = [
                *means,
                max(splittable, key=lambda cluster: cluster.reach).outermost,
            ]
        elif any(
            math.dist(cluster.mean, centroids[cluster.number]) > tolerance
            for cluster in clusters
        ):
            centroids = means
        else:
            labels = F.create_map(
                *[
                    F.lit(x)
                    for cluster in clusters
                    for x in (cluster.number, cluster.name)
                ]
            )
            return assigned.withColumn(
                "cluster", labels[F.col("_nearest.number")]
            ).drop("_nearest")
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} passes")
