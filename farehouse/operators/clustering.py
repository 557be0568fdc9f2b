"""K-means clustering that is deterministic regardless of input partitioning."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    coalesce,
    col,
    from_json,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

Vector = list[float]

_MAX_ITERATIONS = 500


def k_means(points: DataFrame, num_clusters: int) -> DataFrame:
    """Add each point's ``cluster`` and its ``distance`` to that cluster's unweighted centroid.

    Points have a ``vector`` and a positive ``weight``, which is only used for seeding.
    MLlib's k-means samples its seeds per partition and may leave a cluster empty. This version uses
    deterministic seeding and exact sums, so the same input always gives the same clusters. It
    produces ``num_clusters`` non-empty clusters, capped at the number of distinct vectors. Only the
    centroids are collected to the driver. ``points`` is scanned once per iteration.
    """
    centroids = _seed_centroids(points, [], num_clusters)
    for _ in range(_MAX_ITERATIONS):
        assignments = _assign_clusters(points, centroids)
        new_centroids = _seed_centroids(
            points, _compute_centroids(assignments), num_clusters
        )
        if new_centroids == centroids:
            return assignments
        centroids = new_centroids
    raise RuntimeError(f"k-means has not settled after {_MAX_ITERATIONS} passes")


def _assign_clusters(points: DataFrame, centroids: list[Vector]) -> DataFrame:
    def compute_distance(centroid: Column, cluster_id: Column) -> Column:
        squared_diffs = zip_with("vector", centroid, lambda x, y: (x - y) ** 2)
        distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        return struct(distance.alias("distance"), cluster_id.alias("cluster"))

    centroid_array = from_json(lit(json.dumps(centroids)), "array<array<double>>")
    nearest = array_min(transform(centroid_array, compute_distance))
    return points.withColumn("_nearest", nearest).select(*points.columns, "_nearest.*")


def _seed_centroids(
    points: DataFrame, centroids: list[Vector], num_clusters: int
) -> list[Vector]:
    """Seed missing centroids by largest weighted squared distance, stopping if all are zero."""
    while len(centroids) < num_clusters:
        weighted_error = col("weight") * coalesce(col("distance") ** 2, lit(1.0))
        candidates = _assign_clusters(points, centroids).where(weighted_error > 0)
        seed = candidates.orderBy(weighted_error.desc(), "vector").first()
        if seed is None:
            break
        centroids = [*centroids, seed.vector]
    return centroids


def _compute_centroids(assignments: DataFrame) -> list[Vector]:
    coordinates = (
        assignments.select("cluster", posexplode("vector").alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(avg(col("value").cast("decimal(28,16)")).cast("double"))
    )
    centroids: dict[int, Vector] = {}
    for cluster_id, _, mean in sorted(coordinates.collect()):
        centroids.setdefault(cluster_id, []).append(mean)
    return list(centroids.values())
