"""Lloyd's k-means with explicit initial centroids, which MLlib's Python estimator does not support.

Points are rows with a low-dimensional `vector` and a `weight`. Each iteration is a single aggregation, and only the
centroids are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

Centre = tuple[float, ...]


def _squared_distance_sql(centroid: Centre) -> str:
    diffs = (
        f"(vector[{axis}] - ({float(value)!r}D))" for axis, value in enumerate(centroid)
    )
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def assign_clusters(points: DataFrame, centroids: Sequence[Centre]) -> DataFrame:
    """Add each point's nearest `cluster` (zero-based, lowest index on a tie) and its `squared_distance`."""
    # Use a SQL string because the expression is rebuilt every iteration and a string needs only one JVM call.
    candidates = ", ".join(
        f"STRUCT({_squared_distance_sql(centroid)} AS squared_distance, {cluster} AS cluster)"
        for cluster, centroid in enumerate(centroids)
    )
    return points.withColumn(
        "_nearest", expr(f"ARRAY_MIN(ARRAY({candidates}))")
    ).select(*points.columns, "_nearest.*")


def compute_cluster_means(assignments: DataFrame) -> dict[int, Centre]:
    """Return the weighted mean of each non-empty cluster."""
    means = (
        assignments.select(
            "cluster", "weight", posexplode("vector").alias("axis", "value")
        )
        .groupBy("cluster", "axis")
        .agg(F.sum(col("value") * col("weight")) / F.sum("weight"))
    )
    centroids: dict[int, Centre] = {}
    for cluster, _, mean in sorted(means.collect()):
        centroids[cluster] = (*centroids.get(cluster, ()), mean)
    return centroids


def fit_kmeans(
    points: DataFrame, centroids: Sequence[Centre], steps: int, tolerance: float = 0.0
) -> list[Centre]:
    """Run up to `steps` iterations and return the centroids.

    Stops early once no coordinate changes by more than `tolerance`. Empty clusters keep their previous centroid.
    """
    centroids = list(centroids)
    for _ in range(steps):
        means = compute_cluster_means(assign_clusters(points, centroids))
        previous, centroids = centroids, [
            means.get(cluster, centroid) for cluster, centroid in enumerate(centroids)
        ]
        if all(
            abs(new - old) <= tolerance
            for pair in zip(centroids, previous)
            for new, old in zip(*pair)
        ):
            break
    return centroids
