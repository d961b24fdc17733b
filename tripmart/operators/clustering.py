"""K-means clustering for large sets of 2D points, using few passes over the data."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import checkpoint_dataframe

Centroid = tuple[float, float]
_SEED = 20


def _init_centroids(
    points: DataFrame, k: int, x_scale: float, cell_size: float
) -> list[Centroid]:
    """Initialize centroids by clustering grid cells weighted by point count.

    The number of cells is bounded by the grid, regardless of the number of points.
    """
    cell_keys = [F.floor(F.col(axis) / cell_size).alias(axis) for axis in ("x", "y")]
    cells = checkpoint_dataframe(
        points.groupBy(cell_keys)
        .count()
        .repartition(points.sparkSession.sparkContext.defaultParallelism, "x", "y")
        .sortWithinPartitions("x", "y")
        .select(
            F.array((F.col("x") + 0.5) * x_scale, F.col("y") + 0.5).alias("middle"),
            "count",
        )
    )
    if cells.count() > k > 1:
        vectors = cells.withColumn("features", array_to_vector("middle"))
        centroids = (
            KMeans(k=k, weightCol="count", seed=_SEED, tol=0.25)
            .fit(vectors)
            .clusterCenters()
        )
    else:
        centroids = [row.middle for row in cells.take(k)] or [(0, 0)]
    return [
        (float(x) / x_scale * cell_size, float(y) * cell_size) for x, y in centroids
    ]


def _assign_clusters(
    points: DataFrame, centroids: list[Centroid], x_scale: float
) -> DataFrame:
    """Add the nearest centroid's index (``centre``, lowest on ties) and squared ``distance``."""
    terms = (
        f"pow({x_scale!r}D * (x - {x!r}D), 2) + pow(y - {y!r}D, 2)"
        for x, y in centroids
    )
    return (
        points.withColumn("distances", F.expr(f"array({', '.join(terms)})"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("centre", F.array_position("distances", F.col("distance")) - 1)
    )


def planar_kmeans(
    points: DataFrame,
    k: int,
    cell_size: float,
    x_scale: float = 1.0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Fit ``k`` centroids to materialized ``x``, ``y`` points, or one per distinct point if fewer.

    Returns ``cluster_id`` (1-based, ordered by ``x`` then ``y``), the centroid, the cluster size as
    ``points`` and the sum of squared distances as ``cost``, with ``x`` differences scaled by
    ``x_scale``. Centroids are initialized on a grid, then refined on all points until no cluster is
    empty and another iteration would reduce the cost by a fraction of at most ``tolerance``. This
    usually converges after the first pass.
    """
    centroids = _init_centroids(points, k, x_scale, cell_size)
    while True:
        centroids = sorted(set(centroids))
        assigned = _assign_clusters(points, centroids, x_scale)
        cluster_stats = assigned.groupBy("centre").agg(
            F.count("*").alias("points"),
            F.sum("distance").alias("cost"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
        )
        clusters = {
            centroids[row.centre]: row for row in sorted(cluster_stats.collect())
        }
        cost = sum(row.cost for row in clusters.values())
        if len(clusters) < k and cost > 0:
            candidates = (
                assigned.filter(F.col("distance") > 0)
                .select("distance", "x", "y")
                .distinct()
            )
            farthest = candidates.orderBy(F.desc("distance"), "x", "y").take(
                k - len(clusters)
            )
            centroids = [*clusters, *((row.x, row.y) for row in farthest)]
            continue
        cost_reduction = sum(
            row.points * ((x_scale * (row.x - x)) ** 2 + (row.y - y) ** 2)
            for (x, y), row in clusters.items()
            if row.cost > 0
        )
        if cost_reduction <= tolerance * cost:
            rows = [
                (cluster_id, x, y, row.points, row.cost)
                for cluster_id, ((x, y), row) in enumerate(clusters.items(), start=1)
            ]
            schema = "cluster_id int, x double, y double, points bigint, cost double"
            return inline_table(points.sparkSession, rows, schema)
        centroids = [
            (row.x, row.y) if row.cost > 0 else centroid
            for centroid, row in clusters.items()
        ]
