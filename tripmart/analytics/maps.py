"""Geospatial reports on GPS-era trips: pickup density, hot spots and demand clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.clustering import planar_kmeans
from tripmart.operators.graph import connected_components
from tripmart.sources.scratch import checkpoint_dataframe, materialize, scratch_scope

# City bounding box, in degrees. Points outside it are treated as GPS errors.
LONGITUDES, LATITUDES = (-75, -73), (40, 42)
CELLS_PER_DEGREE = 512
# Length of a degree of longitude relative to a degree of latitude, at the city's latitude.
LONGITUDE_SCALE = 0.76
# Adjacency is symmetric, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def filter_valid_pickups(trips: DataFrame) -> DataFrame:
    """Keep trips whose pickup coordinates are within the city bounding box."""
    lon = F.col("pickup_longitude")
    lat = F.col("pickup_latitude")
    return trips.filter(lon.between(*LONGITUDES) & lat.between(*LATITUDES))


def pickup_grid(trips: DataFrame) -> DataFrame:
    """Aggregate valid pickups by grid cell into a count, active days and mean coordinates."""

    def to_cell(coordinate_col: str) -> Column:
        return F.floor(F.col(coordinate_col) * CELLS_PER_DEGREE).cast("int")

    return (
        filter_valid_pickups(trips)
        .groupBy(
            to_cell("pickup_longitude").alias("cell_x"),
            to_cell("pickup_latitude").alias("cell_y"),
        )
        .agg(
            F.count("*").alias("pickups"),
            F.count_distinct(F.to_date("pickup_datetime")).alias("active_days"),
            F.avg("pickup_longitude").alias("mean_longitude"),
            F.avg("pickup_latitude").alias("mean_latitude"),
        )
    )


def hot_spots(trips: DataFrame, times_mean: int = 2) -> DataFrame:
    """Find dense pickup grid cells and label each with its area (connected component)."""

    def encode_cell(dx: int = 0, dy: int = 0) -> Column:
        """Encode a cell as an integer node id that sorts by ``cell_x``, then ``cell_y``."""
        return (F.col("cell_x").cast("long") + dx) * 2**32 + F.col("cell_y") + dy

    grid = pickup_grid(trips)
    cells = checkpoint_dataframe(
        grid.select("cell_x", "cell_y", "pickups", encode_cell().alias("node"))
    )
    num_cells, total_pickups = cells.agg(F.count("*"), F.sum("pickups")).first()
    dense_cells = cells.filter(
        F.col("pickups") * num_cells >= times_mean * (total_pickups or 0)
    )

    neighbours = F.explode(
        F.array(*(encode_cell(*offset) for offset in _NEIGHBOUR_OFFSETS))
    )
    edges = dense_cells.select(
        F.col("node").alias("src"), neighbours.alias("dst")
    ).join(dense_cells.select(F.col("node").alias("dst")), "dst", "left_semi")
    members = dense_cells.join(connected_components(edges), "node", "left")
    members = checkpoint_dataframe(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    areas = members.groupBy("component").agg(
        F.min_by("cell_x", "node").alias("area_x"),
        F.min_by("cell_y", "node").alias("area_y"),
        F.count("*").alias("area_cells"),
        F.sum("pickups").alias("area_pickups"),
    )
    return members.join(areas, "component").drop("component", "node")


def demand_centres(trips: DataFrame, centres: int = 20) -> DataFrame:
    """Cluster valid pickups with k-means and return the centroids as candidate taxi stands."""
    points = filter_valid_pickups(trips).select(
        F.col("pickup_longitude").alias("x"), F.col("pickup_latitude").alias("y")
    )
    with scratch_scope():
        clusters = planar_kmeans(
            materialize(points), centres, 1 / CELLS_PER_DEGREE, LONGITUDE_SCALE
        )
    return clusters.toDF(
        "cluster_id", "center_longitude", "center_latitude", "pickups", "cost"
    )
