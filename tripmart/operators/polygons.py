"""Point-in-polygon lookup as an equi-join on a grid index.

Uses ray casting: a point is inside a ring if an eastward ray from it crosses an odd number of
edges. For each grid cell the index holds only the edges that a ray from that cell can cross, so
a point is tested against a handful of edges regardless of polygon complexity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.values import is_finite
from tripmart.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from tripmart.sources.scratch import checkpoint_dataframe

MAX_CELLS_PER_AXIS = 2048


@dataclass(frozen=True)
class _GridAxis:
    """A grid axis of equal-width cells. Out-of-range values are clamped to the outer cells."""

    low: float
    high: float
    cells: int

    def cell(self, value: Column) -> Column:
        scaled = (value - self.low) / ((self.high - self.low) or 1.0) * self.cells
        return F.greatest(F.lit(0.0), F.least(scaled, F.lit(self.cells - 1.0))).cast(
            "int"
        )


def _non_horizontal_edges(polygons: DataFrame) -> DataFrame:
    """Return the edges of all valid rings, excluding horizontal edges, which no ray crosses."""
    ring = F.col("ring")
    all_finite = F.forall(
        ring, lambda vertex: is_finite(vertex["lon"]) & is_finite(vertex["lat"])
    )

    def build_edge(vertex: Column, index: Column) -> Column:
        next_vertex = ring[(index + 1) % F.size(ring)]
        return F.struct(
            vertex["lon"].alias("x1"),
            vertex["lat"].alias("y1"),
            next_vertex["lon"].alias("x2"),
            next_vertex["lat"].alias("y2"),
        )

    return (
        polygons.filter(F.col("label").isNotNull() & (F.size(ring) >= 3) & all_finite)
        .select("polygon_id", "label", F.inline(F.transform(ring, build_edge)))
        .filter(F.col("y1") != F.col("y2"))
    )


class PolygonIndex:
    """A grid-based spatial index for point-in-polygon lookups.

    ``polygons`` has a unique ``polygon_id``, a ``label`` and a ``ring`` of ``lon`` and ``lat``
    vertices. Polygons with a null label, fewer than three vertices or non-finite coordinates are
    ignored.
    """

    def __init__(
        self, polygons: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        edges = checkpoint_dataframe(_non_horizontal_edges(polygons))
        edge_count, x_range, y_range = edges.agg(
            F.count("*"),
            *(F.percentile_approx(name, [0.001, 0.999]) for name in ("x1", "y1")),
        ).first()
        cells = min(math.isqrt(edge_count) + 1, MAX_CELLS_PER_AXIS)
        self._x, self._y = (
            _GridAxis(*(span or (0.0, 1.0)), cells) for span in (x_range, y_range)
        )

        # In each grid row it spans, index an edge from the polygon's westmost cell up to the edge.
        grid_rows = F.sequence(self._y.cell(F.col("y1")), self._y.cell(F.col("y2")))
        min_x = F.min(F.least("x1", "x2")).over(
            Window.partitionBy("_row", "polygon_id")
        )
        grid_cols = F.sequence(
            self._x.cell(F.col("west_end")), self._x.cell(F.greatest("x1", "x2"))
        )
        index = checkpoint_dataframe(
            edges.withColumn("_row", F.explode(grid_rows))
            .repartition("_row")
            .withColumn("west_end", min_x)
            .withColumn("_column", F.explode(grid_cols))
            .groupBy("_row", "_column", "polygon_id", "label")
            .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
            .groupBy("_row", "_column")
            .agg(F.collect_list(F.struct("label", "edges")).alias("_polygons"))
        )
        self._index = broadcast_if_small(index, max_broadcast_bytes)

    def locate(self, points: DataFrame, lon: str, lat: str, name: str) -> DataFrame:
        """Add the smallest label among the polygons that contain each point, or null."""
        x, y = F.col(lon), F.col(lat)

        def intersects_ray(edge: Column) -> Column:
            x1, y1, x2, y2 = (edge[coord] for coord in ("x1", "y1", "x2", "y2"))
            return ((y1 > y) != (y2 > y)) & (x < x1 + (y - y1) / (y2 - y1) * (x2 - x1))

        def label_if_inside(polygon: Column) -> Column:
            return F.when(
                F.size(F.filter(polygon["edges"], intersects_ray)) % 2 == 1,
                polygon["label"],
            )

        label = F.array_min(F.transform("_polygons", label_if_inside))
        return (
            points.withColumns({"_row": self._y.cell(y), "_column": self._x.cell(x)})
            .join(self._index, ["_row", "_column"], "left")
            .select(
                *points.columns, F.when(is_finite(x) & is_finite(y), label).alias(name)
            )
        )
