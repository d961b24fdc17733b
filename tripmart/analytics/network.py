"""Graph reports with zones as nodes and the trips between them as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.analytics.communities import detect_communities
from tripmart.functions.values import all_of, hundredths
from tripmart.operators import graph
from tripmart.operators.quantiles import exact_percentiles
from tripmart.sources.scratch import checkpoint_dataframe

_ENDPOINT_COLUMNS = {"pu_location_id": "src", "do_location_id": "dst"}


def _known_zone_trips(facts: DataFrame) -> DataFrame:
    """Keep trips between known zones and rename their zone columns to ``src`` and ``dst``."""
    is_known = all_of(
        F.col(name).between(codes.FIRST_PLACE, codes.LAST_PLACE)
        for name in _ENDPOINT_COLUMNS
    )
    return facts.filter(is_known).withColumnsRenamed(_ENDPOINT_COLUMNS)


def _trip_counts(facts: DataFrame) -> DataFrame:
    by_edge = _known_zone_trips(facts).groupBy("src", "dst")
    return checkpoint_dataframe(by_edge.agg(F.count("*").alias("weight")))


def central_zones(facts: DataFrame) -> DataFrame:
    """Return each zone's pickup count, drop-off count and PageRank score in the trip graph."""
    edges = _trip_counts(facts)
    ranked = graph.pagerank(edges).withColumnRenamed("node", "location_id")
    for endpoint, name in (("src", "pickups"), ("dst", "dropoffs")):
        counts = edges.groupBy(F.col(endpoint).alias("location_id")).agg(
            F.sum("weight").alias(name)
        )
        ranked = ranked.join(counts, "location_id", "left").fillna(0, name)
    return ranked.select("location_id", "pickups", "dropoffs", "score")


def fastest_connections(facts: DataFrame) -> DataFrame:
    """Compute shortest paths between zones, weighting each edge by its median trip duration."""
    trips = _known_zone_trips(facts).filter(F.col("src") != F.col("dst"))
    durations = trips.withColumn("time", hundredths(F.col("trip_duration_min")))
    edges = checkpoint_dataframe(
        exact_percentiles(durations, ["src", "dst"], "time", {"cost": 50}, "trips")
    )
    direct_times = edges.select(
        "src", "dst", (F.col("cost") / 100).alias("direct_minutes")
    )
    return (
        graph.shortest_paths(edges)
        .join(direct_times, ["src", "dst"], "left")
        .select(
            F.col("src").alias("origin_id"),
            F.col("dst").alias("destination_id"),
            (F.col("cost") / 100).alias("minutes"),
            F.col("hops").alias("legs"),
            "direct_minutes",
        )
    )


def service_areas(facts: DataFrame) -> DataFrame:
    """Group zones into service areas using community detection on the trip graph."""
    return detect_communities(_trip_counts(facts)).select(
        F.col("node").cast("int").alias("location_id"),
        F.col("degree").alias("trip_ends"),
        F.col("community").cast("int").alias("community_id"),
    )
