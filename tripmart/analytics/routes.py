"""Route reports: origin-destination flows, duration percentiles and fare outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.analytics import star
from tripmart.functions.clock import is_rush_hour
from tripmart.functions.values import first_matching_label, hundredths
from tripmart.operators.dedupe import top_n_per_key
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.quantiles import exact_percentiles
from tripmart.sources.scratch import checkpoint_dataframe

ROUTE_KEY = ["pu_location_id", "do_location_id"]


def borough_flows(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Build the yearly origin-destination matrix between boroughs."""
    routes = facts.groupBy("year", *ROUTE_KEY).agg(*star.fact_totals())
    borough_cols = ["pu_borough", "do_borough"]
    origin_trips = F.sum("trips").over(Window.partitionBy("year", "pu_borough"))
    return (
        star.with_zone_roles(routes, zones)
        .fillna(codes.UNKNOWN_BOROUGH, borough_cols)
        .groupBy("year", *borough_cols)
        .agg(*star.rollup_totals())
        .select(
            "year",
            *borough_cols,
            "trips",
            "revenue",
            (F.col("miles") / F.col("trips")).alias("avg_distance"),
            (F.col("trips") / origin_trips).alias("origin_share"),
        )
    )


def busiest_routes(facts: DataFrame, zones: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` routes by trip count per pickup borough and year, with zone names."""
    routes = star.with_zone_roles(
        facts.groupBy("year", *ROUTE_KEY).agg(*star.fact_totals()), zones
    )
    routes = routes.withColumn(
        "borough", F.coalesce("pu_borough", F.lit(codes.UNKNOWN_BOROUGH))
    )
    ranked = top_n_per_key(
        routes, ["year", "borough"], [F.desc("trips"), *ROUTE_KEY], top, "route_rank"
    )
    return ranked.select(
        "year",
        "borough",
        "route_rank",
        *ROUTE_KEY,
        "pu_zone_name",
        "do_zone_name",
        "trips",
        "revenue",
    )


def travel_times(facts: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 durations per route for rush-hour and off-peak trips."""
    return exact_percentiles(
        facts.withColumn("is_rush_hour", is_rush_hour(star.pickup_hour())),
        by=[*ROUTE_KEY, "is_rush_hour"],
        value="trip_duration_min",
        percents={"p50_min": 50, "p90_min": 90, "p99_min": 99},
        count_as="trips",
    )


def unusual_fares(
    facts: DataFrame, min_trips: int = 20, spreads: int = 3, min_spread_cents: int = 100
) -> DataFrame:
    """Find stored facts whose total is more than ``spreads`` IQRs outside their route's quartiles.

    The interquartile range (IQR) is floored at ``min_spread_cents`` to handle flat-rate routes.
    Routes with fewer than ``min_trips`` trips have no reliable baseline and are excluded.
    """
    totals = facts.select(
        "fact_id", *ROUTE_KEY, hundredths(F.col("total_amount")).alias("total_cents")
    )
    quartiles = exact_percentiles(
        totals,
        ROUTE_KEY,
        "total_cents",
        {"q1_cents": 25, "q3_cents": 75},
        count_as="trips",
    )
    baselines = checkpoint_dataframe(quartiles.filter(F.col("trips") >= min_trips))
    total = F.col("total_cents")
    q1 = F.col("q1_cents")
    q3 = F.col("q3_cents")
    margin = spreads * F.greatest(q3 - q1, F.lit(min_spread_cents))
    outlier_side = first_matching_label(
        {"high": total > q3 + margin, "low": total < q1 - margin}
    )
    return (
        totals.join(broadcast_if_small(baselines), ROUTE_KEY)
        .select("fact_id", *ROUTE_KEY, total, q1, q3, outlier_side.alias("side"))
        .filter(F.col("side").isNotNull())
    )
