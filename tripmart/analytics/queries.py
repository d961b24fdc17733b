"""Run the reports on a dataset directory.

Reports take gold or silver tables, which are derived here from the raw records on the fly using
only the columns and steps each report needs. Intermediate results are materialized only if reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import demand, maps, network, revenue, routes, star, summaries
from tripmart.layouts import GPS_LAYOUT
from tripmart.plans import gold, history, recovery, silver, tables
from tripmart.sources.dataset import Dataset


def _trips(spark: SparkSession, data_dir: str, itemized: bool = False) -> DataFrame:
    return silver.clean_trips(Dataset(spark, data_dir).zone_trips(), itemized=itemized)


def _facts(spark: SparkSession, data_dir: str, itemized: bool = False) -> DataFrame:
    return gold.unnumbered_facts(_trips(spark, data_dir, itemized))


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dim_location(Dataset(spark, data_dir).zone_lookup())


def _unified_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return silver.unified_trips(dataset.gps_trips(), dataset.zone_trips())


def _gps_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.unified_rows(Dataset(spark, data_dir).gps_trips(), GPS_LAYOUT)


def star_join_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of the facts with time, vendor and payment attributes."""
    facts = star.with_calendar(gold.fact_trips(_trips(spark, data_dir, itemized=True)))
    enriched = star.with_code_labels(
        facts, gold.dim_vendor(spark), gold.dim_payment(spark)
    )
    key_cols = ("fact_id", "datetime_id", "vendor_id", "payment_id")
    time_cols = (
        "date_only",
        "hour",
        "day_name",
        "is_weekend",
        "is_rush_hour",
        "time_of_day",
    )
    payment_cols = ("payment_code", "generates_tip", "is_digital")
    return enriched.select(
        *key_cols,
        *time_cols,
        "vendor_name",
        *payment_cols,
        "tip_amount",
        "total_amount",
    )


def trip_zone_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with its pickup and drop-off zone attributes."""
    facts = gold.fact_trips(
        _trips(spark, data_dir), columns=[*routes.ROUTE_KEY, "total_amount"]
    )
    enriched = star.with_zone_roles(facts, _zones(spark, data_dir))
    zone_cols = (
        f"{role}_{name}" for role in ("pu", "do") for name in star.ZONE_ATTRIBUTES
    )
    return enriched.select("fact_id", *routes.ROUTE_KEY, *zone_cols, "total_amount")


def revenue_by_region_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue by pickup region and time of day."""
    return revenue.by_region_and_time_of_day(
        _facts(spark, data_dir), _zones(spark, data_dir)
    )


def tip_rate_by_borough_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recorded tips as a share of revenue by pickup borough and month."""
    facts = _facts(spark, data_dir, itemized=True)
    return revenue.tip_rate(facts, _zones(spark, data_dir), gold.dim_payment(spark))


def monthly_kpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly KPIs with year-to-date revenue and MoM and YoY revenue ratios."""
    return revenue.monthly_growth(_facts(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily revenue series for each pickup region."""
    return revenue.daily_trend(_facts(spark, data_dir), _zones(spark, data_dir))


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return subtotals by region, borough and zone, per year and overall."""
    summary = revenue.drilldown(_facts(spark, data_dir), _zones(spark, data_dir))
    return (
        Dataset(spark, data_dir)
        .new_warehouse()
        .replace(tables.REVENUE_DRILLDOWN, summary)
    )


def vendor_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's quarterly share of trips and revenue."""
    return revenue.vendor_shares(_facts(spark, data_dir), gold.dim_vendor(spark))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trip counts by payment type and the share of digital payments."""
    return revenue.payment_mix(_facts(spark, data_dir), gold.dim_payment(spark))


def congestion_surcharge_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the congestion surcharge per pickup zone and compare trips with the prior year."""
    return revenue.congestion_effect(_facts(spark, data_dir, itemized=True))


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekday-by-hour demand heat map for each pickup borough."""
    return demand.weekly_heat_map(_facts(spark, data_dir), _zones(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net inflow (drop-offs minus pickups) by zone and time of day."""
    return demand.net_flow(_facts(spark, data_dir), _zones(spark, data_dir))


def rush_hour_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rush-hour and off-peak speed and revenue per minute."""
    return demand.rush_hour_speeds(_facts(spark, data_dir), _zones(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips for each day."""
    return demand.fleet_peaks(_trips(spark, data_dir))


def pickup_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup gaps of an hour or more. Duplicates cannot affect gaps, so they are kept."""
    return demand.coverage_gaps(
        silver.accepted_rows(Dataset(spark, data_dir).zone_trips())
    )


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly origin-destination matrix between boroughs."""
    return routes.borough_flows(_facts(spark, data_dir), _zones(spark, data_dir))


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per pickup borough and year."""
    return routes.busiest_routes(_facts(spark, data_dir), _zones(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 trip durations for each route."""
    return routes.travel_times(_facts(spark, data_dir))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose total amount is an outlier for their route."""
    return routes.unusual_fares(gold.fact_trips(_trips(spark, data_dir)))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank centrality in the trip graph."""
    return network.central_zones(_facts(spark, data_dir))


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time between all pairs of connected zones."""
    return network.fastest_connections(_facts(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using community detection on the trip graph."""
    return network.service_areas(_facts(spark, data_dir))


def gps_pickup_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate GPS-era pickups on a fine spatial grid."""
    return maps.pickup_grid(_gps_trips(spark, data_dir))


def gps_hotspot_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent dense grid cells into hot spots of arbitrary shape."""
    return maps.hot_spots(_gps_trips(spark, data_dir))


def pickup_point_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster GPS-era pickup points into twenty demand centres."""
    return maps.demand_centres(_gps_trips(spark, data_dir))


def gps_zone_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill pickup and drop-off zones for GPS-era trips from their coordinates."""
    polygons = Dataset(spark, data_dir).zone_outlines()
    backfilled = recovery.with_zones_from_points(_gps_trips(spark, data_dir), polygons)
    return backfilled.select(
        "trip_id", "pickup_datetime", *silver.COORDINATE_COLUMNS, *silver.ZONE_COLUMNS
    )


def unified_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly trips, revenue, distance and card share across both source layouts."""
    return summaries.yearly_trend(_unified_trips(spark, data_dir))


def borough_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borough's yearly share of pickups, backfilling zones for GPS-era trips."""
    dataset = Dataset(spark, data_dir)
    polygons = dataset.zone_outlines()
    backfilled = recovery.zoned_history(
        dataset.gps_trips(), dataset.zone_trips(), polygons
    )
    return summaries.borough_shares(backfilled, _zones(spark, data_dir))


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips and pickup minutes, per year and overall."""
    return summaries.key_cardinality(_unified_trips(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly quantiles of distance, duration, tip and total, including outliers."""
    return summaries.measure_quantiles(_unified_trips(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route and hour combinations that account for at least 0.1% of all trips."""
    return summaries.frequent_routes(_facts(spark, data_dir))


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted 1% sample stratified by year and pickup zone."""
    return summaries.weighted_extract(_trips(spark, data_dir))


def zone_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a zone's pickups far exceed its baseline for that time of the week."""
    return demand.surges(_facts(spark, data_dir))


def full_history_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema over all eleven years and summarise it by month and region."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    raw_trips = (dataset.gps_trips(), dataset.zone_trips())
    history.build_history_star(
        warehouse, *raw_trips, dataset.zone_outlines(), dataset.zone_lookup()
    )
    inputs = (tables.SILVER, tables.FACT, tables.DIM_DATETIME, tables.DIM_LOCATION)
    return summaries.monthly_history(
        *(warehouse.read(history.HISTORY[table]) for table in inputs)
    )
