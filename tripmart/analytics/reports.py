"""Run a report on warehouse tables and publish it as a gold table for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.analytics import demand, maps, network, revenue, routes, star, summaries
from tripmart.plans.tables import (
    DIM_DATETIME,
    DIM_LOCATION,
    DIM_PAYMENT,
    DIM_VENDOR,
    FACT,
    SILVER,
    UNIFIED,
)
from tripmart.sources.scratch import scratch_scope
from tripmart.sources.warehouse import Table, Warehouse

# Maps each report name to its function, followed by its input tables.
REPORTS = {
    "star_join_trips": (star.star_join, FACT, DIM_DATETIME, DIM_VENDOR, DIM_PAYMENT),
    "trip_zone_roles": (star.with_zone_roles, FACT, DIM_LOCATION),
    "revenue_by_region_time_of_day": (
        revenue.by_region_and_time_of_day,
        FACT,
        DIM_LOCATION,
    ),
    "tip_rate_by_borough_month": (revenue.tip_rate, FACT, DIM_LOCATION, DIM_PAYMENT),
    "monthly_kpi_growth": (revenue.monthly_growth, FACT),
    "daily_revenue_trend": (revenue.daily_trend, FACT, DIM_LOCATION),
    "revenue_drilldown": (revenue.drilldown, FACT, DIM_LOCATION),
    "vendor_market_share": (revenue.vendor_shares, FACT, DIM_VENDOR),
    "payment_mix_by_month": (revenue.payment_mix, FACT, DIM_PAYMENT),
    "congestion_surcharge_by_zone": (revenue.congestion_effect, FACT),
    "weekday_hour_demand": (demand.weekly_heat_map, FACT, DIM_LOCATION),
    "zone_net_flow": (demand.net_flow, FACT, DIM_LOCATION),
    "zone_demand_surges": (demand.surges, FACT),
    "rush_hour_speed": (demand.rush_hour_speeds, FACT, DIM_LOCATION),
    "peak_concurrent_trips": (demand.fleet_peaks, SILVER),
    "pickup_coverage_gaps": (demand.coverage_gaps, DIM_DATETIME),
    "borough_flow_matrix": (routes.borough_flows, FACT, DIM_LOCATION),
    "top_routes_by_borough": (routes.busiest_routes, FACT, DIM_LOCATION),
    "route_duration_percentiles": (routes.travel_times, FACT),
    "route_fare_outliers": (routes.unusual_fares, FACT),
    "zone_flow_rank": (network.central_zones, FACT),
    "zone_fastest_paths": (network.fastest_connections, FACT),
    "zone_communities": (network.service_areas, FACT),
    "gps_pickup_grid": (maps.pickup_grid, UNIFIED),
    "gps_hotspot_areas": (maps.hot_spots, UNIFIED),
    "pickup_point_clusters": (maps.demand_centres, UNIFIED),
    "unified_yearly_trend": (summaries.yearly_trend, UNIFIED),
    "approx_key_cardinality": (summaries.key_cardinality, UNIFIED),
    "approx_measure_quantiles": (summaries.measure_quantiles, UNIFIED),
    "approx_frequent_routes": (summaries.frequent_routes, FACT),
    "stratified_trip_sample": (summaries.weighted_extract, SILVER),
}


def publish_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run the named report, overwrite ``gold.<name>`` with the result and return it."""
    report_fn, *inputs = REPORTS[name]
    with scratch_scope():
        return warehouse.replace(
            Table("gold", name), report_fn(*map(warehouse.read, inputs))
        )
