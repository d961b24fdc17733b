"""Warehouse table definitions, including partitioning and clustering."""

from tripmart.layouts import GPS_LAYOUT, LAYOUTS, ZONE_LAYOUT
from tripmart.sources.warehouse import Table

BRONZE = {layout: Table("bronze", layout.table_name) for layout in LAYOUTS}
GPS_BRONZE = BRONZE[GPS_LAYOUT]
ZONE_BRONZE = BRONZE[ZONE_LAYOUT]
UNKNOWN_FILES = Table("bronze", "quarantined_files")
MALFORMED_LINES = Table("bronze", "quarantined_lines")

SILVER = Table("silver", "silver_trips")
UNIFIED = Table("silver", "silver_trips_unified")
REJECTED_TRIPS = Table("silver", "quarantined_trips")

DIM_DATETIME = Table("gold", "gold_dim_datetime", "year", cluster_by=("datetime_id",))
DIM_LOCATION = Table("gold", "gold_dim_location", cluster_by=("location_id",))
DIM_VENDOR = Table("gold", "gold_dim_vendor", gather=True)
DIM_PAYMENT = Table("gold", "gold_dim_payment", gather=True)
FACT = Table(
    "gold",
    "gold_fact_trips",
    "year",
    cluster_by=("pu_location_id", "vendor_id", "fact_id"),
)
REVENUE_DRILLDOWN = Table("gold", "revenue_drilldown")

DIMENSIONS = (DIM_DATETIME, DIM_LOCATION, DIM_VENDOR, DIM_PAYMENT)
STAR_SCHEMA = (SILVER, *DIMENSIONS, FACT)
