"""A historical star schema covering both layouts and all years, alongside the zone-era schema."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.layouts import GPS_LAYOUT
from tripmart.operators.columns import union_by_name
from tripmart.plans import gold, recovery, refresh, silver, tables
from tripmart.session import bounded_scans, run_concurrently
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.sources.warehouse import Warehouse

# Maps each main star schema table to its all-years counterpart with the same file layout.
HISTORY = {
    table: replace(table, name=f"history_{table.name}") for table in tables.STAR_SCHEMA
}
HISTORY_RULES = silver.SilverRules(years=silver.UNIFIED_YEARS)


def build_history_star(
    warehouse: Warehouse,
    gps_raw: DataFrame,
    zone_raw: DataFrame,
    zone_boundaries: DataFrame,
    zone_lookup: DataFrame,
    rules: silver.SilverRules = HISTORY_RULES,
) -> None:
    """Rebuild the ``HISTORY`` tables, mapping all GPS-layout records, misfiled or not, to zones.

    In the history silver table, ``gps_era`` flags trips that appear in a GPS-layout record.
    """
    remapped_gps, zone_records = recovery.split_by_true_layout(zone_raw)
    with scratch_scope(), bounded_scans(warehouse.spark):
        gps_raw = gps_raw.select(GPS_LAYOUT.raw_names).union(remapped_gps)
        converted = silver.accepted_rows(
            recovery.as_zone_records(gps_raw, zone_boundaries), rules
        )
        converted = materialize(silver.pack_trips(converted), compression="zstd")
        combined = union_by_name(
            [converted, silver.pack_trips(silver.accepted_rows(zone_records, rules))]
        )
        gps_flags = converted.select(
            *gold.FACT_ORDER, F.lit(True).alias("gps_era")
        ).distinct()
        trips = silver.one_row_per_trip(combined).join(
            gps_flags, list(gold.FACT_ORDER), "left"
        )
        is_gps_era = F.isnotnull("gps_era").alias("gps_era")
        trips = silver.unpack_trips(trips).select(*silver.SILVER_COLUMNS, is_gps_era)
        trips = warehouse.replace(HISTORY[tables.SILVER], trips)
    star_tables = refresh.dimensions(trips, zone_lookup)
    star_tables[tables.FACT] = gold.fact_trips(trips, stored=True)
    writes = (
        partial(warehouse.replace, HISTORY[table], df)
        for table, df in star_tables.items()
    )
    run_concurrently(warehouse.spark, *writes)
