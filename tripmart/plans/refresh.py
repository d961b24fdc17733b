"""Full refresh jobs. Each layer is rebuilt from the persisted upstream layer and overwritten.

An interrupted build leaves each table either unchanged or fully written, so it is safe to rerun.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.values import exact_sum
from tripmart.operators.columns import union_by_name
from tripmart.plans import bronze, gold, inspection, tables
from tripmart.plans.silver import DEFAULT_RULES, SilverRules, clean_trips, unified_trips
from tripmart.quality.gate import GateResult, run_quality_gate
from tripmart.session import bounded_scans, run_concurrently
from tripmart.sources.landing import read_zone_file
from tripmart.sources.scratch import scratch_scope
from tripmart.sources.warehouse import Table, Warehouse


def build_silver(
    warehouse: Warehouse, zone_raw: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Overwrite and return the silver table that feeds the star schema."""
    with bounded_scans(warehouse.spark):
        return warehouse.replace(tables.SILVER, clean_trips(zone_raw, rules))


def build_unified(
    warehouse: Warehouse, gps_raw: DataFrame, zone_raw: DataFrame, strict: bool = False
) -> DataFrame:
    """Overwrite and return the unified silver table, which covers both layouts."""
    return warehouse.replace(
        tables.UNIFIED, unified_trips(gps_raw, zone_raw, strict=strict)
    )


def build_fact(
    warehouse: Warehouse, trips: DataFrame, stored: bool = False
) -> DataFrame:
    """Overwrite and return the fact table. Set ``stored`` if the silver trips are persisted."""
    with scratch_scope():
        return warehouse.replace(tables.FACT, gold.fact_trips(trips, stored=stored))


def build_dim_datetime(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Overwrite and return the time dimension, built from the pickup minutes in ``trips``."""
    return warehouse.replace(tables.DIM_DATETIME, gold.dim_datetime(trips))


def dimensions(trips: DataFrame, zone_lookup: DataFrame) -> dict[Table, DataFrame]:
    """Return the four dimension DataFrames by table. ``trips`` supplies the pickup minutes."""
    return {
        tables.DIM_DATETIME: gold.dim_datetime(trips),
        tables.DIM_LOCATION: gold.dim_location(zone_lookup),
        tables.DIM_VENDOR: gold.dim_vendor(trips.sparkSession),
        tables.DIM_PAYMENT: gold.dim_payment(trips.sparkSession),
    }


def build_dimensions(
    warehouse: Warehouse, trips: DataFrame, zone_lookup: DataFrame
) -> None:
    """Overwrite all four dimension tables concurrently."""
    writes = (
        partial(warehouse.replace, *item)
        for item in dimensions(trips, zone_lookup).items()
    )
    run_concurrently(warehouse.spark, *writes)


def build_star_schema(
    warehouse: Warehouse,
    zone_raw: DataFrame,
    zone_lookup: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
) -> None:
    """Rebuild silver, then rebuild the fact and dimension tables concurrently."""
    warehouse.create_layers()
    trips = build_silver(warehouse, zone_raw, rules)
    run_concurrently(
        warehouse.spark,
        partial(build_fact, warehouse, trips, stored=True),
        partial(build_dimensions, warehouse, trips, zone_lookup),
    )


def full_refresh(
    warehouse: Warehouse,
    landing_folder: str,
    zone_file: str,
    rules: SilverRules = DEFAULT_RULES,
) -> GateResult:
    """Rebuild bronze, silver and gold from the landed files, then run all data-quality checks.

    Failed checks are reported in the result; they do not drop rows or roll back tables.
    """
    bronze.load_bronze(warehouse, landing_folder)
    zone_lookup = read_zone_file(warehouse.spark, zone_file)
    build_star_schema(warehouse, warehouse.read(tables.ZONE_BRONZE), zone_lookup, rules)
    return run_quality_gate(warehouse)


def refresh_report(warehouse: Warehouse, gate_result: GateResult) -> DataFrame:
    """Report row count, revenue (if any) and check failures and warnings per refreshed table."""
    revenue = union_by_name(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"),
            F.coalesce(exact_sum("total_amount"), F.lit(0.0)).alias("revenue"),
        )
        for table in (tables.SILVER, tables.FACT)
    )
    check_summary = gate_result.summary().withColumnRenamed("model", "table_name")
    return (
        inspection.table_sizes(
            warehouse, [*tables.BRONZE.values(), *tables.STAR_SCHEMA]
        )
        .join(revenue, "table_name", "left")
        .join(check_summary, "table_name", "left")
        .select(
            "table_name",
            "layer",
            "row_count",
            "revenue",
            F.coalesce("failed", F.lit(0)).alias("checks_failed"),
            F.coalesce("warned", F.lit(0)).alias("checks_warned"),
        )
    )
