"""Run the ingestion and build jobs on a dataset directory, each against a fresh warehouse."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.layouts import GPS_LAYOUT, ZONE_LAYOUT
from tripmart.operators.columns import conform_columns, union_by_name
from tripmart.operators.joins import KeySet
from tripmart.plans import (
    bronze,
    corrections,
    gold,
    incremental,
    inspection,
    recovery,
    refresh,
    silver,
    tables,
    zone_history,
)
from tripmart.session import run_concurrently
from tripmart.sources.dataset import Dataset
from tripmart.sources.landing import read_zone_file
from tripmart.sources.scratch import materialize
from tripmart.sources.warehouse import Warehouse

# Landing-time cutoff for the first of the resumable load's three runs.
FIRST_LOAD_TIME = datetime(2018, 1, 1, tzinfo=UTC)


def source_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its timestamp, sizes, record count and target table."""
    return inspection.file_manifest(spark, Dataset(spark, data_dir).landing_folder())


def source_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and inferred types of each landed file."""
    return inspection.infer_schemas(spark, Dataset(spark, data_dir).landing_folder())


def file_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed file's header against the layout implied by its file name."""
    return inspection.check_layouts(spark, Dataset(spark, data_dir).landing_folder())


def bronze_v1_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2009-2015 files using the GPS layout and return ``bronze.trips_v1``."""
    dataset = Dataset(spark, data_dir)
    return bronze.load_layout(
        dataset.new_warehouse(), dataset.landing_folder(), GPS_LAYOUT
    )


def bronze_v2_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2016-2019 files using the zone layout and return ``bronze.trips_v2``."""
    dataset = Dataset(spark, data_dir)
    return bronze.load_layout(
        dataset.new_warehouse(), dataset.landing_folder(), ZONE_LAYOUT
    )


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both bronze tables and return their sizes."""
    dataset = Dataset(spark, data_dir)
    return bronze.load_bronze(dataset.new_warehouse(), dataset.landing_folder())


def bronze_ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files by header-detected layout and return the main columns of both tables."""
    dataset = Dataset(spark, data_dir)
    bronze_dfs = bronze.load_by_header(
        dataset.new_warehouse(), dataset.landing_folder()
    )
    lineage_cols = ["file_name", "schema_version"]
    combined = union_by_name(
        conform_columns(df, layout.renames, lineage_cols)
        for layout, df in bronze_dfs.items()
    )
    trip_cols = [
        *silver.TIME_COLUMNS,
        "trip_distance",
        "pickup_longitude",
        "pu_location_id",
    ]
    return combined.select(
        *lineage_cols, "vendor_id", *trip_cols, "payment_type", "total_amount"
    )


def bronze_resumable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental loads, the last with no new files, and return the load ledger."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    folder = dataset.landing_folder()
    for landed_before in (FIRST_LOAD_TIME, None, None):
        bronze.load_new_files(warehouse, folder, landed_before)
    return bronze.loaded_file_counts(warehouse)


def build_silver_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse containing the dataset's silver table."""
    warehouse = dataset.new_warehouse()
    refresh.build_silver(warehouse, dataset.zone_trips())
    return warehouse


def build_star_schema_warehouse(dataset: Dataset) -> Warehouse:
    """Create a warehouse containing the dataset's silver, fact and dimension tables."""
    warehouse = dataset.new_warehouse()
    refresh.build_star_schema(warehouse, dataset.zone_trips(), dataset.zone_lookup())
    return warehouse


def _build_fact_warehouse(dataset: Dataset) -> Warehouse:
    warehouse = build_silver_warehouse(dataset)
    trips = warehouse.read(tables.SILVER)
    builders = partial(refresh.build_fact, stored=True), refresh.build_dim_datetime
    run_concurrently(
        dataset.spark, *(partial(builder, warehouse, trips) for builder in builders)
    )
    return warehouse


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return ``silver.silver_trips``."""
    dataset = Dataset(spark, data_dir)
    return refresh.build_silver(dataset.new_warehouse(), dataset.zone_trips())


def silver_trips_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return ``silver.silver_trips_unified``."""
    dataset = Dataset(spark, data_dir)
    return refresh.build_unified(
        dataset.new_warehouse(), dataset.gps_trips(), dataset.zone_trips()
    )


def misfiled_trip_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the early-2016 GPS-layout records with corrected columns and derived zone ids."""
    dataset = Dataset(spark, data_dir)
    return recovery.recover_misfiled(dataset.zone_trips(), dataset.zone_outlines())


def gold_dim_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the time dimension. Duplicates share a minute, so no dedup is needed."""
    dataset = Dataset(spark, data_dir)
    accepted = silver.accepted_rows(dataset.zone_trips())
    return refresh.build_dim_datetime(dataset.new_warehouse(), accepted)


def gold_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension from the lookup CSV file and return it."""
    dataset = Dataset(spark, data_dir)
    zones = gold.dim_location(read_zone_file(spark, dataset.zone_file()))
    return dataset.new_warehouse().replace(tables.DIM_LOCATION, zones)


def gold_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the fact table."""
    dataset = Dataset(spark, data_dir)
    return refresh.build_fact(
        dataset.new_warehouse(), silver.clean_trips(dataset.zone_trips())
    )


def fact_zone_drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table and return the facts for the latest year's busiest pickup zone."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    refresh.build_fact(warehouse, silver.clean_trips(dataset.zone_trips()))
    return inspection.drill_through(warehouse)


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and all five gold tables and return their sizes."""
    warehouse = build_star_schema_warehouse(Dataset(spark, data_dir))
    sizes = inspection.table_sizes(warehouse, tables.STAR_SCHEMA)
    return sizes.withColumnRenamed("partitions", "year_partitions")


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the CSV files, validate it and return one row per table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    gate_result = refresh.full_refresh(
        warehouse, dataset.landing_folder(), dataset.zone_file()
    )
    return refresh.refresh_report(warehouse, gate_result)


def silver_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, upsert the late-arriving trips and return the updated table."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_silver_warehouse(dataset)
    incremental.upsert_silver(warehouse, dataset.late_zone_trips())
    return warehouse.read(incremental.CURRENT_SILVER).select(
        *silver.SILVER_COLUMNS, "updated_at"
    )


def fact_incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, append the late-arriving facts and return the full table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_fact_warehouse(dataset)
    incremental.append_late_facts(warehouse, dataset.late_zone_trips())
    return warehouse.read(tables.FACT)


def fact_year_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, backfill late arrivals and return it with a ``rewritten`` flag."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_fact_warehouse(dataset)
    first_year = incremental.backfill_fact_years(warehouse, dataset.late_zone_trips())
    is_rewritten = F.lit(False) if first_year is None else F.col("year") >= first_year
    return warehouse.read(tables.FACT).withColumn("rewritten", is_rewritten)


def rebuild_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that late-arriving data would insert or update in a silver rebuild."""
    dataset = Dataset(spark, data_dir)
    baseline = silver.accepted_rows(dataset.zone_trips())
    return incremental.find_rebuild_changes(baseline, dataset.late_zone_trips())


def warehouse_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate late-arriving trips to the monthly aggregates and return the restatement log."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_fact_warehouse(dataset)
    corrections.refresh_incrementally(warehouse, dataset.late_zone_trips())
    return corrections.restatement_log(warehouse)


def _read_flagged_silver(
    warehouse: Warehouse, trip_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Read the silver trips with their fact ids, flagging those present in ``trip_keys``."""
    trips = KeySet(materialize(trip_keys)).mark(warehouse.read(tables.SILVER), flag_col)
    return corrections.with_fact_ids(warehouse, trips)


def delivery_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, roll back the largest delivery and return the remaining trips."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_fact_warehouse(dataset)
    raw = dataset.zone_trips()
    deliveries = (
        raw.groupBy("received_at").count().orderBy(F.desc("count"), "received_at")
    )
    largest = deliveries.limit(1).toArrow()["received_at"].to_pylist()
    affected = corrections.withdraw_delivery(
        warehouse, raw, largest[0] if largest else None
    )
    return _read_flagged_silver(warehouse, affected, "fell_back")


def misfiled_trip_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, replace the misparsed early-2016 trips and return all trips."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_fact_warehouse(dataset)
    polygons = dataset.zone_outlines()
    recovered = corrections.repair_misfiled(warehouse, dataset.zone_trips(), polygons)
    return _read_flagged_silver(warehouse, recovered, "recovered")


def zone_dimension_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the SCD Type 2 zone dimension, with one row per zone version."""
    dataset = Dataset(spark, data_dir)
    versions = zone_history.build_zone_versions(dataset.zone_lookup_editions())
    return dataset.new_warehouse().replace(zone_history.ZONE_VERSIONS, versions)


def zone_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fact with its pickup and dropoff zone attributes as of the pickup date."""
    trips = silver.clean_trips(Dataset(spark, data_dir).zone_trips(), itemized=False)
    versions = zone_dimension_versions(spark, data_dir)
    facts = zone_history.with_zone_versions(gold.fact_trips(trips), versions)
    attributes = ("version_no", "zone_name", "borough", "region_group")
    attr_cols = (f"{role}_{name}" for role in ("pu", "do") for name in attributes)
    return facts.select(
        "fact_id", "datetime_id", *silver.ZONE_COLUMNS, *attr_cols, "total_amount"
    )
