"""Replay a dataset directory through each stream in micro-batches and return the final table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tripmart.layouts import ZONE_LAYOUT
from tripmart.plans.gold import dim_location
from tripmart.plans.silver import SILVER_COLUMNS
from tripmart.sources.dataset import Dataset
from tripmart.streaming import dashboards, ingest
from tripmart.streaming.sources import stream_deliveries

REPLAY_BATCHES = 3
# Two years of monthly files.
REPLAY_FILES_PER_BATCH = 24


def _replay_deliveries(dataset: Dataset) -> DataFrame:
    delivery_dir, num_files = dataset.delivery_folder(REPLAY_BATCHES)
    return stream_deliveries(
        dataset.spark, delivery_dir, math.ceil(num_files / REPLAY_BATCHES)
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all zone-layout files into bronze and return the resulting table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    landing_dir = dataset.landing_folder()
    query = ingest.start_bronze_stream(
        warehouse, landing_dir, ZONE_LAYOUT, REPLAY_FILES_PER_BATCH
    )
    query.awaitTermination()
    return warehouse.read(ingest.live_bronze_table(ZONE_LAYOUT))


def stream_silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return the cleaned, deduplicated silver table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    ingest.start_silver_stream(
        warehouse, _replay_deliveries(dataset)
    ).awaitTermination()
    return warehouse.read(ingest.LIVE_SILVER).select(*SILVER_COLUMNS)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return distinct trip counts per pickup zone and hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    dashboards.start_zone_demand_stream(
        warehouse, _replay_deliveries(dataset)
    ).awaitTermination()
    return warehouse.read(dashboards.ZONE_DEMAND).drop("pickup_date", "pickup_month")


def stream_region_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return trip counts and revenue per date and pickup region."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    zones_df = dim_location(dataset.zone_lookup())
    query = dashboards.start_region_revenue_stream(
        warehouse, _replay_deliveries(dataset), zones_df
    )
    query.awaitTermination()
    return warehouse.read(dashboards.REGION_REVENUE).drop("pickup_month")


def stream_delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all records and return data quality metrics and alerts for each delivery."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    query = dashboards.start_delivery_quality_stream(
        warehouse, _replay_deliveries(dataset)
    )
    query.awaitTermination()
    return warehouse.read(dashboards.DELIVERY_QUALITY)
