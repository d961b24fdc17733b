"""Tests for stream restarts and recovery with late-arriving and duplicate records."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest

from tests.comparison import collect_rows
from tests.samples import (
    ZONE_HEADER,
    ZONE_LINE,
    create_df,
    write_landing_file,
    write_delivery,
    zone_record,
)
from tests.stops import stop_before
from tripmart.layouts import ZONE_LAYOUT
from tripmart.plans.gold import dim_location
from tripmart.sources.dataset import Dataset
from tripmart.streaming import dashboards, ingest
from tripmart.streaming.queries import stream_delivery_quality
from tripmart.streaming.sources import stream_deliveries

RECENT = zone_record()
YEARS_LATE = zone_record("2016-01-01 00:10:00", pulocationid=None)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def run(spark, warehouse, inbox):
    """Return a function that streams ``inbox`` to completion, one file per micro-batch."""

    def run_stream(start_stream, *args) -> None:
        start_stream(
            warehouse, stream_deliveries(spark, str(inbox), 1), *args
        ).awaitTermination()

    return run_stream


def test_bronze_ingests_each_file_once_regardless_of_age(spark, warehouse, inbox):
    landing_dir = write_landing_file(
        inbox, "yellow_tripdata_2019-01.csv.gz", ZONE_HEADER, ZONE_LINE, ZONE_LINE
    )
    ingest.start_bronze_stream(warehouse, landing_dir).awaitTermination()
    write_landing_file(inbox, "yellow_tripdata_2016-07.csv.gz", ZONE_HEADER, ZONE_LINE)
    os.utime(inbox / "yellow_tripdata_2016-07.csv.gz", (1_470_000_000, 1_470_000_000))
    for _ in range(2):
        ingest.start_bronze_stream(warehouse, landing_dir).awaitTermination()
    table = ingest.live_bronze_table(ZONE_LAYOUT)
    assert warehouse.read(table).count() == 3
    assert spark.table(warehouse.qualified_name(table)).count() == 3


def test_glob_characters_in_file_name_do_not_cause_duplicates(warehouse, inbox):
    file_names = ["yellow_tripdata_2019-01.csv.gz", "yellow_tripdata_2019-01[1].csv.gz"]
    for file_name in file_names:
        write_landing_file(inbox, file_name, ZONE_HEADER, ZONE_LINE)
    ingest.start_bronze_stream(warehouse, str(inbox)).awaitTermination()
    bronze_df = warehouse.read(ingest.live_bronze_table(ZONE_LAYOUT))
    assert sorted(row.file_name for row in bronze_df.collect()) == file_names


def test_silver_deduplicates_across_restarts(warehouse, inbox, run):
    write_delivery(inbox, "first", RECENT, RECENT)
    run(ingest.start_silver_stream)
    # Compacting the table between runs must not break deduplication against existing trips.
    warehouse.replace(ingest.LIVE_SILVER, warehouse.read(ingest.LIVE_SILVER))
    write_delivery(inbox, "second", RECENT | {"tip_amount": "0"}, YEARS_LATE)
    with stop_before(warehouse, "register", ingest.LIVE_SILVER):
        run(ingest.start_silver_stream)
    run(ingest.start_silver_stream)
    silver_df = warehouse.read(ingest.LIVE_SILVER).select("pickup_month", "tip_amount")
    assert sorted(collect_rows(silver_df)) == [
        (date(2016, 1, 1), 2.0),
        (date(2019, 3, 1), 2.0),
    ]


def test_revenue_is_exact_after_failure_between_ledger_and_summary_writes(
    spark, warehouse, inbox, run
):
    zones_df = dim_location(
        create_df(spark, "zone_lookup", [("12", "EWR", "Airport", None)])
    )
    write_delivery(inbox, "first", RECENT, zone_record("2019-03-10 09:00:00"))
    run(dashboards.start_region_revenue_stream, zones_df)
    write_delivery(
        inbox, "second", RECENT, RECENT | {"total_amount": "1.7"}, YEARS_LATE
    )
    with stop_before(warehouse, "replace_partitions", dashboards.REGION_REVENUE):
        run(dashboards.start_region_revenue_stream, zones_df)
    run(dashboards.start_region_revenue_stream, zones_df)
    assert sorted(
        collect_rows(warehouse.read(dashboards.REGION_REVENUE).drop("pickup_month"))
    ) == [
        (date(2016, 1, 1), "Desconocido", 1, 18.3),
        (date(2019, 3, 9), "Airports", 2, 20.0),
        (date(2019, 3, 10), "Airports", 1, 18.3),
    ]


def test_zone_demand_resumes_and_rewrites_only_partition_with_late_data(
    warehouse, inbox, run
):
    table = dashboards.ZONE_DEMAND
    write_delivery(inbox, "first", RECENT, zone_record("2019-01-01 00:00:00"))
    run(dashboards.start_zone_demand_stream)
    march_files = {
        path for path in warehouse.read(table).inputFiles() if "=2019-03" in path
    }
    for minute in range(1, 4):
        write_delivery(
            inbox, f"late-{minute}", zone_record(f"2019-01-01 00:0{minute}:00")
        )
    with stop_before(warehouse, "replace_partitions", table):
        run(dashboards.start_zone_demand_stream)
    run(dashboards.start_zone_demand_stream)
    demand_df = warehouse.read(table)
    hourly_counts = sorted(collect_rows(demand_df.select("window_start", "trips")))
    assert hourly_counts == [(datetime(2019, 1, 1), 4), (datetime(2019, 3, 9, 17), 1)]
    assert march_files and march_files < set(demand_df.inputFiles())
    assert len(warehouse.superseded_folders(table)) == 1


def test_delivery_metrics_are_correct_across_batches_and_replay(warehouse, inbox, run):
    write_delivery(
        inbox, "first", *[RECENT] * 8, RECENT | {"vendorid": "7"}, YEARS_LATE
    )
    run(dashboards.start_delivery_quality_stream)
    arrival_time = datetime(2019, 4, 5)
    assert collect_rows(warehouse.read(dashboards.DELIVERY_QUALITY)) == [
        (arrival_time, 10, 0, 1, 1, False)
    ]
    write_delivery(inbox, "second", RECENT | {"total_amount": None})
    with stop_before(warehouse, "replace", dashboards.DELIVERY_QUALITY):
        run(dashboards.start_delivery_quality_stream)
    run(dashboards.start_delivery_quality_stream)
    assert collect_rows(warehouse.read(dashboards.DELIVERY_QUALITY)) == [
        (arrival_time, 11, 1, 1, 1, True)
    ]


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    table_path = tmp_path / "zone_trips.parquet"
    for name in "abc":
        write_delivery(table_path, name, RECENT, YEARS_LATE)
    assert Dataset(spark, str(tmp_path)).delivery_folder(batches=3) == (
        str(table_path),
        3,
    )
    metrics_df = stream_delivery_quality(spark, str(tmp_path))
    assert collect_rows(metrics_df) == [(datetime(2019, 4, 5), 6, 0, 3, 0, True)]
