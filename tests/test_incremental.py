"""Test incremental loads of late-arriving data: replays, out-of-order deliveries and interruptions."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.comparison import collect_rows
from tests.samples import create_zone_trips_df, zone_record
from tests.stops import stop_before
from tripmart.plans import gold, incremental, refresh, silver, tables
from tripmart.quality.reconciliation import reconcile
from tripmart.sources.warehouse import Warehouse

MAY = datetime(2020, 5, 1)
JUNE = datetime(2020, 6, 1)
BASE_TRIPS = [
    zone_record(f"{year}-06-01 12:00:00") for year in (2016, 2017, 2018, 2019)
]


def build_warehouse(warehouse: Warehouse, *extra_records: dict) -> set[str]:
    """Build the silver, fact and time dimension tables, and return the fact table's file paths."""
    trips = refresh.build_silver(
        warehouse, create_zone_trips_df(warehouse.spark, *BASE_TRIPS, *extra_records)
    )
    refresh.build_dim_datetime(warehouse, trips)
    return set(refresh.build_fact(warehouse, trips).inputFiles())


def assert_minutes_match_facts(warehouse: Warehouse) -> None:
    dimension_keys = warehouse.read(tables.DIM_DATETIME).select("datetime_id")
    referenced_keys = warehouse.read(tables.FACT).select("datetime_id").distinct()
    assert sorted(collect_rows(dimension_keys)) == sorted(collect_rows(referenced_keys))


def test_older_delivery_never_overwrites_newer_delivery(spark, warehouse):
    table = incremental.CURRENT_SILVER
    refresh.build_silver(warehouse, create_zone_trips_df(spark, *BASE_TRIPS))
    original_files = incremental.current_silver(warehouse).inputFiles()
    unaffected_files = {path for path in original_files if "=2019" not in path}
    newer = create_zone_trips_df(
        spark, BASE_TRIPS[3] | {"tip_amount": None, "received_at": JUNE}
    )
    older = create_zone_trips_df(
        spark, BASE_TRIPS[3] | {"received_at": MAY}, zone_record(received_at=MAY)
    )
    for delivery in (newer, older, older):
        incremental.upsert_silver(warehouse, delivery)

    current = warehouse.read(table)
    assert collect_rows(
        current.orderBy("pickup_datetime").select("tip_amount", "updated_at")
    ) == [
        *[(2.0, None)] * 3,
        (2.0, MAY),
        (None, JUNE),
    ]
    assert len(unaffected_files) == 3 and unaffected_files <= set(current.inputFiles())

    refresh.build_silver(warehouse, create_zone_trips_df(spark, *BASE_TRIPS[1:]))
    incremental.upsert_silver(warehouse, older)
    assert warehouse.read(table).count() == 4


def test_append_handles_interruption_replay_and_rebuild(spark, warehouse):
    original_files = build_warehouse(warehouse)
    first_batch = [
        BASE_TRIPS[0] | {"received_at": MAY},
        zone_record("2018-01-01 00:00:00", received_at=MAY),
    ]
    second_batch = [
        zone_record("2018-01-01 00:00:00", tip_amount="0", received_at=JUNE),
        zone_record("2016-06-01 12:00:30", received_at=JUNE),
    ]
    with stop_before(warehouse, "append", tables.FACT):
        incremental.append_late_facts(
            warehouse, create_zone_trips_df(spark, *first_batch)
        )
    for delivery in (second_batch, first_batch + second_batch):
        incremental.append_late_facts(warehouse, create_zone_trips_df(spark, *delivery))

    def collect_appended_facts() -> list[tuple]:
        facts = warehouse.read(tables.FACT).filter("fact_id > 4")
        return sorted(
            collect_rows(facts.select("fact_id", "datetime_id", "tip_amount"))
        )

    assert collect_appended_facts() == [(5, 201801010000, 2.0), (6, 201606011200, 2.0)]
    assert original_files <= set(warehouse.read(tables.FACT).inputFiles())
    assert_minutes_match_facts(warehouse)
    assert all(row.consistent for row in reconcile(warehouse).collect())
    with pytest.raises(ValueError, match="rebuild the fact table first"):
        incremental.backfill_fact_years(
            warehouse, create_zone_trips_df(spark, *first_batch)
        )

    build_warehouse(warehouse)
    incremental.append_late_facts(warehouse, create_zone_trips_df(spark, *second_batch))
    assert collect_appended_facts() == [(5, 201606011200, 2.0), (6, 201801010000, 0.0)]


def test_backfills_match_full_rebuild_without_rewriting_earlier_years(spark, warehouse):
    original_files = build_warehouse(warehouse)
    first_batch = [
        zone_record("2018-01-01 00:00:00"),
        BASE_TRIPS[3] | {"tip_amount": "1"},
    ]
    second_batch = [
        zone_record("2017-01-01 00:00:00"),
        zone_record("2016-01-01 00:00:00", minutes=0),
    ]
    with stop_before(warehouse, "replace_partitions", tables.FACT):
        incremental.backfill_fact_years(
            warehouse, create_zone_trips_df(spark, *first_batch)
        )
    assert (
        incremental.backfill_fact_years(
            warehouse, create_zone_trips_df(spark, *first_batch)
        )
        == 2018
    )
    assert (
        incremental.backfill_fact_years(
            warehouse, create_zone_trips_df(spark, *second_batch)
        )
        == 2017
    )
    assert (
        incremental.backfill_fact_years(
            warehouse, create_zone_trips_df(spark, second_batch[1])
        )
        is None
    )

    facts = warehouse.read(tables.FACT)
    rebuilt = gold.fact_trips(
        silver.clean_trips(
            create_zone_trips_df(spark, *BASE_TRIPS, *first_batch, *second_batch)
        )
    )
    assert sorted(collect_rows(facts)) == sorted(collect_rows(rebuilt))
    assert original_files & set(facts.inputFiles()) == {
        path for path in original_files if "year=2016" in path
    }
    assert all(row.consistent for row in reconcile(warehouse).collect())
    assert_minutes_match_facts(warehouse)


@pytest.mark.parametrize("broadcast_limit", [0, 10_000], ids=["shuffled", "broadcast"])
def test_rebuild_reports_only_added_and_changed_trips(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", broadcast_limit)
    base_trips = silver.accepted_rows(create_zone_trips_df(spark, *BASE_TRIPS * 3))
    lower_valued_record = BASE_TRIPS[1] | {"tip_amount": None, "passenger_count": "1"}
    late_trips = create_zone_trips_df(
        spark,
        BASE_TRIPS[0],
        lower_valued_record,
        BASE_TRIPS[2] | {"tip_amount": "9"},
        zone_record(),
    )
    changes = incremental.find_rebuild_changes(base_trips, late_trips).drop(
        "trip_id", "pickup_datetime"
    )
    assert sorted(collect_rows(changes)) == [
        ("added", None, None, 2.0),
        ("changed", "passenger_count,tip_amount", 2.0, None),
    ]
