"""Changes too large to broadcast give exact results and leave most stored rows unshuffled."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.samples import (
    GPS_LINE,
    create_df,
    gps_record,
    square_ring,
    create_zone_trips_df,
    zone_record,
)
from tests.shuffles import finished_stages, shuffled_bytes, count_shuffle_stages
from tests.test_incremental import JUNE, MAY, BASE_TRIPS, build_warehouse
from tripmart import session
from tripmart.analytics import star
from tripmart.layouts import ZONE_LAYOUT
from tripmart.operators import joins
from tripmart.plans import (
    corrections,
    gold,
    history,
    incremental,
    refresh,
    silver,
    tables,
)
from tripmart.quality import audits, gate, profiling
from tripmart.quality.checks import Unique
from tripmart.streaming.ingest import LIVE_SILVER

# Synthetic trips, about 290 per year from 2016 to 2019.
TRIPS = [
    zone_record(str(datetime(2016, 1, 1) + timedelta(hours=30 * n)))
    for n in range(1160)
]
LATE_TRIPS = [
    TRIPS[-1] | {"tip_amount": "1", "received_at": MAY},
    zone_record("2019-03-03 03:03:03", received_at=MAY),
]


@pytest.fixture(autouse=True)
def no_keys_are_few(monkeypatch, configure):
    join_keys = {"key", "trip_id", "fact_id", "ride"}
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        joins, "fits_broadcast", lambda df, *_: join_keys.isdisjoint(df.columns)
    )
    monkeypatch.setattr(incremental, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(incremental, "MAX_GATHERED_ROWS", 0, raising=False)


@pytest.mark.parametrize("filter_bytes", [0, 1 << 20], ids=["crowded", "roomy"])
def test_key_set_splits_rows_exactly(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(joins, "MAX_FILTER_BYTES", filter_bytes)
    key = F.nullif(F.col("id") % 3000, F.lit(0))
    df = spark.range(6000).select(key.alias("key"))
    key_set = joins.KeySet(spark.range(0, 6000, 3).select(key.cast("int").alias("key")))
    assert sorted(collect_rows(key_set.matching(df))) == sorted(
        2 * list(zip(range(3, 3000, 3)))
    )
    assert key_set.others(df).count() == 4002
    assert (key_set.candidates(df).count() < 2100) == bool(filter_bytes)


def test_change_report_shuffles_only_redelivered_trips(spark):
    base_trips = silver.accepted_rows(create_zone_trips_df(spark, *TRIPS))
    with finished_stages(spark) as stages:
        changes = incremental.find_rebuild_changes(
            base_trips, create_zone_trips_df(spark, *LATE_TRIPS)
        ).collect()
    assert sorted(row.change_type for row in changes) == ["added", "changed"]
    assert count_shuffle_stages(stages, 200) == 0


def test_refresh_shuffles_one_fact_year_only_for_clustering(spark, warehouse):
    build_warehouse(warehouse, *TRIPS)
    incremental.current_silver(warehouse)
    initial_count = warehouse.read(tables.FACT).count()
    with finished_stages(spark) as stages:
        corrections.refresh_incrementally(
            warehouse, create_zone_trips_df(spark, *LATE_TRIPS)
        )
    last_facts = warehouse.read(tables.FACT).filter(F.col("fact_id") >= initial_count)
    assert sorted(collect_rows(last_facts.select("fact_id", "tip_amount"))) == [
        (initial_count, 1),
        (initial_count + 1, 2),
    ]
    assert sorted(warehouse.partitions(corrections.FACT_IDS)) == [
        "2019-03-01",
        "2019-12-01",
    ]
    # One shuffle for the year's facts and two for its time dimension rows.
    assert count_shuffle_stages(stages, 200) == 3


def test_repair_offsets_fact_ids_without_shuffling_later_years(spark, warehouse):
    fields = GPS_LINE.replace("2012", "2016").split(",")
    misfiled = zone_record(
        file_month=date(2016, 5, 1), **dict(zip(ZONE_LAYOUT.raw_names, fields))
    )
    # Tolls are misread as the total, so nulling them gets the record rejected until it is reparsed.
    misfiled |= {"total_amount": None}
    build_warehouse(warehouse, *TRIPS, misfiled)
    initial_count = warehouse.read(tables.FACT).count()
    outlines = create_df(spark, "zone_outlines", [(1, "7", square_ring(-74, 40, 1))])
    with finished_stages(spark) as stages:
        corrections.repair_misfiled(
            warehouse, create_zone_trips_df(spark, *TRIPS, misfiled), outlines
        )
    rebuilt = sorted(collect_rows(gold.fact_trips(warehouse.read(tables.SILVER))))
    assert (
        sorted(collect_rows(warehouse.read(tables.FACT))) == rebuilt
        and len(rebuilt) == initial_count + 1
    )
    # Both shuffles are for the time dimension, which has at most one row per minute.
    assert count_shuffle_stages(stages, 400) == 2


def test_withdrawals_preserve_fact_ids_and_persist_only_affected_months(
    spark, warehouse
):
    bad_deliveries = {MAY: "2016-02-02 02:02:02", JUNE: "2018-02-02 02:02:02"}
    records = [
        *TRIPS,
        *(
            zone_record(start, received_at=received_at)
            for received_at, start in bad_deliveries.items()
        ),
    ]
    build_warehouse(warehouse, *records)
    original_facts = gold.fact_trips(
        warehouse.read(tables.SILVER), keep=gold.FACT_ORDER
    )
    raw = create_zone_trips_df(spark, *records)
    with finished_stages(spark) as stages:
        corrections.withdraw_delivery(warehouse, raw, MAY.replace(tzinfo=UTC))
    assert count_shuffle_stages(stages, 400) == 0
    with finished_stages(spark) as stages:
        corrections.withdraw_delivery(warehouse, raw, JUNE.replace(tzinfo=UTC))
    # Both deliveries' years are restated: one shuffle for the facts and two for the time dimension.
    assert (count_shuffle_stages(stages, 400), count_shuffle_stages(stages, 700)) == (
        3,
        0,
    )
    assert sorted(warehouse.partitions(corrections.FACT_IDS)) == [
        "2016-02-01",
        "2018-02-01",
    ]

    def collect_ids(df):
        return sorted(collect_rows(df.select("trip_id", "fact_id")))

    remaining = corrections.with_fact_ids(warehouse, warehouse.read(tables.SILVER))
    assert collect_ids(remaining) == collect_ids(
        original_facts.filter(F.second("pickup_datetime") != 2)
    )
    assert collect_ids(corrections.get_fact_ids(warehouse)) == collect_ids(
        original_facts
    )


def test_zone_roles_sort_only_required_columns_and_never_shuffle_by_zone(spark):
    trips = silver.clean_trips(create_zone_trips_df(spark, *TRIPS))
    facts = gold.fact_trips(trips, columns=silver.ZONE_COLUMNS)
    assert "total_amount" not in spark.read.parquet(*facts.inputFiles()).columns
    zones = gold.dim_location(
        create_df(spark, "zone_lookup", [("12", "EWR", "Airport", None)])
    )
    with finished_stages(spark) as stages:
        joined_rows = star.with_zone_roles(facts, zones).collect()
    assert sorted(row.fact_id for row in joined_rows) == list(range(1, len(TRIPS) + 1))
    assert count_shuffle_stages(stages, 200) == 0


def test_upsert_shuffles_only_redelivered_trips(spark, warehouse):
    refresh.build_silver(warehouse, create_zone_trips_df(spark, *TRIPS))
    with finished_stages(spark) as stages:
        incremental.upsert_silver(warehouse, create_zone_trips_df(spark, *LATE_TRIPS))
    current = warehouse.read(incremental.CURRENT_SILVER)
    updated = current.filter("updated_at IS NOT NULL").select("tip_amount")
    assert (current.count(), sorted(collect_rows(updated))) == (
        len(TRIPS) + 1,
        [(1,), (2,)],
    )
    assert count_shuffle_stages(stages, 20) == 0


def test_double_counted_rides_audit_shuffles_once(spark, warehouse):
    duplicates = [
        zone_record(pulocationid=None, total_amount=total) for total in ("7", "8")
    ]
    trips = refresh.build_silver(
        warehouse, create_zone_trips_df(spark, *TRIPS, *duplicates)
    )
    with finished_stages(spark) as stages:
        double_counted = audits.find_double_counted_rides(
            trips.withColumn("updated_at", F.lit(MAY))
        ).collect()
    assert sorted((row.total_amount, row.ride_trips) for row in double_counted) == [
        (7, 2),
        (8, 2),
    ]
    assert count_shuffle_stages(stages, 200) == 1


def test_large_batch_append_shuffles_mostly_keys(spark, warehouse):
    trips = refresh.build_silver(warehouse, create_zone_trips_df(spark, *TRIPS))
    batch = incremental.with_pickup_month(trips)
    warehouse.replace(LIVE_SILVER, batch.filter("pickup_month = '2017-01-01'"))
    with finished_stages(spark) as stages:
        incremental.append_missing(warehouse, LIVE_SILVER, batch, ["trip_id"])
    assert sorted(collect_rows(warehouse.read(LIVE_SILVER))) == sorted(
        collect_rows(batch)
    )
    assert shuffled_bytes(stages) < 80 * len(TRIPS)


@pytest.fixture
def small_tasks(monkeypatch, configure):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    monkeypatch.setattr(session, "TASK_INPUT_BYTES", 4 << 10, raising=False)
    monkeypatch.setattr(session, "GROUPS_PER_TASK", 100, raising=False)


def max_rows_per_task(stages: list) -> float:
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


def test_quality_gate_uses_more_tasks_for_high_cardinality_keys(
    spark, warehouse, small_tasks
):
    refresh.build_silver(warehouse, create_zone_trips_df(spark, *TRIPS))
    original_partitions = session.get_shuffle_partitions(spark)
    with finished_stages(spark) as stages:
        outcome = gate.run_quality_gate(
            warehouse, [Unique(tables.SILVER.name, "trip_id")]
        )
    assert collect_rows(outcome.results.select("status")) == [("pass",)]
    assert (
        max_rows_per_task(stages) < 150
        and session.get_shuffle_partitions(spark) == original_partitions
    )


def test_backfill_shuffles_affected_years_only_for_numbering_and_clustering(
    spark, warehouse
):
    build_warehouse(warehouse, *TRIPS)
    with finished_stages(spark) as stages:
        assert (
            incremental.backfill_fact_years(
                warehouse, create_zone_trips_df(spark, *LATE_TRIPS)
            )
            == 2019
        )
    rebuilt = gold.fact_trips(
        silver.clean_trips(
            create_zone_trips_df(spark, *BASE_TRIPS, *TRIPS, *LATE_TRIPS)
        )
    )
    assert sorted(collect_rows(warehouse.read(tables.FACT))) == sorted(
        collect_rows(rebuilt)
    )
    assert count_shuffle_stages(stages, 200) == 2


def test_profiling_uses_more_tasks_for_high_cardinality_columns(spark, small_tasks):
    with finished_stages(spark) as stages:
        profile = profiling.profile_columns(
            create_zone_trips_df(spark, *TRIPS), ["tpep_pickup_datetime"]
        )
        (pickup_stats,) = profile.collect()
    assert (pickup_stats.distinct_count, pickup_stats.top_value) == (
        len(TRIPS),
        "2016-01-01 00:00:00",
    )
    assert max_rows_per_task(stages) < 150


def test_history_is_deduplicated_in_packed_form(spark, warehouse, monkeypatch):
    captured_schemas = []
    deduplicate = silver.one_row_per_trip

    def deduplicate_spy(df):
        captured_schemas.append(dict(df.dtypes))
        return deduplicate(df)

    monkeypatch.setattr(silver, "one_row_per_trip", deduplicate_spy)
    raw_dfs = create_df(spark, "gps_trips", [gps_record()]), create_zone_trips_df(
        spark, *BASE_TRIPS
    )
    outlines = create_df(spark, "zone_outlines", [(1, "7", square_ring(-74, 40, 1))])
    history.build_history_star(
        warehouse, *raw_dfs, outlines, create_df(spark, "zone_lookup", [])
    )
    (schema,) = captured_schemas
    assert schema["trip_id"] == "binary" and "trip_duration_min" not in schema
    trips = warehouse.read(history.HISTORY[tables.SILVER])
    zone_era_rows = sorted(collect_rows(trips.filter("NOT gps_era").drop("gps_era")))
    assert (
        zone_era_rows == sorted(collect_rows(silver.accepted_rows(raw_dfs[1])))
        and trips.count() == 5
    )


def test_packing_groups_low_cardinality_columns_and_is_lossless(spark):
    trips = silver.accepted_rows(create_zone_trips_df(spark, *BASE_TRIPS))
    packed = silver.pack_trips(trips)
    assert packed.columns[1:4] == ["store_and_fwd_flag", "ratecode_id", "mta_tax"]
    assert collect_rows(
        silver.unpack_trips(packed).select(trips.columns)
    ) == collect_rows(trips)
