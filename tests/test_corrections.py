"""Tests for corrections, withdrawals and validated publishing across crashes, replays and rebuilds."""

from __future__ import annotations

from datetime import UTC, date

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.samples import (
    GPS_LINE,
    create_df,
    square_ring,
    create_zone_trips_df,
    zone_record,
)
from tests.stops import stop_before
from tests.test_incremental import (
    JUNE,
    MAY,
    BASE_TRIPS,
    assert_minutes_match_facts,
    build_warehouse,
)
from tripmart.layouts import ZONE_LAYOUT
from tripmart.plans import corrections, gold, incremental, refresh, silver, tables
from tripmart.quality import publishing, reconciliation
from tripmart.quality.gate import QualityGateFailed
from tripmart.sources.scratch import materialize


def read_fact_rows(warehouse, *columns):
    return sorted(collect_rows(warehouse.read(tables.FACT).select("fact_id", *columns)))


def test_corrections_propagate_after_crash_replay_and_rebuild(spark, warehouse):
    build_warehouse(warehouse)
    newer_records = [
        BASE_TRIPS[3] | {"tip_amount": "9", "received_at": JUNE},
        zone_record(received_at=JUNE),
    ]
    older_records = [BASE_TRIPS[3] | {"tip_amount": "NaN", "received_at": MAY}]

    def read_restatement_log():
        columns = (
            "received_at",
            "month",
            "inserted",
            "corrected",
            "unchanged",
            "card_tips",
        )
        return sorted(
            collect_rows(corrections.restatement_log(warehouse).select(*columns))
        )

    with stop_before(warehouse, "replace_partitions", tables.DIM_DATETIME):
        corrections.refresh_incrementally(
            warehouse, create_zone_trips_df(spark, *newer_records)
        )
    corrections.refresh_incrementally(
        warehouse, create_zone_trips_df(spark, *older_records, *newer_records)
    )
    assert read_restatement_log() == [
        (MAY, 6, 0, 0, 1, 9),
        (JUNE, 3, 1, 0, 0, 2),
        (JUNE, 6, 0, 1, 0, 9),
    ]
    assert read_fact_rows(warehouse, "tip_amount") == [
        (1, 2),
        (2, 2),
        (3, 2),
        (4, 9),
        (5, 2),
    ]
    assert (
        warehouse.read(corrections.MONTHLY_FIGURES).agg(F.sum("card_tips")).first()[0]
        == 17
    )
    assert all(row.consistent for row in reconciliation.reconcile(warehouse).collect())

    build_warehouse(warehouse, zone_record("2016-01-01 00:00:00"))
    corrections.refresh_incrementally(
        warehouse, create_zone_trips_df(spark, *newer_records)
    )
    assert (
        incremental.current_silver(warehouse).count() == 6
        and len(read_restatement_log()) == 2
    )
    assert read_fact_rows(warehouse, "tip_amount")[3:] == [(4, 2), (5, 9), (6, 2)]


def test_withdrawal_falls_back_to_remaining_duplicates_and_recovers_from_crash(
    spark, warehouse
):
    bad_records = [
        BASE_TRIPS[3] | {"tip_amount": "0"},
        zone_record("2016-01-01 00:00:00"),
    ]
    bad_records = [record | {"received_at": MAY} for record in bad_records]
    build_warehouse(warehouse, *bad_records)
    raw_df = create_zone_trips_df(spark, *BASE_TRIPS, *bad_records)
    received_at = MAY.replace(tzinfo=UTC)
    with stop_before(warehouse, "replace_partitions", tables.FACT):
        corrections.withdraw_delivery(warehouse, raw_df, received_at)
    corrections.withdraw_delivery(warehouse, raw_df, received_at)
    assert read_fact_rows(warehouse, "tip_amount") == [(2, 2), (3, 2), (4, 2), (5, 2)]
    assert collect_rows(warehouse.read(corrections.WITHDRAWALS)) == [(MAY,)]
    assert_minutes_match_facts(warehouse)
    assert all(row.consistent for row in reconciliation.reconcile(warehouse).collect())

    fact_id_with_gap = F.expr("if(fact_id = 5, 6, fact_id)")
    corrupted_df = warehouse.read(tables.FACT).withColumn("fact_id", fact_id_with_gap)
    warehouse.replace_partitions(tables.FACT, corrupted_df)
    report_df = reconciliation.reconcile(warehouse)
    assert collect_rows(report_df.filter("NOT consistent").select("year")) == [(2019,)]


def test_repair_replaces_misparsed_trip_and_recovers_from_crash(spark, warehouse):
    fields = GPS_LINE.replace("2012", "2016").split(",")
    misfiled_record = zone_record(
        file_month=date(2016, 5, 1), **dict(zip(ZONE_LAYOUT.raw_names, fields))
    )
    build_warehouse(warehouse, misfiled_record)
    raw_df = create_zone_trips_df(spark, *BASE_TRIPS, misfiled_record)
    outlines_df = create_df(spark, "zone_outlines", [(1, "7", square_ring(-74, 40, 1))])
    with stop_before(warehouse, "replace", tables.FACT):
        corrections.repair_misfiled(warehouse, raw_df, outlines_df)
    assert read_fact_rows(warehouse, "pu_location_id", "total_amount")[0] == (1, 1, 0)
    corrections.repair_misfiled(warehouse, raw_df, outlines_df)
    repaired_row, *other_rows = read_fact_rows(
        warehouse, "pu_location_id", "total_amount"
    )
    assert (repaired_row, len(other_rows)) == ((1, 7, 15), 4)


def test_failed_check_leaves_published_facts_unchanged(spark, warehouse):
    def publish(*records):
        rules = silver.SilverRules(years=(2009, 2019))
        trips_df = refresh.build_silver(
            warehouse, create_zone_trips_df(spark, *records), rules
        )
        refresh.build_dimensions(
            warehouse, trips_df, create_df(spark, "zone_lookup", [])
        )
        publishing.publish_checked_facts(warehouse)

    publish(*BASE_TRIPS, zone_record(vendorid="9", pulocationid=None))
    (quarantined_row,) = warehouse.read(publishing.QUARANTINED_FACTS).collect()
    assert quarantined_row.failed_columns == "pu_location_id,vendor_id"
    with pytest.raises(QualityGateFailed, match="year"):
        publish(zone_record("2012-01-01 00:00:00"))
    assert (
        spark.table(warehouse.qualified_name(publishing.PUBLISHED_FACTS)).count() == 4
    )


@pytest.mark.parametrize(
    ("column", "damage", "years"),
    [
        ("fact_id", "if(year = 2019, fact_id + 1000, fact_id)", [2019]),
        ("fact_id", "if(fact_id = 2, 1, fact_id)", [2016, 2017]),
        ("vendor_id", "if(year = 2018, 1, vendor_id)", [2018]),
        ("datetime_id", "if(year = 2016, datetime_id + 1, datetime_id)", [2016]),
    ],
)
def test_reconciliation_detects_corrupted_years(spark, column, damage, years):
    trips_df = materialize(silver.clean_trips(create_zone_trips_df(spark, *BASE_TRIPS)))
    gold_dfs = [gold.fact_trips(trips_df), gold.dim_datetime(trips_df)]
    target_index = column == "datetime_id"
    gold_dfs[target_index] = gold_dfs[target_index].withColumn(column, F.expr(damage))
    report_df = reconciliation.compare_layers(
        gold.unnumbered_facts(trips_df), *gold_dfs
    )
    assert (
        sorted(row.year for row in report_df.collect() if not row.consistent) == years
    )


def test_shift_between_large_vendor_ids_triggers_drift_alert(spark):
    month_by_vendor = {"11": date(2019, 3, 1), "99": date(2019, 4, 1)}
    raw_df = create_zone_trips_df(
        spark,
        *(zone_record(vendorid=v, file_month=m) for v, m in month_by_vendor.items()),
    )
    alerts_df = reconciliation.monthly_drift(raw_df).filter("alert")
    assert collect_rows(alerts_df) == [(date(2019, 4, 1), "vendor_id", 1.0, True)]
