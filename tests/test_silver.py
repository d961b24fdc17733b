"""Edge case tests for the silver cleaning rules."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.comparison import collect_rows
from tests.samples import create_df, gps_record, create_zone_trips_df, zone_record
from tripmart import codes
from tripmart.operators.columns import cast_strict
from tripmart.plans import silver
from tripmart.plans.silver import SilverRules
from tripmart.quality.audits import rejected_rows


def test_clean_trips_parses_valid_record(spark):
    assert collect_rows(
        silver.clean_trips(create_zone_trips_df(spark, zone_record()))
    ) == [
        (
            "862e6d20eaca96b49e815b178e1c15f6",
            *(
                2,
                datetime(2019, 3, 9, 17, 5, 10),
                datetime(2019, 3, 9, 17, 17, 40),
                12.5,
            ),
            *(2, 3.1, 1, "N", 1, 12, 3),
            *(12.5, 0.5, 0.5, 2.0, 0.0, 0.3, 2.5, 18.3),
        )
    ]


def test_edge_case_values_are_kept_defaulted_or_nulled(spark):
    cases = [
        ({"vendorid": "CMT"}, "vendor_id", -1),
        ({"payment_type": None}, "payment_type", -1),
        ({"payment_type": "6"}, "payment_type", 6),
        ({"passenger_count": "2.0"}, "passenger_count", 1),
        ({"passenger_count": "7"}, "passenger_count", None),
        ({"tip_amount": "-1"}, "tip_amount", None),
        ({"congestion_surcharge": "-2.5"}, "congestion_surcharge", -2.5),
        ({"pulocationid": None}, "pu_location_id", None),
        ({"trip_distance": "200"}, "trip_distance", 200.0),
        ({"total_amount": "0"}, "total_amount", 0.0),
        ({"total_amount": "1000"}, "total_amount", 1000.0),
        ({"tpep_dropoff_datetime": "2019-03-09 17:05:11"}, "trip_duration_min", 0.02),
        ({"start": "2019-03-10 01:55:00", "minutes": 70}, "trip_duration_min", 70.0),
    ]
    raw_df = create_zone_trips_df(
        spark, *(zone_record(**overrides) for overrides, _, _ in cases)
    )
    rows = silver.accepted_rows(raw_df).collect()
    actual = [
        (overrides, column, row[column])
        for (overrides, column, _), row in zip(cases, rows, strict=True)
    ]
    assert actual == cases


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        ({"tpep_pickup_datetime": None, "trip_distance": "0"}, "missing_time"),
        ({"tpep_dropoff_datetime": "n/a"}, "missing_time"),
        ({"start": "2015-01-01 00:00:00", "minutes": 0}, "time_order"),
        ({"start": "2015-12-31 23:59:59"}, "out_of_period"),
        ({"start": "2020-01-01 00:00:00"}, "out_of_period"),
        *(
            ({"trip_distance": x}, "bad_distance")
            for x in ("0", "-1", "200.01", "NaN", "n/a")
        ),
        *(
            ({"total_amount": x}, "bad_total")
            for x in ("-0.01", "1000.01", "NaN", None)
        ),
    ]
    raw_df = create_zone_trips_df(
        spark, *(zone_record(**overrides) for overrides, _ in cases)
    )
    assert silver.accepted_rows(raw_df).isEmpty()
    assert [row.reason for row in rejected_rows(raw_df).collect()] == [
        reason for _, reason in cases
    ]


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_keeps_lowest_sorting_record_regardless_of_input_order(
    spark, step
):
    duplicates = [zone_record(tip_amount=tip) for tip in (None, "3.00", "2", "NaN")]
    duplicates.append(
        zone_record(trip_distance="03.1", passenger_count="9", tip_amount="0")
    )
    (trip,) = silver.clean_trips(
        create_zone_trips_df(spark, *duplicates[::step])
    ).collect()
    assert (trip.passenger_count, trip.tip_amount) == (2, 2.0)


def test_key_separator_prevents_trip_id_collisions(spark):
    raw_df = create_zone_trips_df(
        spark, zone_record(), zone_record(pulocationid="1", dolocationid="23")
    )
    assert silver.clean_trips(raw_df).count() == 1
    assert silver.clean_trips(raw_df, SilverRules(key_separator="|")).count() == 2


def test_omitting_itemized_charges_preserves_other_columns(spark, awkward_data):
    raw_df = spark.read.parquet(f"{awkward_data}/zone_trips.parquet")
    unitemized_df = silver.clean_trips(raw_df, itemized=False)
    assert set(collect_rows(unitemized_df)) == set(
        collect_rows(silver.clean_trips(raw_df).select(unitemized_df.columns))
    )


def test_strict_silver_raises_only_on_malformed_timestamps(spark):
    strict_rules = SilverRules(strict=True)
    tolerated_records = [
        zone_record(tip_amount="?"),
        zone_record(tpep_pickup_datetime=None),
    ]
    assert (
        silver.clean_trips(
            create_zone_trips_df(spark, *tolerated_records), strict_rules
        ).count()
        == 1
    )
    malformed_record = zone_record(
        tpep_pickup_datetime=None, tpep_dropoff_datetime="n/a"
    )
    with pytest.raises(
        PySparkException, match="dropoff_datetime cannot be read as timestamp: n/a"
    ):
        silver.clean_trips(
            create_zone_trips_df(spark, malformed_record), strict_rules
        ).count()


def test_strict_unified_trips_raises_even_on_filtered_out_rows(spark):
    gps_df = create_df(
        spark, "gps_trips", [gps_record(pickup_datetime=None, tolls_amount="free")]
    )
    zone_df = create_zone_trips_df(spark, zone_record())
    assert silver.unified_trips(gps_df, zone_df).count() == 1
    with pytest.raises(PySparkException, match="tolls_amount cannot be read as double"):
        silver.unified_trips(gps_df, zone_df, strict=True).count()


def test_strict_cast(spark):
    raw_df = create_zone_trips_df(
        spark, zone_record(vendorid=" 2"), zone_record(vendorid=None)
    )
    assert collect_rows(
        cast_strict(raw_df, {"vendorid": "int"}).select("vendorid")
    ) == [(2,), (None,)]
    with pytest.raises(
        PySparkException, match="trip_distance cannot be read as int: 3.10"
    ):
        cast_strict(raw_df, {"trip_distance": "int"}).count()


def test_unified_trips_keeps_duplicates_and_outliers(spark):
    gps_records = [
        gps_record(),
        gps_record(),
        gps_record(vendor_id="CMT", trip_distance="0"),
    ]
    zone_df = create_zone_trips_df(
        spark, zone_record(trip_distance="250", payment_type=None)
    )
    unified_df = silver.unified_trips(
        create_df(spark, "gps_trips", gps_records), zone_df
    ).select(
        "schema_version",
        "vendor_id",
        "trip_distance",
        "payment_type",
        "pickup_latitude",
    )
    assert collect_rows(unified_df) == [
        ("v1_gps", 1, 4.2, 2, 40.75),
        ("v1_gps", 1, 4.2, 2, 40.75),
        ("v1_gps", None, None, 2, 40.75),
        ("v2_locationid", 2, 250.0, None, None),
    ]


def test_payment_mapping_can_be_extended(spark):
    gps_df = create_df(spark, "gps_trips", [gps_record(payment_type="crd")])
    payment_mapping = codes.PAYMENT_WORDS | codes.PAYMENT_SHORTHANDS
    unified_df = silver.unified_trips(
        gps_df, create_zone_trips_df(spark), payment_words=payment_mapping
    )
    assert unified_df.first().payment_type == codes.CARD
