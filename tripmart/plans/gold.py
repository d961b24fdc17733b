"""The gold layer: a fact table of trips with time, zone, vendor and payment dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.cleaning import DEFAULT_PASSENGERS, region_group
from tripmart.functions.clock import calendar_attributes
from tripmart.functions.keys import key_time, minute_key
from tripmart.functions.parsing import read_integer
from tripmart.functions.values import two_places
from tripmart.operators.columns import fill_nulls
from tripmart.operators.numbering import (
    add_sequential_key,
    add_sequential_key_by_rescan,
)
from tripmart.plans.silver import pack_trip_id, unpack_trip_id
from tripmart.sources.inline import inline_table

FACT_KEYS = (
    "datetime_id",
    "vendor_id",
    "payment_id",
    "pu_location_id",
    "do_location_id",
)
FACT_MEASURES = (
    "trip_distance",
    "trip_duration_min",
    "tip_amount",
    "total_amount",
    "congestion_surcharge",
)
FACT_COLUMNS = ("fact_id", *FACT_KEYS, "passenger_count", *FACT_MEASURES, "year")
FACT_ORDER = ("pickup_datetime", "trip_id")

# Fact table defaults for values that are null in silver.
FACT_DEFAULTS = {
    "vendor_id": codes.UNKNOWN_VENDOR,
    "payment_type": codes.UNKNOWN_PAYMENT,
    "pu_location_id": codes.UNKNOWN_ZONE,
    "do_location_id": codes.UNKNOWN_ZONE,
    "passenger_count": DEFAULT_PASSENGERS,
    "tip_amount": 0.0,
    "congestion_surcharge": 0.0,
}


def pickup_minutes(trips: DataFrame) -> DataFrame:
    """Return the distinct non-null ``pickup_datetime`` values, truncated to the minute."""
    minute = F.date_trunc("minute", "pickup_datetime").alias("pickup_datetime")
    return trips.filter(F.col("pickup_datetime").isNotNull()).select(minute).distinct()


def dim_datetime(trips: DataFrame) -> DataFrame:
    """Build the time dimension: one row per observed pickup minute, with calendar attributes."""
    minute = F.col("pickup_datetime")
    keyed = pickup_minutes(trips).select(
        minute_key(minute).alias("datetime_id"), minute
    )
    return keyed.withColumns(calendar_attributes(minute))


def dim_datetime_from_facts(facts: DataFrame) -> DataFrame:
    """Build the time dimension from the ``datetime_id`` keys of a fact table."""
    return dim_datetime(
        facts.select(key_time(F.col("datetime_id")).alias("pickup_datetime"))
    )


def dim_location(lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the location dimension from lookup rows with a non-null id.

    Duplicate ids are retained so that the data quality checks can report them.
    """
    return lookup.filter(F.col("locationid").isNotNull()).select(
        read_integer(F.col("locationid")).alias("location_id"),
        *(
            F.trim(name).alias(name)
            for name in ("zone_name", "borough", "service_zone")
        ),
        region_group(F.col("borough")).alias("region_group"),
        *keep,
    )


def dim_vendor(spark: SparkSession) -> DataFrame:
    schema = "vendor_id int, vendor_name string, vendor_description string"
    return inline_table(spark, codes.VENDORS, schema)


def dim_payment(spark: SparkSession) -> DataFrame:
    schema = (
        "payment_id int, payment_code string, payment_description string, "
        "generates_tip boolean, is_digital boolean"
    )
    return inline_table(spark, codes.PAYMENTS, schema)


def is_completed() -> Column:
    """Match trips with a pickup time, positive duration and distance, and a non-negative total."""
    return (
        F.col("pickup_datetime").isNotNull()
        & (F.col("trip_duration_min") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("total_amount") >= 0)
    )


def completed_trips(trips: DataFrame) -> DataFrame:
    """Filter to the trips that qualify for the fact table."""
    return trips.filter(is_completed())


def _time_keys() -> tuple[Column, Column]:
    pickup = F.col("pickup_datetime")
    return minute_key(pickup).alias("datetime_id"), F.year(pickup).alias("year")


def unnumbered_facts(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build fact rows without ``fact_id``, which avoids a shuffle and suffices for aggregations.

    Charge columns missing from ``trips`` are omitted. The columns in ``keep`` come last.
    """
    input_cols = set(trips.columns)
    defaults = {
        name: value for name, value in FACT_DEFAULTS.items() if name in input_cols
    }
    datetime_id, year = _time_keys()
    return fill_nulls(completed_trips(trips), defaults).select(
        datetime_id,
        "vendor_id",
        F.col("payment_type").alias("payment_id"),
        "pu_location_id",
        "do_location_id",
        "passenger_count",
        *(
            two_places(F.col(name)).alias(name)
            for name in FACT_MEASURES
            if name in input_cols
        ),
        year,
        *keep,
    )


def fact_trips(
    trips: DataFrame,
    first_id: int = 1,
    stored: bool = False,
    keep: Sequence[str] = (),
    columns: Sequence[str] = FACT_COLUMNS,
) -> DataFrame:
    """Build one fact per completed silver trip, with contiguous ids by pickup time, then trip id.

    Set ``stored`` when ``trips`` scans a stored table to avoid materializing a scratch copy.
    Spark cannot prune columns from that copy, so reports should pass the ``columns`` they need.
    """
    sort_only_cols = [name for name in FACT_ORDER if name not in keep]
    facts = unnumbered_facts(trips, keep=[*keep, *sort_only_cols])
    facts = facts.drop(*(name for name in FACT_COLUMNS if name not in columns))
    output_cols = [
        "fact_id",
        *(name for name in facts.columns if name not in sort_only_cols),
    ]
    if not stored:
        numbered = add_sequential_key(
            pack_trip_id(facts), FACT_ORDER, "fact_id", first_id, drop=sort_only_cols
        )
        return (unpack_trip_id(numbered) if "trip_id" in keep else numbered).select(
            output_cols
        )
    # Derive the time keys from the pickup time after the shuffle to reduce shuffle size.
    packed = pack_trip_id(facts).drop("datetime_id", "year")
    numbered = unpack_trip_id(
        add_sequential_key_by_rescan(packed, FACT_ORDER, "fact_id", first_id)
    )
    return numbered.select("*", *_time_keys()).select(output_cols)
