"""Demand reports: trips by time and location, average speeds and concurrent trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.analytics import star
from tripmart.functions import clock
from tripmart.functions.keys import key_time
from tripmart.functions.values import int_div
from tripmart.operators.timeline import daily_peak_overlap, find_minute_gaps

OUTAGE_MINUTES = 60
_HOURS_PER_WEEK = 7 * 24
_SLOT_SECONDS = 15 * 60
_SLOTS_PER_WEEK = 4 * _HOURS_PER_WEEK


def _count_weekday_occurrences(
    start_date: Column, end_date: Column, day_of_week: Column
) -> Column:
    """Count the dates in the inclusive range that fall on ``day_of_week``."""
    days_to_first_match = F.pmod(day_of_week - F.dayofweek(start_date), F.lit(7))
    return int_div(F.datediff(end_date, start_date) - days_to_first_match + 7, 7)


def weekly_heat_map(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip count, daily mean and share per pickup borough for all 168 hours of the week."""
    date = star.pickup_date()
    hour_of_week = ((F.dayofweek(date) - 1) * 24 + star.pickup_hour()).alias("slot")
    by_zone = facts.groupBy("pu_location_id", hour_of_week).agg(
        F.count("*").alias("trips"),
        F.min(date).alias("first"),
        F.max(date).alias("last"),
    )
    rollup_aggs = [
        F.sum("trips").alias("trips"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    ]
    trips_by_slot = F.map_from_entries(F.collect_list(F.struct("slot", "trips")))
    global_window = Window.partitionBy()
    by_borough = (
        star.with_pickup_area(by_zone, zones)
        .groupBy("borough", "slot")
        .agg(*rollup_aggs)
        .groupBy("borough")
        .agg(trips_by_slot.alias("week"), *rollup_aggs)
        .withColumn("first", F.min("first").over(global_window))
        .withColumn("last", F.max("last").over(global_window))
    )
    slot = F.col("slot")
    day_of_week = (int_div(slot, 24) + 1).cast("int")
    slot_trips = F.coalesce(F.try_element_at("week", slot), F.lit(0))
    num_days = _count_weekday_occurrences(F.col("first"), F.col("last"), day_of_week)
    all_slots = F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_WEEK - 1)))
    return by_borough.withColumn("slot", all_slots).select(
        "borough",
        day_of_week.alias("day_of_week"),
        (slot % 24).alias("hour"),
        slot_trips.alias("trips"),
        F.try_divide(slot_trips, num_days).alias("avg_trips"),
        (slot_trips / F.col("trips")).alias("share"),
    )


def net_flow(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return pickups, drop-offs and net inflow by time of day for every zone in either input."""
    time_of_day = clock.time_of_day(star.pickup_hour()).alias("time_of_day")
    roles = F.posexplode(F.array("pu_location_id", "do_location_id")).alias(
        "role", "location_id"
    )
    counts = (
        facts.select(time_of_day, roles)
        .groupBy("location_id", "time_of_day", "role")
        .count()
    )

    def aggregate_flow(label: str) -> Column:
        period_count = (F.col("time_of_day") == label).cast("long") * F.col("count")
        pickups, dropoffs = (
            F.sum(F.when(F.col("role") == role, period_count).otherwise(0))
            for role in (0, 1)
        )
        return F.struct(
            F.lit(label).alias("time_of_day"),
            pickups.alias("pickups"),
            dropoffs.alias("dropoffs"),
        )

    return (
        counts.join(star.deduplicate_zones(zones), "location_id", "full")
        .groupBy("location_id", "zone_name")
        .agg(F.array(*map(aggregate_flow, clock.TIMES_OF_DAY)).alias("flows"))
        .select("location_id", "zone_name", F.inline("flows"))
        .select("location_id", "time_of_day", "zone_name", "pickups", "dropoffs")
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )


def rush_hour_speeds(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare rush-hour and off-peak speed and revenue per minute by borough and day type."""
    is_weekend = clock.is_weekend(star.pickup_date()).alias("is_weekend")
    is_rush_hour = clock.is_rush_hour(star.pickup_hour()).alias("is_rush_hour")
    speed = 60 * F.col("miles") / F.col("minutes")
    day_type_window = Window.partitionBy("borough", "is_weekend")
    off_peak_speed = F.max(F.when(~F.col("is_rush_hour"), speed)).over(day_type_window)
    return star.totals_by_area(
        facts, zones, "borough", is_weekend, is_rush_hour
    ).select(
        "borough",
        "is_weekend",
        "is_rush_hour",
        "trips",
        speed.alias("speed_mph"),
        (F.col("revenue") / F.col("minutes")).alias("revenue_per_minute"),
        F.try_divide(speed, off_peak_speed).alias("speed_ratio"),
    )


def fleet_peaks(trips: DataFrame) -> DataFrame:
    """Return the daily peak of concurrent silver trips, i.e. the minimum fleet size needed."""
    peaks = daily_peak_overlap(trips, "pickup_datetime", "dropoff_datetime")
    return peaks.toDF("service_date", "peak_trips", "peak_at", "trips_touching")


def coverage_gaps(pickups: DataFrame, min_minutes: int = OUTAGE_MINUTES) -> DataFrame:
    """Find long gaps in ``pickup_datetime``, which suggest outages or missing files."""
    return find_minute_gaps(pickups, "pickup_datetime", min_minutes)


def surges(
    facts: DataFrame, factor: float = 3, margin: float = 3, weeks: int = 4
) -> DataFrame:
    """Find runs of 15-minute slots where a zone's pickups reach ``factor * baseline + margin``.

    The baseline is the mean for the same slot of the week over ``weeks`` weeks before and after.
    """
    zone_col = "pu_location_id"
    slot = F.col("slot")
    trip_count = F.col("count")
    quarter_hour = F.floor(
        F.unix_seconds(key_time(F.col("datetime_id"))) / _SLOT_SECONDS
    )
    span = weeks * _SLOTS_PER_WEEK
    window = Window.partitionBy(zone_col, F.pmod(slot, F.lit(_SLOTS_PER_WEEK))).orderBy(
        slot
    )
    baseline = (
        F.sum(trip_count).over(window.rangeBetween(-span, span)) - trip_count
    ) / (2 * weeks)

    def slot_to_timestamp(slot_index: Column) -> Column:
        return F.timestamp_seconds(slot_index * _SLOT_SECONDS)

    return (
        facts.groupBy(zone_col, quarter_hour.alias("slot"))
        .count()
        .withColumn("usual", baseline)
        .filter(trip_count >= factor * F.col("usual") + margin)
        .withColumn(
            "run",
            slot - F.row_number().over(Window.partitionBy(zone_col).orderBy(slot)),
        )
        .groupBy(zone_col, "run")
        .agg(
            slot_to_timestamp(F.min(slot)).alias("surge_start"),
            slot_to_timestamp(F.max(slot) + 1).alias("surge_end"),
            F.sum(trip_count).alias("trips"),
            F.sum("usual").alias("usual_trips"),
            F.max(trip_count).alias("peak_trips"),
            slot_to_timestamp(F.min(F.struct(-trip_count, slot))["slot"]).alias(
                "peak_start"
            ),
        )
        .drop("run")
    )
