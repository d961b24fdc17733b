"""Fact-to-dimension joins. All are left joins, so every fact is counted exactly once.

The zone dimension contains free-text names, so it is broadcast only when its size in bytes is
small enough. Reports aggregate by zone id first and join only the totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.clock import calendar_attributes
from tripmart.functions.keys import key_date, key_hour, key_month, key_time
from tripmart.functions.values import exact_sum
from tripmart.operators.columns import fill_nulls
from tripmart.operators.dedupe import deduplicate, asc_nulls_last
from tripmart.operators.joins import broadcast_if_small

ZONE_ATTRIBUTES = ("zone_name", "borough", "service_zone", "region_group")
# Maps each additive measure used in reports to its source column in the fact table.
SUMMED_MEASURES = {
    "miles": "trip_distance",
    "minutes": "trip_duration_min",
    "revenue": "total_amount",
}


def pickup_date() -> Column:
    """Derive the pickup date from ``datetime_id``. As with month and hour, no join is needed."""
    return key_date(F.col("datetime_id")).alias("pickup_date")


def pickup_month() -> Column:
    return key_month(F.col("datetime_id")).alias("month")


def pickup_hour() -> Column:
    return key_hour(F.col("datetime_id")).alias("hour")


def fact_totals() -> list[Column]:
    """Return fact aggregates: ``trips``, ``passengers``, ``miles``, ``minutes`` and ``revenue``.

    Spark prunes any aggregates that a report does not use.
    """
    return [
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        *(exact_sum(measure).alias(name) for name, measure in SUMMED_MEASURES.items()),
    ]


def rollup_totals() -> list[Column]:
    """Return aggregate expressions that roll ``fact_totals`` up to a coarser grain."""
    counts = (F.sum(name).alias(name) for name in ("trips", "passengers"))
    return [*counts, *(exact_sum(name).alias(name) for name in SUMMED_MEASURES)]


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    """Keep the first row in attribute order for each non-null zone id, to prevent join fan-out."""
    valid_zones = zones.filter(F.col("location_id").isNotNull())
    return deduplicate(valid_zones, ["location_id"], asc_nulls_last(ZONE_ATTRIBUTES))


def with_zone_roles(
    rows: DataFrame, zones: DataFrame, roles: Sequence[str] = ("pu", "do")
) -> DataFrame:
    """For each role, join zone attributes on ``<role>_location_id``, prefixed with the role."""
    # Prefer a broadcast: shuffling full fact rows by zone would be skewed by the busiest zone.
    deduped_zones = broadcast_if_small(deduplicate_zones(zones))
    for role in roles:
        role_zones = deduped_zones.toDF(
            *(f"{role}_{name}" for name in deduped_zones.columns)
        )
        rows = rows.join(role_zones, f"{role}_location_id", "left")
    return rows


def with_pickup_area(rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup zone's ``borough`` and ``region_group``, filling nulls as unknown."""
    areas = deduplicate_zones(zones).select(
        F.col("location_id").alias("pu_location_id"), "borough", "region_group"
    )
    defaults = {"borough": codes.UNKNOWN_BOROUGH, "region_group": codes.UNKNOWN_REGION}
    return fill_nulls(rows.join(areas, "pu_location_id", "left"), defaults)


def totals_by_area(
    facts: DataFrame, zones: DataFrame, area_col: str, *by: Column | str
) -> DataFrame:
    """Compute ``fact_totals`` per pickup ``borough`` or ``region_group`` and any ``by`` columns."""
    by_zone = facts.groupBy("pu_location_id", *by).agg(*fact_totals())
    extra_keys = by_zone.columns[1 : 1 + len(by)]
    return (
        with_pickup_area(by_zone, zones)
        .groupBy(area_col, *extra_keys)
        .agg(*rollup_totals())
    )


def with_code_labels(
    facts: DataFrame, vendors: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join the facts to the vendor and payment dimensions."""
    return facts.join(vendors, "vendor_id", "left").join(payments, "payment_id", "left")


def with_calendar(facts: DataFrame) -> DataFrame:
    """Add calendar attributes derived from ``datetime_id``, avoiding a dimension join."""
    enriched = facts.withColumn("pickup_datetime", key_time(F.col("datetime_id")))
    return enriched.withColumns(calendar_attributes(F.col("pickup_datetime")))


def star_join(
    facts: DataFrame, minutes: DataFrame, vendors: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join the facts to the stored datetime, vendor and payment dimensions."""
    enriched = facts.join(
        broadcast_if_small(minutes.drop("year")), "datetime_id", "left"
    )
    return with_code_labels(enriched, vendors, payments)
