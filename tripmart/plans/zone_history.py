"""SCD Type 2 zone dimension and the point-in-time join from facts to its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.keys import key_date
from tripmart.operators.dedupe import deduplicate, asc_nulls_last
from tripmart.operators.joins import broadcast_if_small
from tripmart.plans import gold
from tripmart.sources.warehouse import Table

ZONE_VERSIONS = Table("gold", "gold_dim_location_versions", gather=True)
_ATTRIBUTES = ("zone_name", "borough", "service_zone", "region_group")


def build_zone_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row per zone version, merging consecutive snapshots with identical attributes.

    Each snapshot is the full lookup, effective from its ``edition_date`` until the next snapshot.
    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null
    when ``is_current`` is true.
    """
    edition_date = F.col("edition_date")
    # There is only one row per snapshot, so an unpartitioned window is safe.
    periods = snapshots.select(edition_date).distinct()
    periods = periods.withColumn(
        "until", F.lead(edition_date).over(Window.orderBy(edition_date))
    )
    zones = gold.dim_location(snapshots, keep=["edition_date"]).filter(
        "location_id IS NOT NULL"
    )
    zones = deduplicate(
        zones, ["location_id", "edition_date"], asc_nulls_last(_ATTRIBUTES)
    )

    window = Window.partitionBy("location_id").orderBy(edition_date)
    attrs = F.struct(*_ATTRIBUTES)
    is_same_version = F.lag("until").over(window).eqNullSafe(edition_date)
    is_same_version &= F.lag(attrs).over(window).eqNullSafe(attrs)
    return (
        zones.join(periods, "edition_date")
        .withColumn("starts", ~is_same_version)
        .withColumn("version_no", F.count_if("starts").over(window).cast("int"))
        .groupBy("location_id", "version_no", *_ATTRIBUTES)
        .agg(
            F.min(edition_date).alias("valid_from"),
            F.max_by("until", edition_date).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def with_zone_versions(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Join the stored zone versions valid on the pickup date as ``pu_`` and ``do_`` columns."""
    as_of = key_date(F.col("datetime_id"))
    versions = broadcast_if_small(versions)
    for role in ("pu", "do"):
        attr_cols = (
            F.col(name).alias(f"{role}_{name}") for name in ("version_no", *_ATTRIBUTES)
        )
        role_dim = versions.select("location_id", "valid_from", "valid_to", *attr_cols)
        is_valid = (F.col("valid_from") <= as_of) & ~(
            F.col("valid_to") <= as_of
        ).eqNullSafe(True)
        zone_matches = F.col(f"{role}_location_id") == F.col("location_id")
        facts = facts.join(role_dim, zone_matches & is_valid, "left").drop(
            *role_dim.columns[:3]
        )
    return facts
