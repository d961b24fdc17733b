"""Audit the raw rows that cleaning rejects, deduplicates or fills with defaults."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.clock import month_index
from tripmart.functions.values import first_matching_label, hundredths
from tripmart.layouts import ZONE_LAYOUT
from tripmart.operators.columns import filter_without_pushdown
from tripmart.operators.dedupe import deduplicate
from tripmart.operators.joins import KeySet, broadcast_if_small
from tripmart.plans import gold, silver
from tripmart.plans.silver import DEFAULT_RULES, SilverRules
from tripmart.sources.scratch import materialize

# Charges above this magnitude are meter faults and are ignored when reconciling totals.
MAX_PLAUSIBLE_CHARGE = 1e9
# Maps each report column to the fact column whose defaulted values it counts.
_DEFAULT_COUNTS = {
    "default_pickup_zone": "pu_location_id",
    "default_dropoff_zone": "do_location_id",
    "default_passengers": "passenger_count",
    "default_tip": "tip_amount",
    "default_congestion": "congestion_surcharge",
}


def rejected_rows(raw: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Return the raw rows that fail silver validation, unchanged, with a ``reason`` column."""
    backup_cols = {f"raw_{name}": name for name in raw.columns}
    with_backups = raw.withColumns(
        {backup: F.col(name) for backup, name in backup_cols.items()}
    )
    typed = silver.cast_raw_rows(with_backups, ZONE_LAYOUT, keep=list(backup_cols))
    typed = typed.withColumn("reason", rules.rejection_reason())
    return filter_without_pushdown(typed, F.col("reason").isNotNull()).select(
        *(F.col(backup).alias(name) for backup, name in backup_cols.items()), "reason"
    )


def row_funnel(raw: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Count the rejected (by reason), duplicate and retained rows per ``file_month``.

    A trip is attributed to the first month that delivered it. Accepted rows are grouped by trip
    and rejected rows by reason, so the raw rows are parsed only once.
    """
    reason = F.col("reason")
    row_count = F.col("count")
    counts = (
        silver.cast_raw_rows(raw, ZONE_LAYOUT, keep=["file_month"])
        .withColumn("reason", rules.rejection_reason())
        .withColumn("trip_id", F.when(reason.isNull(), rules.trip_id()))
        .groupBy("trip_id", "reason", "file_month")
        .count()
    )
    # After aggregation, each trip or reason has at most one row per month, whatever the input size.
    first_month = F.min("file_month").over(Window.partitionBy("trip_id", "reason"))
    is_kept = reason.isNull() & (F.col("file_month") == first_month)

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        counts.withColumn("is_kept", is_kept)
        .groupBy("file_month")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            *(
                count_rows_where(reason == name).alias(name)
                for name in rules.requirements()
            ),
            (count_rows_where(reason.isNull()) - F.count_if("is_kept")).alias(
                "duplicates"
            ),
            F.count_if("is_kept").alias("kept"),
        )
        .withColumn("kept_share", F.col("kept") / F.col("raw_rows"))
    )


def find_duplicate_trips(
    raw: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Classify each trip id with multiple accepted rows as identical, conflict or collision.

    A collision occurs when the key fields of different trips concatenate to the same string.
    """
    key_cols = [
        name.replace("vendor_text", "vendor_id") for name in silver.SILVER_KEY_FIELDS
    ]
    versions = (
        silver.accepted_rows(raw, rules, keep=["received_at"])
        .groupBy(*silver.SILVER_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn("identity", F.struct(*key_cols))
    )
    duplicate_type = first_matching_label(
        {
            "collision": F.min("identity") != F.max("identity"),
            "conflict": F.count("*") > 1,
        },
        default="identical",
    )
    return (
        versions.groupBy("trip_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            duplicate_type.alias("kind"),
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
        )
        .filter(F.col("copies") > 1)
    )


def find_unbalanced_totals(trips: DataFrame) -> DataFrame:
    """Return the silver trips whose total differs from the sum of their charges, in whole cents."""

    def to_cents(col_name: str) -> Column:
        charge = F.col(col_name)
        return F.when(
            F.abs(charge) <= MAX_PLAUSIBLE_CHARGE, hundredths(charge)
        ).otherwise(0)

    totals = trips.select(
        "trip_id",
        "vendor_id",
        "pickup_datetime",
        to_cents("total_amount").alias("total_cents"),
        sum(map(to_cents, silver.CHARGE_COLUMNS)).alias("charges_cents"),
    )
    diff_cents = F.col("total_cents") - F.col("charges_cents")
    return filter_without_pushdown(totals, diff_cents != 0).withColumn(
        "gap_cents", diff_cents
    )


def default_usage(trips: DataFrame) -> DataFrame:
    """Count the facts where a default replaces a missing silver value, per year and vendor."""
    return (
        gold.completed_trips(trips)
        .groupBy(F.year("pickup_datetime").alias("year"), "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            *(
                F.count_if(F.isnull(source)).alias(name)
                for name, source in _DEFAULT_COUNTS.items()
            ),
            F.count_if(F.col("payment_type") == codes.UNKNOWN_PAYMENT).alias(
                "unknown_payment"
            ),
        )
    )


def delivery_lag(raw: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Count trips by pickup month and months until first delivery, with the cumulative share."""

    def to_month_index(col_name: str) -> Column:
        return month_index(F.year(col_name), F.month(col_name))

    pickup_month = F.trunc("pickup_datetime", "month").alias("pickup_month")
    lag = (to_month_index("received_at") - to_month_index("pickup_month")).alias(
        "lag_months"
    )
    month_window = Window.partitionBy("pickup_month")
    cumulative_trips = F.sum("trips").over(month_window.orderBy("lag_months"))
    return (
        silver.accepted_rows(raw, rules, keep=["received_at"])
        .groupBy("trip_id", pickup_month)
        .agg(F.min("received_at").alias("received_at"))
        .groupBy("pickup_month", lag)
        .agg(F.count("*").alias("trips"))
        .withColumn(
            "complete_share", cumulative_trips / F.sum("trips").over(month_window)
        )
    )


def find_double_counted_rides(current_trips: DataFrame) -> DataFrame:
    """Return the stored trips that share vendor, timestamps, distance and zones with another trip.

    The most recently updated trip of each ride is the surviving record; the totals of the others
    are reported as ``excess_amount``.
    """
    ride_key = F.struct(
        "vendor_id", *silver.TIME_COLUMNS, "trip_distance", *silver.ZONE_COLUMNS
    ).alias("ride")
    trips = current_trips.select(ride_key, "trip_id", "updated_at", "total_amount")
    dup_counts = (
        trips.groupBy("ride")
        .agg(F.count("*").alias("ride_trips"))
        .filter("ride_trips > 1")
    )
    dup_counts = materialize(dup_counts)
    candidates = KeySet(dup_counts.select("ride")).candidates(trips)
    duplicates = materialize(candidates.join(broadcast_if_small(dup_counts), "ride"))
    latest = deduplicate(
        duplicates, ["ride"], [F.desc_nulls_last("updated_at"), "trip_id"]
    )
    latest = materialize(
        latest.select("ride", F.col("trip_id").alias("surviving_trip_id"))
    )
    is_latest = F.col("trip_id") == F.col("surviving_trip_id")
    return duplicates.join(latest, "ride").select(
        "trip_id",
        "surviving_trip_id",
        "ride_trips",
        "ride.pickup_datetime",
        "updated_at",
        "total_amount",
        F.when(is_latest, 0.0).otherwise(F.col("total_amount")).alias("excess_amount"),
    )
