"""Revenue, tip and payment reports.

Each report aggregates the facts once. Windows and joins then run on the aggregates, whose row
count depends on the number of dates and zones rather than the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.analytics import star
from tripmart.functions.clock import month_index, time_of_day
from tripmart.functions.values import exact_sum, first_matching_label, is_finite
from tripmart.operators.timeline import fill_missing_days

CONGESTION_SURCHARGE_YEAR = 2019
_PAYMENT_COLUMNS = {
    "card": codes.CARD,
    "cash": codes.CASH,
    "no_charge": codes.NO_CHARGE,
    "dispute": codes.DISPUTE,
    "other_payment": codes.OTHER_PAYMENT,
    "unknown_payment": codes.UNKNOWN_PAYMENT,
}
_GEO_LEVELS = {"region": "region_group", "borough": "borough", "zone": "pu_location_id"}


def by_region_and_time_of_day(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips, passengers, miles and revenue by pickup region and time of day."""
    period = time_of_day(star.pickup_hour()).alias("time_of_day")
    totals = star.totals_by_area(facts, zones, "region_group", period).drop("minutes")
    return totals.withColumn("avg_total", F.col("revenue") / F.col("trips"))


def tip_rate(facts: DataFrame, zones: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute tips as a share of revenue by month and pickup borough.

    Only payment types that record tips are included; cash tips show as 0 and would dilute the rate.
    """
    tip_eligible = facts.join(
        payments.filter("generates_tip"), "payment_id", "left_semi"
    )
    by_zone = tip_eligible.groupBy("year", star.pickup_month(), "pu_location_id").agg(
        *star.fact_totals(), exact_sum("tip_amount").alias("tips")
    )
    return (
        star.with_pickup_area(by_zone, zones)
        .groupBy("year", "month", "borough")
        .agg(
            F.sum("trips").alias("trips"),
            exact_sum("tips").alias("tips"),
            exact_sum("revenue").alias("revenue"),
        )
        .withColumn("tip_rate", F.try_divide("tips", "revenue"))
    )


def monthly_growth(facts: DataFrame) -> DataFrame:
    """Return monthly totals and means, year-to-date revenue, and MoM and YoY revenue ratios."""
    month_window = Window.orderBy(month_index(F.col("year"), F.col("month")))

    def ratio_to_prior(months_back: int) -> Column:
        prior_revenue = F.max("revenue").over(
            month_window.rangeBetween(-months_back, -months_back)
        )
        return F.try_divide("revenue", prior_revenue)

    ytd_revenue = exact_sum("revenue", Window.partitionBy("year").orderBy("month"))
    return (
        facts.groupBy("year", star.pickup_month())
        .agg(*star.fact_totals())
        .select(
            "year",
            "month",
            "trips",
            "revenue",
            (F.col("miles") / F.col("trips")).alias("avg_distance"),
            (F.col("minutes") / F.col("trips")).alias("avg_duration_min"),
            ytd_revenue.alias("revenue_ytd"),
            ratio_to_prior(1).alias("ratio_prev_month"),
            ratio_to_prior(12).alias("ratio_prev_year"),
        )
    )


def daily_trend(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per pickup region with a 7-day mean and running total."""
    daily = star.totals_by_area(facts, zones, "region_group", star.pickup_date())
    region_window = Window.partitionBy("region_group").orderBy("pickup_date")
    window_7d = region_window.rowsBetween(-6, 0)
    filled = fill_missing_days(
        daily, ["region_group"], "pickup_date", ["trips", "revenue"]
    )
    return filled.withColumns(
        {
            "revenue_avg_7d": exact_sum("revenue", window_7d)
            / F.count("*").over(window_7d),
            "revenue_running": exact_sum("revenue", region_window),
        }
    )


def drilldown(facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute subtotals by region, borough and zone, per year and across all years."""
    hierarchy = list(_GEO_LEVELS.values())
    geo_groupings = [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
    grouping_sets = [
        period + geo_cols for period in (["year"], []) for geo_cols in geo_groupings
    ]
    level = first_matching_label(
        {
            name: F.col(column).isNotNull()
            for name, column in reversed(_GEO_LEVELS.items())
        },
        "all",
    )
    zone_days = facts.groupBy("pu_location_id", "year", star.pickup_date()).agg(
        *star.fact_totals()
    )
    return (
        star.with_pickup_area(zone_days, zones)
        .groupingSets(grouping_sets, "year", *hierarchy)
        .agg(
            *star.rollup_totals(), F.count_distinct("pickup_date").alias("active_days")
        )
        .select(
            level.alias("geo_level"),
            "year",
            *hierarchy,
            "trips",
            "revenue",
            "active_days",
        )
    )


def vendor_shares(facts: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute each vendor's quarterly share of trips and revenue, and its rank by trip count."""
    quarter_window = Window.partitionBy("year", "quarter")
    return (
        facts.groupBy(
            "year", F.quarter(star.pickup_date()).alias("quarter"), "vendor_id"
        )
        .agg(*star.fact_totals())
        .join(vendors, "vendor_id", "left")
        .select(
            "year",
            "quarter",
            "vendor_id",
            "vendor_name",
            "trips",
            "revenue",
            (F.col("trips") / F.sum("trips").over(quarter_window)).alias("trip_share"),
            F.try_divide("revenue", exact_sum("revenue", quarter_window)).alias(
                "revenue_share"
            ),
            F.rank().over(quarter_window.orderBy(F.desc("trips"))).alias("vendor_rank"),
        )
    )


def payment_mix(facts: DataFrame, payments: DataFrame) -> DataFrame:
    """Pivot monthly trip counts by payment type and add the share of digital payments."""

    def count_trips_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    payment_id = F.col("payment_id")
    return (
        facts.groupBy("year", star.pickup_month(), payment_id)
        .count()
        .join(payments, "payment_id", "left")
        .groupBy("year", "month")
        .agg(
            F.sum("count").alias("trips"),
            *(
                count_trips_if(payment_id == code).alias(name)
                for name, code in _PAYMENT_COLUMNS.items()
            ),
            count_trips_if(F.col("payment_code").isNull()).alias("unlisted_payment"),
            (count_trips_if(F.col("is_digital")) / F.sum("count")).alias(
                "digital_share"
            ),
        )
    )


def congestion_effect(
    facts: DataFrame, year: int = CONGESTION_SURCHARGE_YEAR
) -> DataFrame:
    """Sum the surcharge per pickup zone in ``year`` and compare trips with the prior year."""
    year_filters = {yr: F.col("year") == yr for yr in (year - 1, year)}
    surcharge = F.col("congestion_surcharge")
    total = F.col("total_amount")
    is_charged = year_filters[year] & (surcharge > 0) & is_finite(surcharge)

    def avg_total_if(condition: Column) -> Column:
        return F.try_divide(exact_sum(F.when(condition, total)), F.count_if(condition))

    return (
        facts.filter(F.col("year").isin(*year_filters))
        .groupBy("pu_location_id")
        .agg(
            *(
                F.count_if(cond).alias(f"trips_{yr}")
                for yr, cond in year_filters.items()
            ),
            *(
                avg_total_if(cond).alias(f"avg_total_{yr}")
                for yr, cond in year_filters.items()
            ),
            F.count_if(is_charged).alias("charged_trips"),
            exact_sum(F.when(is_charged, surcharge).otherwise(0.0)).alias(
                "surcharge_collected"
            ),
        )
        .withColumn("charged_share", F.try_divide("charged_trips", f"trips_{year}"))
    )
