"""Dataset-wide summaries: long-term trends, approximate statistics and a stratified sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.analytics import star
from tripmart.functions.values import all_of, is_finite
from tripmart.operators.sampling import stratified_sample_by_hash
from tripmart.plans.gold import unnumbered_facts
from tripmart.plans.silver import DEFAULT_RULES, SilverRules
from tripmart.sources.scratch import checkpoint_dataframe, materialize

MEASURES = ("trip_distance", "trip_duration_min", "tip_amount", "total_amount")
PERMILLES = (10, 250, 500, 750, 990, 999)
# 2^15 HyperLogLog registers give a standard error of 0.6% in distinct counts.
_SKETCH_BITS = 15
# The reciprocal of the rank error of approximate quantiles.
_QUANTILE_ACCURACY = 5_000


def _pickup_year() -> Column:
    return F.year("pickup_datetime").alias("year")


def yearly_trend(unified: DataFrame, rules: SilverRules = DEFAULT_RULES) -> DataFrame:
    """Count records and trips per year and schema version, with metrics for in-range rows."""
    is_plausible = F.col("plausible")
    card_indicator = F.col("payment_type").eqNullSafe(codes.CARD).cast("double")
    return (
        unified.withColumn("plausible", all_of(rules.limits().values()))
        .groupBy(_pickup_year(), "schema_version")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("trip_id").alias("distinct_trips"),
            F.count_if(is_plausible).alias("plausible"),
            F.sum(F.when(is_plausible, F.col("total_amount")).otherwise(0.0)).alias(
                "revenue"
            ),
            F.avg(F.when(is_plausible, F.col("trip_distance"))).alias("avg_distance"),
            F.avg(F.when(is_plausible, card_indicator)).alias("card_share"),
        )
    )


def borough_shares(history: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each borough's yearly share of distinct pickups from zone-backfilled unified trips.

    The unified ``trip_id`` excludes the zone, so the same id in two zones counts as two pickups.
    """
    zone_id = F.coalesce("pu_location_id", F.lit(codes.UNKNOWN_ZONE))
    by_zone = (
        history.select("trip_id", _pickup_year(), zone_id.alias("pu_location_id"))
        .distinct()
        .groupBy("year", "pu_location_id")
        .count()
    )
    return (
        star.with_pickup_area(by_zone, zones)
        .groupBy("year", "borough")
        .agg(F.sum("count").alias("trips"))
        .withColumn(
            "share", F.col("trips") / F.sum("trips").over(Window.partitionBy("year"))
        )
    )


def key_cardinality(unified: DataFrame) -> DataFrame:
    """Estimate distinct trips and pickup minutes per year, merging sketches for an 'all' row."""
    keys = {
        "approx_trips": F.col("trip_id"),
        "approx_minutes": F.floor(F.unix_seconds("pickup_datetime") / 60),
    }
    yearly = checkpoint_dataframe(
        unified.groupBy(_pickup_year()).agg(
            F.count("*").alias("records"),
            *(
                F.hll_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in keys.items()
            ),
        )
    )
    overall = yearly.agg(
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
        *(F.hll_union_agg(name).alias(name) for name in keys),
    )
    return yearly.unionByName(overall, allowMissingColumns=True).select(
        F.coalesce(F.col("year").cast("string"), F.lit("all")).alias("year_label"),
        "records",
        *(F.hll_sketch_estimate(name).alias(name) for name in keys),
    )


def measure_quantiles(
    unified: DataFrame,
    measures: Sequence[str] = MEASURES,
    permilles: Sequence[int] = PERMILLES,
) -> DataFrame:
    """Estimate yearly quantiles of each measure in a single pass, ignoring non-finite values."""
    probabilities = [permille / 1000 for permille in permilles]
    sketches = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in measures
    ]
    finite_measures = {
        name: F.when(is_finite(F.col(name)), F.col(name)) for name in measures
    }
    return (
        unified.withColumns(finite_measures)
        .groupBy(_pickup_year())
        .agg(F.array(*sketches).alias("sketches"))
        .select("year", F.inline("sketches"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("permille", F.lit(list(permilles))[F.col("place")])
        .select("year", "measure", "permille", "value_count", "estimate")
    )


def frequent_routes(facts: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find route and pickup hour combinations with at least ``1 / one_in`` of all trips.

    There are fewer than two million possible combinations, so counting them all costs no more
    than a frequent-items sketch and gives exact results.
    """
    by_route_hour = facts.groupBy(
        "pu_location_id", "do_location_id", star.pickup_hour()
    )
    counts = checkpoint_dataframe(by_route_hour.agg(F.count("*").alias("approx_trips")))
    total_trips = counts.agg(F.sum("approx_trips")).scalar()
    counts = counts.withColumn("all_trips", total_trips)
    return counts.filter(F.col("approx_trips") * one_in >= F.col("all_trips"))


def weighted_extract(trips: DataFrame, one_in: int = 100) -> DataFrame:
    """Return a deterministic weighted sample of silver trips stratified by year and pickup zone."""
    candidates = trips.select(
        "trip_id",
        _pickup_year(),
        F.coalesce("pu_location_id", F.lit(codes.UNKNOWN_ZONE)).alias("pu_location_id"),
        "pickup_datetime",
        "trip_distance",
        "total_amount",
    )
    return stratified_sample_by_hash(
        materialize(candidates), ["year", "pu_location_id"], "trip_id", one_in
    )


def monthly_history(
    trips: DataFrame, facts: DataFrame, dim_datetime: DataFrame, zones: DataFrame
) -> DataFrame:
    """Summarise the stored full-history star schema by month and pickup region."""
    group_cols = ["year", "month", "region_group"]
    trip_count = F.col("trips")

    def with_area_and_month(df: DataFrame) -> DataFrame:
        return star.with_pickup_area(df, zones).withColumn("month", star.pickup_month())

    by_minute = with_area_and_month(facts).groupBy(*group_cols, "datetime_id")
    by_minute = by_minute.agg(
        *star.fact_totals(),
        F.min("fact_id").alias("first"),
        F.max("fact_id").alias("last"),
    )
    by_month = (
        by_minute.join(
            dim_datetime.select("datetime_id", "is_rush_hour"), "datetime_id", "left"
        )
        .groupBy(group_cols)
        .agg(
            *star.rollup_totals(),
            F.count("*").alias("pickup_minutes"),
            F.sum(F.when(F.col("is_rush_hour"), trip_count).otherwise(0)).alias(
                "rush_hour_trips"
            ),
            F.min("first").alias("first_fact_id"),
            F.max("last").alias("last_fact_id"),
        )
    )
    gps_counts = with_area_and_month(unnumbered_facts(trips.filter("gps_era"))).groupBy(
        group_cols
    )
    gps_counts = gps_counts.agg(F.count("*").alias("gps_era_trips"))
    count_cols = ("trips", "gps_era_trips", "pickup_minutes", "rush_hour_trips")
    report = by_month.join(gps_counts, group_cols, "left").fillna(0, "gps_era_trips")
    return report.select(
        *group_cols, *count_cols, "first_fact_id", "last_fact_id", "miles", "revenue"
    )
