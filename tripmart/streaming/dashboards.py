"""Streaming jobs that keep small summary tables exact despite late or duplicate records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart import codes
from tripmart.analytics.star import with_pickup_area
from tripmart.functions.values import any_of, exact_sum
from tripmart.layouts import ZONE_LAYOUT
from tripmart.plans.incremental import append_missing, with_pickup_month
from tripmart.plans.silver import (
    DEFAULT_RULES,
    ZONE_COLUMNS,
    SilverRules,
    accepted_rows,
    cast_raw_rows,
)
from tripmart.quality.suites import PAYMENT_IDS, VENDOR_IDS
from tripmart.session import SHUFFLE_PARTITIONS, using_setting
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.sources.warehouse import Table, Warehouse
from tripmart.streaming.sources import create_table_writer

ZONE_DEMAND = Table("gold", "zone_hourly_demand", "pickup_month", gather=True)
REGION_REVENUE = Table("gold", "region_daily_revenue", "pickup_month", gather=True)
DELIVERY_QUALITY = Table("gold", "delivery_quality", gather=True)
# A delivery raises an alert when more than one in this many records is invalid.
ALERT_RATE_DENOMINATOR = 10
# Each batch commits one state store per shuffle partition. With one row per delivery, a few suffice.
STATE_PARTITIONS = 4


@dataclass(frozen=True)
class DailySummarySink:
    """A ``foreachBatch`` sink that incrementally updates a summary of deduplicated trips by date.

    Each batch appends its new rows to a ledger table, then recomputes the affected dates from that
    ledger. Both steps are idempotent, so replayed or interrupted batches are safe. The input and
    the summary must both have a ``pickup_date``. Only the affected month partitions are rewritten.
    Superseded versions are deleted one batch later, once their readers have finished.
    """

    warehouse: Warehouse
    table: Table
    summarize: Callable[[DataFrame], DataFrame]

    @property
    def ledger(self) -> Table:
        return Table("silver", f"{self.table.name}_trips", "pickup_month", gather=True)

    def __call__(self, batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            trips = materialize(with_pickup_month(batch_df.distinct(), "pickup_date"))
            append_missing(self.warehouse, self.ledger, trips, batch_df.columns)
            # Safe to collect: at most one row per day in the accepted year range.
            batch_dates = trips.select("pickup_date").distinct().collect()
        dates_df = F.broadcast(
            inline_table(self.warehouse.spark, batch_dates, "pickup_date date")
        )
        month_filter = F.col("pickup_month").isin(
            {day.replace(day=1) for (day,) in batch_dates}
        )
        ledger_df = self.warehouse.read(self.ledger).filter(month_filter)
        updated_df = self.summarize(
            ledger_df.join(dates_df, "pickup_date", "left_semi")
        )
        updated_df = with_pickup_month(updated_df, "pickup_date")

        self.warehouse.retire(self.table)
        existing_df = self.warehouse.ensure(self.table, updated_df.schema).filter(
            month_filter
        )
        unchanged_df = existing_df.join(dates_df, "pickup_date", "left_anti")
        self.warehouse.replace_partitions(
            self.table, updated_df.unionByName(unchanged_df)
        )


def _prepare_trips(deliveries: DataFrame, rules: SilverRules) -> DataFrame:
    return accepted_rows(deliveries, rules).withColumns(
        {
            "pu_location_id": F.coalesce("pu_location_id", F.lit(codes.UNKNOWN_ZONE)),
            "pickup_date": F.to_date("pickup_datetime"),
        }
    )


def start_zone_demand_stream(
    warehouse: Warehouse,
    deliveries: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains distinct trip counts per pickup zone and hourly window."""

    def count_hourly_trips(trips: DataFrame) -> DataFrame:
        window_end = (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias(
            "window_end"
        )
        by_zone_hour = trips.groupBy(
            "pu_location_id", "window_start", window_end, "pickup_date"
        )
        return by_zone_hour.agg(F.count("*").alias("trips"))

    window_start = F.date_trunc("hour", "pickup_datetime").alias("window_start")
    df = _prepare_trips(deliveries, rules)
    df = df.select("trip_id", "pu_location_id", "pickup_date", window_start)
    sink = DailySummarySink(warehouse, ZONE_DEMAND, count_hourly_trips)
    return (
        create_table_writer(df, warehouse, ZONE_DEMAND, interval)
        .foreachBatch(sink)
        .start()
    )


def start_region_revenue_stream(
    warehouse: Warehouse,
    deliveries: DataFrame,
    zones: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains trip counts and revenue per pickup date and region.

    Regions are looked up in the zone dimension.
    """

    def aggregate_daily_revenue(trips: DataFrame) -> DataFrame:
        by_zone = trips.groupBy("pickup_date", "pu_location_id").agg(
            F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue")
        )
        by_region = with_pickup_area(by_zone, zones).groupBy(
            "pickup_date", "region_group"
        )
        return by_region.agg(
            F.sum("trips").alias("trips"), exact_sum("revenue").alias("revenue")
        )

    df = _prepare_trips(deliveries, rules)
    df = df.select("trip_id", "pu_location_id", "pickup_date", "total_amount")
    sink = DailySummarySink(warehouse, REGION_REVENUE, aggregate_daily_revenue)
    return (
        create_table_writer(df, warehouse, REGION_REVENUE, interval)
        .foreachBatch(sink)
        .start()
    )


def compute_delivery_metrics(
    deliveries: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Compute record and error counts and an ``alert`` per ``received_at`` of a table or stream."""
    is_accepted = F.col("accepted")
    is_missing_zone = any_of(F.isnull(column) for column in ZONE_COLUMNS)
    has_unknown_code = ~F.col("vendor_id").isin(*VENDOR_IDS) | ~F.col(
        "payment_type"
    ).isin(*PAYMENT_IDS)
    invalid_count = F.col("rejected") + F.col("missing_zone")
    return (
        cast_raw_rows(deliveries, ZONE_LAYOUT, keep=["received_at"])
        .withColumn("accepted", rules.rejection_reason().isNull())
        .groupBy("received_at")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_accepted).alias("rejected"),
            F.count_if(is_accepted & is_missing_zone).alias("missing_zone"),
            F.count_if(is_accepted & has_unknown_code).alias("unlisted_code"),
        )
        .withColumn("alert", invalid_count * ALERT_RATE_DENOMINATOR > F.col("records"))
    )


def start_delivery_quality_stream(
    warehouse: Warehouse,
    deliveries: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains data quality metrics, with one state row per delivery."""

    def publish_metrics(metrics: DataFrame, _batch_id: int) -> None:
        warehouse.retire(DELIVERY_QUALITY)
        warehouse.replace(DELIVERY_QUALITY, metrics)

    df = compute_delivery_metrics(deliveries, rules)
    writer = create_table_writer(df, warehouse, DELIVERY_QUALITY, interval)
    with using_setting(df.sparkSession, SHUFFLE_PARTITIONS, STATE_PARTITIONS):
        return writer.outputMode("complete").foreachBatch(publish_metrics).start()
