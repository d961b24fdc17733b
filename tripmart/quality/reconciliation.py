"""Compare data across layers, months and dimensions to catch issues that row-level checks miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.keys import key_date
from tripmart.functions.values import hundredths, is_finite
from tripmart.layouts import ZONE_LAYOUT
from tripmart.operators.columns import union_by_name
from tripmart.plans import corrections, gold, incremental, silver, tables
from tripmart.sources.warehouse import Warehouse

# Flag a month when more than this fraction of its rows must change to match the previous month.
DRIFT_ALERT_THRESHOLD = 0.25
_CATEGORICAL_COLUMNS = ("vendor_id", "passenger_count", "ratecode_id", "payment_type")
_NUMERIC_COLUMNS = ("trip_distance", "tip_amount", "total_amount")


def compare_layers(
    expected_df: DataFrame,
    facts_df: DataFrame,
    datetime_df: DataFrame,
    vacated_id_count: int = 0,
) -> DataFrame:
    """Compare the facts expected from silver with the stored facts and time dimension, per year.

    A minute matches if both sides have the same row count and checksum over the fact columns, and
    the dimension has one row for it if it has facts. A fact is misnumbered if its ID is duplicated
    or outside 1 to N, where N is the fact count plus ``vacated_id_count`` (IDs of deleted trips).
    If no facts are misnumbered, the table's ID sequence has no other gaps.
    """
    keys = ["year", "datetime_id"]

    def aggregate_by_minute(df: DataFrame, count_column: str, prefix: str) -> DataFrame:
        checksum = F.sum(F.shiftright(F.xxhash64(*gold.FACT_COLUMNS[1:]), 40))
        return df.groupBy(keys).agg(
            F.count("*").alias(count_column),
            F.sum(hundredths(F.col("total_amount"))).alias(f"{prefix}_cents"),
            checksum.alias(f"{prefix}_checksum"),
        )

    mismatch = F.expr(
        "silver_trips != facts OR silver_checksum != fact_checksum "
        "OR dimension_minutes != least(facts, 1)"
    )
    metrics = (
        "silver_trips",
        "silver_cents",
        "facts",
        "fact_cents",
        "dimension_minutes",
    )
    yearly_df = (
        aggregate_by_minute(expected_df, "silver_trips", "silver")
        .join(aggregate_by_minute(facts_df, "facts", "fact"), keys, "full")
        .join(
            datetime_df.groupBy(keys).agg(F.count("*").alias("dimension_minutes")),
            keys,
            "full",
        )
        .fillna(0)
        .groupBy("year")
        .agg(
            *(F.sum(c).alias(c) for c in metrics),
            F.count_if(mismatch).alias("differing_minutes"),
        )
    )
    id_count = F.sum("count").over(Window.partitionBy("fact_id"))
    is_valid_id = F.col("fact_id").between(1, facts_df.count() + vacated_id_count) & (
        id_count == 1
    )
    id_errors_df = (
        facts_df.groupBy("fact_id", "year")
        .count()
        .select(
            "year", F.when(is_valid_id, 0).otherwise(F.col("count")).alias("faults")
        )
        .groupBy("year")
        .agg(F.sum("faults").alias("misnumbered_facts"))
    )
    consistent = F.col("differing_minutes") + F.col("misnumbered_facts") == 0
    return (
        yearly_df.join(id_errors_df, "year", "left")
        .fillna(0)
        .withColumn("consistent", consistent)
    )


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Run ``compare_layers`` on a warehouse, accounting for late-arriving data and deletions."""
    stored_dfs = map(warehouse.read, (tables.FACT, tables.DIM_DATETIME))
    vacated_id_count = corrections.count_vacated_ids(warehouse)
    return compare_layers(
        incremental.expected_facts(warehouse), *stored_dfs, vacated_id_count
    )


def member_usage(
    facts_df: DataFrame,
    vendors_df: DataFrame,
    payments_df: DataFrame,
    zones_df: DataFrame,
) -> DataFrame:
    """Return the fact count and date range of every defined or referenced ID, per code column.

    This shows dimension members that are no longer used and when each unknown code first appeared.
    """
    dimensions = {
        "vendor_id": vendors_df.select("vendor_id", "vendor_name"),
        "payment_id": payments_df.select("payment_id", "payment_description"),
        **{
            column: zones_df.select("location_id", "zone_name")
            for column in silver.ZONE_COLUMNS
        },
    }
    keys = ["column_name", "member_id"]
    members_df = (
        union_by_name(
            df.toDF("member_id", "label").withColumn("column_name", F.lit(column))
            for column, df in dimensions.items()
        )
        .filter(F.col("member_id").isNotNull())
        .groupBy(keys)
        .agg(F.min("label").alias("label"), F.lit(True).alias("is_listed"))
    )
    usage_df = (
        facts_df.unpivot("datetime_id", list(dimensions), *keys)
        .groupBy(keys)
        .agg(
            F.count("*").alias("facts"),
            key_date(F.min("datetime_id")).alias("first_date"),
            key_date(F.max("datetime_id")).alias("last_date"),
        )
    )
    return members_df.join(usage_df, keys, "full").fillna(
        {"is_listed": False, "facts": 0}
    )


def _signed_log2_bucket(amount: Column) -> Column:
    """Return the signed log2 bucket of an amount. NaN and infinities get their own buckets.

    The offset is slightly above 1 so that no integer amount falls exactly on a bucket boundary.
    """
    exponent = F.floor(F.log2(F.abs(amount) + 1.001))
    bucket = F.when(amount < 0, -1 - exponent).otherwise(exponent)
    return F.when(is_finite(amount), bucket).otherwise(amount)


def monthly_drift(raw_df: DataFrame) -> DataFrame:
    """Measure the distribution drift of each main column from one ``file_month`` to the next.

    ``drift`` is the total variation distance, from 0 to 1, over categorical codes or log2 buckets.
    It reveals layout or unit changes even when every individual value looks valid.
    """
    bins = {name: F.col(name).cast("double") for name in _CATEGORICAL_COLUMNS}
    bins |= {name: _signed_log2_bucket(F.col(name)) for name in _NUMERIC_COLUMNS}
    month = F.col("file_month")
    share = F.col("count") / F.sum("count").over(
        Window.partitionBy(month, "column_name")
    )
    # Emit each share for its own month and negated for the next, so summing gives the difference.
    signed_shares = F.array(
        F.struct(month.alias("file_month"), F.col("share").alias("share")),
        F.struct(
            F.add_months(month, 1).alias("file_month"), (-F.col("share")).alias("share")
        ),
    )
    return (
        silver.cast_raw_rows(raw_df, ZONE_LAYOUT, keep=["file_month"])
        .withColumns(bins)
        .unpivot("file_month", list(bins), "column_name", "bin")
        .groupBy(month, "column_name", "bin")
        .count()
        .withColumn("share", share)
        .select("column_name", "bin", F.inline(signed_shares))
        .groupBy(month, "column_name", "bin")
        .agg(
            F.sum("share").alias("moved"),
            F.min("share").alias("low"),
            F.max("share").alias("top"),
        )
        .groupBy(month, "column_name")
        .agg(
            (F.sum(F.abs("moved")) / 2).alias("drift"),
            ((F.min("low") < 0) & (F.max("top") > 0)).alias("has_both_months"),
        )
        .filter("has_both_months")
        .select(
            month,
            "column_name",
            "drift",
            (F.round("drift", 9) > DRIFT_ALERT_THRESHOLD).alias("alert"),
        )
    )
