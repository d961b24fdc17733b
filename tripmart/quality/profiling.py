"""Profile the raw data before any cleaning rules are applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.cleaning import normalize_payment, normalize_payment_text
from tripmart.functions.csv_text import field_count, is_blank
from tripmart.functions.parsing import parse_as
from tripmart.functions.values import first_matching_label, recode
from tripmart.layouts import Field, Layout
from tripmart.session import bounded_grouping
from tripmart.sources import landing
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import materialize


def _with_column_names(
    df: DataFrame, columns: Sequence[str], count_columns: list[str]
) -> DataFrame:
    """Map the column index ``place`` to ``column_name``. Counts are 0 for an empty table."""
    names_df = inline_table(
        df.sparkSession, enumerate(columns), "place int, column_name string"
    )
    return names_df.join(df, "place", "left").drop("place").fillna(0, count_columns)


def profile_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null count, exact distinct count, maximum length and mode of each string column.

    All statistics are derived from value counts computed in a single scan. The result is
    materialized eagerly, with per-task memory bounded regardless of table size.
    """
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rank"), value, count))
    )
    profile_df = (
        raw.select(F.posexplode(F.array(*columns)).alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            most_frequent["count"].alias("top_count"),
        )
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    with bounded_grouping(raw.sparkSession, raw.count() * len(columns)):
        return materialize(_with_column_names(profile_df, columns, count_columns))


def typing_failures(raw: DataFrame, layout: Layout) -> DataFrame:
    """Count the values that fail strict parsing per typed field, with the minimum as an example."""

    def check_field(field: Field) -> Column:
        raw_value = F.col(field.raw_name)
        invalid_value = F.when(parse_as(raw_value, field.data_type).isNull(), raw_value)
        return F.struct(
            raw_value.isNotNull().alias("is_filled"), invalid_value.alias("bad_text")
        )

    results = F.posexplode(F.array(*map(check_field, layout.typed_fields))).alias(
        "place", "verdict"
    )
    stats_df = (
        raw.select(results)
        .groupBy("place", "verdict.is_filled", "verdict.bad_text")
        .count()
        .groupBy("place")
        .agg(
            F.sum(F.when(F.col("is_filled"), F.col("count"))).alias("filled"),
            F.sum(F.when(F.isnotnull("bad_text"), F.col("count"))).alias("unreadable"),
            F.min("bad_text").alias("first_unreadable"),
        )
    )
    columns = [field.raw_name for field in layout.typed_fields]
    report_df = _with_column_names(stats_df, columns, ["filled", "unreadable"])
    return report_df.withColumn("strict_ok", F.col("unreadable") == 0)


def payment_spellings(raw_gps_df: DataFrame) -> DataFrame:
    """Summarize GPS-layout payment strings with their mapped IDs and IDs implied by shorthands."""
    spellings_df = raw_gps_df.groupBy("payment_type").agg(
        F.count("*").alias("records"),
        F.min("file_month").alias("first_month"),
        F.max("file_month").alias("last_month"),
    )
    payment_text = F.col("payment_text")
    return (
        spellings_df.withColumn(
            "payment_text",
            F.coalesce(normalize_payment_text(F.col("payment_type")), F.lit("")),
        )
        .groupBy(payment_text)
        .agg(
            F.sum("records").alias("records"),
            F.count("payment_type").alias("spellings"),
            normalize_payment(payment_text).alias("mapped_id"),
            recode(payment_text, codes.PAYMENT_SHORTHANDS).alias("missed_id"),
            F.min("first_month").alias("first_month"),
            F.max("last_month").alias("last_month"),
        )
    )


def find_malformed_lines(
    spark: SparkSession, landing_dir: str, chunk_bytes: int = landing.CHUNK_BYTES
) -> DataFrame:
    """Return lines that a permissive read pads, truncates or mistakes for data, with line numbers."""
    line = F.col("line_text")
    header = F.col("header_line")
    headers_df = materialize(
        landing.summarize_files(spark, landing_dir).select(
            "file_name", header, field_count(header).alias("header_fields")
        )
    )
    actual_count = F.col("field_count")
    expected_count = F.col("header_fields")
    reason = first_matching_label(
        {
            None: is_blank(line),
            "repeated_header": line == header,
            "too_few_fields": actual_count < expected_count,
            "too_many_fields": actual_count > expected_count,
        }
    )
    lines_df = (
        landing.read_lines(spark, landing_dir, chunk_bytes)
        .join(headers_df, "file_name")
        .withColumn("field_count", field_count(line))
        .withColumn("reason", reason)
    )
    violation = F.when(
        F.col("reason").isNotNull(), F.struct("reason", actual_count, line)
    )
    malformed_df = landing.find_line_numbers(lines_df, violation).filter(
        F.col("line_number") > 1
    )
    return malformed_df.select("file_name", "line_number", "finding.*")
