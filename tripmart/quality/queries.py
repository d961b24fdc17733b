"""Run checks and audits on a dataset directory, building the required tables in scratch space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.layouts import GPS_LAYOUT, ZONE_LAYOUT, Layout
from tripmart.operators.columns import union_by_name
from tripmart.plans import gold, refresh, silver, tables
from tripmart.plans.queries import (
    silver_late_upsert,
    build_silver_warehouse,
    build_star_schema_warehouse,
)
from tripmart.quality import (
    audits,
    checks,
    profiling,
    publishing,
    reconciliation,
    suites,
)
from tripmart.quality.gate import run_checks, run_quality_gate
from tripmart.sources.dataset import Dataset


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the stored silver table."""
    return run_checks(
        build_silver_warehouse(Dataset(spark, data_dir)), suites.SILVER_CHECKS
    )


def unified_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the stored table that unifies both layouts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    refresh.build_unified(warehouse, dataset.gps_trips(), dataset.zone_trips())
    return run_checks(warehouse, suites.UNIFIED_CHECKS)


def dimension_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the four stored dimensions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.new_warehouse()
    accepted_df = silver.accepted_rows(dataset.zone_trips())
    refresh.build_dimensions(warehouse, accepted_df, dataset.zone_lookup())
    return run_checks(warehouse, suites.DIMENSION_CHECKS)


def fact_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the check results for the stored fact table, including its foreign keys."""
    return run_checks(
        build_star_schema_warehouse(Dataset(spark, data_dir)), suites.FACT_CHECKS
    )


def warehouse_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize checks per star schema table and write the details to ``gold.quality_results``."""
    return run_quality_gate(
        build_star_schema_warehouse(Dataset(spark, data_dir))
    ).summary()


def fact_measure_bounds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts with a distance, duration or amount outside its expected range."""
    facts_df = gold.unnumbered_facts(
        silver.clean_trips(Dataset(spark, data_dir).zone_trips())
    )
    return checks.quality_report({tables.FACT.name: facts_df}, suites.MEASURE_CHECKS)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored silver, fact and time dimension tables by year."""
    return reconciliation.reconcile(
        build_star_schema_warehouse(Dataset(spark, data_dir))
    )


def dimension_member_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts for every vendor, payment type and zone in the dimensions or fact table."""
    dataset = Dataset(spark, data_dir)
    facts_df = gold.unnumbered_facts(
        silver.clean_trips(dataset.zone_trips(), itemized=False)
    )
    zones_df = gold.dim_location(dataset.zone_lookup())
    vendors_df = gold.dim_vendor(spark)
    payments_df = gold.dim_payment(spark)
    return reconciliation.member_usage(facts_df, vendors_df, payments_df, zones_df)


def monthly_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for the main raw columns."""
    return reconciliation.monthly_drift(Dataset(spark, data_dir).zone_trips())


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per silver trip and required column that is null."""
    trips_df = silver.clean_trips(Dataset(spark, data_dir).zone_trips(), itemized=False)
    nulls_df = checks.find_null_violations(
        trips_df, suites.get_declared_checks(checks.NotNull, [tables.SILVER.name])
    )
    return nulls_df.select(
        "trip_id", "column_name", "vendor_id", "pickup_datetime", "total_amount"
    )


def _unfiltered_models(dataset: Dataset) -> dict[str, DataFrame]:
    """Return the two tables that do not deduplicate their input."""
    return {
        tables.UNIFIED.name: silver.unified_trips(
            dataset.gps_trips(), dataset.zone_trips()
        ),
        tables.DIM_LOCATION.name: gold.dim_location(dataset.zone_lookup()),
    }


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in tables whose build does not guarantee uniqueness."""
    models = _unfiltered_models(Dataset(spark, data_dir))
    duplicates_df = checks.find_invalid_values(
        models, suites.get_declared_checks(checks.Unique, models)
    )
    return duplicates_df.withColumnRenamed("value", "repeated_value")


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes and labels that are not accepted values, with their occurrence counts."""
    dataset = Dataset(spark, data_dir)
    models = _unfiltered_models(dataset)
    models[tables.SILVER.name] = silver.clean_trips(
        dataset.zone_trips(), itemized=False
    )
    invalid_df = checks.find_invalid_values(
        models, suites.get_declared_checks(checks.AcceptedValues, models)
    )
    return invalid_df.withColumnRenamed("value", "bad_value")


def orphan_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fact and foreign key that has no match in its dimension."""
    warehouse = build_star_schema_warehouse(Dataset(spark, data_dir))
    models = {
        table.name: warehouse.read(table) for table in (tables.FACT, *tables.DIMENSIONS)
    }
    return checks.find_orphaned_keys(
        models, suites.get_declared_checks(checks.Relationship, models), "fact_id"
    )


def _for_both_layouts(
    dataset: Dataset, build_report: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    reports = {
        "gps_trips": build_report(dataset.gps_trips(), GPS_LAYOUT),
        "zone_trips": build_report(dataset.zone_trips(), ZONE_LAYOUT),
    }
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*") for name, df in reports.items()
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count, maximum length and mode of each raw string column."""
    return _for_both_layouts(
        Dataset(spark, data_dir),
        lambda raw_df, layout: profiling.profile_columns(raw_df, layout.raw_names),
    )


def strict_typing_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail strict parsing in each typed raw column."""
    return _for_both_layouts(Dataset(spark, data_dir), profiling.typing_failures)


def payment_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize GPS-layout payment strings, including those that the standard mapping misses."""
    return profiling.payment_spellings(Dataset(spark, data_dir).table("gps_trips"))


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the CSV lines that repeat the header or have the wrong field count."""
    dataset = Dataset(spark, data_dir)
    malformed_df = profiling.find_malformed_lines(spark, dataset.landing_folder())
    return dataset.new_warehouse().replace(tables.MALFORMED_LINES, malformed_df)


def rejected_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the raw rows that silver rejects, with their rejection reasons."""
    dataset = Dataset(spark, data_dir)
    rejected_df = audits.rejected_rows(dataset.zone_trips())
    return dataset.new_warehouse().replace(tables.REJECTED_TRIPS, rejected_df)


def cleansing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected, duplicate and retained raw rows per delivery month."""
    return audits.row_funnel(Dataset(spark, data_dir).zone_trips())


def duplicate_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact duplicates, conflicting versions and key collisions deduplication merges."""
    return audits.find_duplicate_trips(Dataset(spark, data_dir).zone_trips())


def fare_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver trips whose total does not equal the sum of their charges."""
    return audits.find_unbalanced_totals(
        silver.clean_trips(Dataset(spark, data_dir).zone_trips())
    )


def fact_default_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing fact values that were filled with defaults, per year and vendor."""
    return audits.default_usage(
        silver.clean_trips(Dataset(spark, data_dir).zone_trips())
    )


def late_row_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in months between pickup and first delivery for each month's trips."""
    dataset = Dataset(spark, data_dir)
    return audits.delivery_lag(
        dataset.zone_trips().unionByName(dataset.late_zone_trips())
    )


def double_counted_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides that have multiple trip IDs after late-arriving data is upserted."""
    return audits.find_double_counted_rides(silver_late_upsert(spark, data_dir))


def checked_fact_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid facts, quarantine the rest, and return the union of both tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_silver_warehouse(dataset)
    refresh.build_dimensions(
        warehouse, warehouse.read(tables.SILVER), dataset.zone_lookup()
    )
    publishing.publish_checked_facts(warehouse)
    outputs = {
        "published": publishing.PUBLISHED_FACTS,
        "held": publishing.QUARANTINED_FACTS,
    }
    combined_df = union_by_name(
        warehouse.read(table).withColumn("status", F.lit(name))
        for name, table in outputs.items()
    )
    return combined_df.select(*gold.FACT_COLUMNS, "status", "failed_columns", "warned")
