"""Publish the facts that pass validation and quarantine the rest with their failure reasons."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.values import any_of
from tripmart.plans import gold, tables
from tripmart.plans.silver import ZONE_COLUMNS
from tripmart.quality.checks import quality_report
from tripmart.quality.gate import GateResult
from tripmart.quality.suites import FACT_CHECKS, PAYMENT_IDS, VENDOR_IDS
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.sources.warehouse import Table, Warehouse

PUBLISHED_FACTS = replace(tables.FACT, name="published_fact_trips")
QUARANTINED_FACTS = Table("gold", "held_fact_trips", gather=True)


def validate_facts(trips_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Build facts from stored silver trips, adding ``failed_columns`` and a ``warned`` flag.

    Null zones are checked in silver because the fact table's default value would mask them.
    A zone that is missing from the lookup only produces a warning.
    """
    violations = {
        "vendor_id": ~F.col("vendor_id").isin(*VENDOR_IDS),
        "payment_id": ~F.col("payment_type").isin(*PAYMENT_IDS),
        **{column: F.isnull(column) for column in ZONE_COLUMNS},
    }
    failed_columns = F.concat_ws(
        ",", *(F.when(violations[c], c) for c in sorted(violations))
    )
    flagged_df = trips_df.withColumn(
        "failed_columns", F.nullif(failed_columns, F.lit(""))
    )
    facts_df = gold.fact_trips(flagged_df, stored=True, keep=["failed_columns"])
    known_zones_df = zones_df.select("location_id", F.lit(True)).distinct()
    for column in ZONE_COLUMNS:
        facts_df = facts_df.join(
            known_zones_df.toDF(column, f"{column}_listed"), column, "left"
        )
    has_unknown_zone = any_of(F.isnull(f"{column}_listed") for column in ZONE_COLUMNS)
    return facts_df.select(
        *gold.FACT_COLUMNS, "failed_columns", has_unknown_zone.alias("warned")
    )


def publish_checked_facts(warehouse: Warehouse) -> None:
    """Overwrite the quarantine table, then the published table if the remaining facts pass checks.

    Raises ``QualityGateFailed`` if a check fails, leaving the published table unchanged.
    """
    models = {table.name: warehouse.read(table) for table in tables.DIMENSIONS}
    with scratch_scope():
        facts_df = validate_facts(
            warehouse.read(tables.SILVER), models[tables.DIM_LOCATION.name]
        )
        facts_df, is_quarantined = (
            materialize(facts_df),
            F.col("failed_columns").isNotNull(),
        )
        warehouse.replace(QUARANTINED_FACTS, facts_df.filter(is_quarantined))
        valid_df = facts_df.filter(~is_quarantined).drop("failed_columns")
        report_df = quality_report(models | {tables.FACT.name: valid_df}, FACT_CHECKS)
        GateResult(report_df).raise_on_errors()
        warehouse.replace(PUBLISHED_FACTS, valid_df)
