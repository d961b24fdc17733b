"""Run checks on warehouse tables and summarize them in a result that a scheduler can act on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.values import first_matching_label
from tripmart.plans import tables
from tripmart.quality.checks import Check, Models, Relationship, quality_report
from tripmart.quality.suites import STAR_SCHEMA_CHECKS
from tripmart.session import bounded_grouping
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.sources.warehouse import Table, Warehouse

CHECK_RESULTS = Table("gold", "quality_results", gather=True)
_STATUS_COUNTS = {"passed": "pass", "warned": "warn", "failed": "fail"}


class QualityGateFailed(RuntimeError):
    """Raised when at least one check of severity ``error`` fails."""


@dataclass(frozen=True)
class GateResult:
    """The result of a check suite. ``results`` is the stored report with one row per check."""

    results: DataFrame

    def summary(self) -> DataFrame:
        """Return check counts and a ``verdict`` per table, plus a total under the model ``all``."""
        status_counts = [
            F.count_if(F.col("status") == status).cast("int").alias(name)
            for name, status in _STATUS_COUNTS.items()
        ]
        verdict = first_matching_label(
            {"fail": F.col("failed") > 0, "warn": F.col("warned") > 0}, "pass"
        )
        return (
            self.results.rollup("model")
            .agg(
                F.count("*").cast("int").alias("checks"),
                *status_counts,
                F.sum("failures").alias("failures"),
            )
            .withColumns(
                {"model": F.coalesce("model", F.lit("all")), "verdict": verdict}
            )
        )

    def errors(self) -> list[str]:
        """Return an error message for each failed check, excluding warnings."""
        return sorted(
            f"{row.model}.{row.column_name}: {row.check_name} fails {row.failures} times"
            for row in self.results.filter(F.col("status") == "fail").collect()
        )

    def raise_on_errors(self) -> None:
        if errors := self.errors():
            raise QualityGateFailed("\n".join(errors))


def _load_models(warehouse: Warehouse, checks: Sequence[Check]) -> Models:
    table_names = {check.model for check in checks}
    table_names |= {check.parent for check in checks if isinstance(check, Relationship)}
    all_tables = (*tables.BRONZE.values(), tables.UNIFIED, *tables.STAR_SCHEMA)
    return {
        table.name: warehouse.read(table)
        for table in all_tables
        if table.name in table_names
    }


def check_warehouse(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Build the quality report for the warehouse tables referenced by the checks."""
    return quality_report(_load_models(warehouse, checks), checks)


def run_checks(warehouse: Warehouse, checks: Sequence[Check]) -> DataFrame:
    """Materialize ``check_warehouse`` with per-task memory bounded regardless of table size."""
    max_row_count = max(df.count() for df in _load_models(warehouse, checks).values())
    with bounded_grouping(warehouse.spark, max_row_count):
        return materialize(check_warehouse(warehouse, checks))


def run_quality_gate(
    warehouse: Warehouse, checks: Sequence[Check] = STAR_SCHEMA_CHECKS
) -> GateResult:
    """Run each check once and write the per-check results. The checked tables are not modified."""
    with scratch_scope():
        return GateResult(
            warehouse.replace(CHECK_RESULTS, run_checks(warehouse, checks))
        )
