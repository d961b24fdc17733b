"""Declarative data quality checks and their evaluation.

Each check can return its violations. ``quality_report`` counts them for a whole suite.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripmart.functions.values import any_of, first_matching_label
from tripmart.operators.columns import union_by_name
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import checkpoint_dataframe, materialize

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data quality check on one column of the table named by ``model``."""

    kind: ClassVar[str]
    # Whether failures are counted per invalid row (True) or per distinct invalid value (False).
    counts_rows: ClassVar[bool]
    model: str
    column: str
    _: KW_ONLY
    severity: Literal["error", "warn"] = "error"

    @abstractmethod
    def offenders(self, models: Models) -> DataFrame:
        """Return each invalid ``value`` with its number of ``occurrences``."""

    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure, or an empty DataFrame if the check passes."""
        return self.offenders(models)


class RowCheck(Check):
    """A check that is evaluated on each row independently."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that violate the check."""

    def offenders(self, models: Models) -> DataFrame:
        return _count_occurrences(
            models[self.model].filter(self.offends()), self.column
        )

    def violations(self, models: Models) -> DataFrame:
        invalid_df = models[self.model].filter(self.offends())
        return invalid_df if self.counts_rows else self.offenders(models)


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Fails once for each row in which the column is null."""

    kind, counts_rows = "not_null", True

    def offends(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Fails once for each distinct value not in ``values``. Nulls pass."""

    kind, counts_rows = "accepted_values", False
    values: tuple

    def offends(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class InRange(RowCheck):
    """Fails once for each row outside the inclusive bounds. NaN always fails; nulls pass."""

    kind, counts_rows = "in_range", True
    low: float
    high: float

    def offends(self) -> Column:
        return ~F.col(self.column).between(self.low, self.high)


@dataclass(frozen=True)
class Unique(Check):
    """Fails once for each value that occurs more than once. Nulls pass."""

    kind, counts_rows = "unique", False

    def offenders(self, models: Models) -> DataFrame:
        non_null_df = models[self.model].filter(F.isnotnull(self.column))
        return _count_occurrences(non_null_df, self.column).filter(
            F.col("occurrences") > 1
        )


@dataclass(frozen=True)
class Relationship(Check):
    """Fails once for each row whose foreign key is missing from the parent table. Nulls pass."""

    kind, counts_rows = "relationships", True
    parent: str
    parent_column: str

    def offenders(self, models: Models) -> DataFrame:
        """Return orphaned keys and their counts, aggregating before the join to avoid skew."""
        non_null_df = models[self.model].filter(F.isnotnull(self.column))
        parent_df = models[self.parent].select(F.col(self.parent_column).alias("value"))
        return _count_occurrences(non_null_df, self.column).join(
            parent_df, "value", "left_anti"
        )

    def violations(self, models: Models) -> DataFrame:
        df = models[self.model]
        orphaned_keys_df = self.offenders(models).select(
            F.col("value").alias(self.column)
        )
        return df.join(materialize(orphaned_keys_df), self.column, "left_semi").select(
            df.columns
        )


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("occurrences")
    )


def _find_row_violations(df: DataFrame, checks: Mapping[int, RowCheck]) -> DataFrame:
    """Count the invalid values for all row-level checks on one table in a single scan.

    The filter is pushed down, so file statistics can be used to skip data with no violations.
    """
    violation_structs = [
        F.struct(
            F.when(check.offends(), index).alias("number"),
            F.when(check.offends(), F.col(check.column).cast("string")).alias("value"),
        )
        for index, check in checks.items()
    ]
    return (
        df.filter(any_of(check.offends() for check in checks.values()))
        .select(F.inline(F.array(*violation_structs)))
        .filter(F.col("number").isNotNull())
        .groupBy("number", "value")
        .agg(F.count("*").alias("occurrences"))
    )


def _find_relationship_violations(
    models: Models, checks: Mapping[int, Relationship]
) -> DataFrame:
    """Count the orphaned keys for all relationship checks on one table, scanning it once."""
    (model,) = {check.model for check in checks.values()}
    key_structs = [
        F.struct(F.lit(index).alias("number"), F.col(check.column).alias("value"))
        for index, check in checks.items()
    ]
    keys_df = (
        models[model]
        .select(F.inline(F.array(*key_structs)))
        .filter(F.col("value").isNotNull())
    )
    parent_keys_df = union_by_name(
        models[check.parent]
        .select(F.lit(index), check.parent_column)
        .toDF("number", "value")
        for index, check in checks.items()
    )
    key_counts_df = keys_df.groupBy("number", "value").agg(
        F.count("*").alias("occurrences")
    )
    # Force a sort-merge join: by file size, Spark would broadcast a multi-million-row time dimension.
    return key_counts_df.join(
        parent_keys_df.hint("merge"), ["number", "value"], "left_anti"
    )


def _findings(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return each invalid ``value`` as a string with its ``occurrences``, per check ``number``."""
    dfs, row_checks, relationships = [], defaultdict(dict), defaultdict(dict)
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_checks[check.model][index] = check
        elif isinstance(check, Relationship):
            # Keys share a scan if their types fit one column: all integral, or all identical.
            dtype = models[check.model].select(check.column).schema[0].dataType
            relationships[check.model, isinstance(dtype, IntegralType) or dtype][
                index
            ] = check
        else:
            dfs.append(check.offenders(models).withColumn("number", F.lit(index)))
    dfs += [
        _find_row_violations(models[model], group)
        for model, group in row_checks.items()
    ]
    dfs += [
        _find_relationship_violations(models, group) for group in relationships.values()
    ]
    return union_by_name(
        df.withColumn("value", F.col("value").cast("string")) for df in dfs
    )


def _check_metadata(models: Models, checks: Sequence[Check]) -> DataFrame:
    return inline_table(
        next(iter(models.values())).sparkSession,
        [
            (index, c.model, c.column, c.kind, c.severity)
            for index, c in enumerate(checks)
        ],
        "number int, model string, column_name string, check_name string, severity string",
    )


def quality_report(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` and a ``status`` of pass, warn or fail.

    The whole suite runs as a single query, and a failing check never blocks the others.
    """
    totals_df = (
        _findings(models, checks)
        .groupBy("number")
        .agg(F.sum("occurrences").alias("rows"), F.count("*").alias("values"))
    )
    counts_rows = F.col("check_name").isin(
        {check.kind for check in checks if check.counts_rows}
    )
    failures = F.when(counts_rows, F.col("rows")).otherwise(F.col("values"))
    status = first_matching_label(
        {"pass": F.col("failures") == 0, "warn": F.col("severity") == "warn"},
        default="fail",
    )
    return (
        _check_metadata(models, checks)
        .join(totals_df, "number", "left")
        .withColumn("failures", F.coalesce(failures, F.lit(0)))
        .withColumn("status", status)
        .drop("number", "rows", "values")
    )


def find_null_violations(df: DataFrame, checks: Sequence[NotNull]) -> DataFrame:
    """Return each invalid row once per checked column that is null, named in ``column_name``."""
    null_columns = F.array(*(F.when(check.offends(), check.column) for check in checks))
    invalid_df = df.filter(any_of(check.offends() for check in checks))
    return invalid_df.withColumn(
        "column_name", F.explode(F.array_compact(null_columns))
    )


def find_invalid_values(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return each invalid ``value`` as a string with its ``occurrences``, by model and column."""
    violations_df = _findings(models, checks).join(
        _check_metadata(models, checks), "number"
    )
    return violations_df.select("model", "column_name", "value", "occurrences")


def find_orphaned_keys(
    models: Models, checks: Sequence[Relationship], id_column: str
) -> DataFrame:
    """Return the row ID and column of each orphaned key. Expects integer keys from one table."""
    (model,) = {check.model for check in checks}
    orphaned_keys_df = _find_relationship_violations(models, dict(enumerate(checks)))
    missing_ids_df = orphaned_keys_df.join(
        _check_metadata(models, checks), "number"
    ).select(
        "number",
        F.col("value").cast("long").alias("missing_id"),
        "column_name",
        "severity",
    )
    foreign_keys = F.array(*(F.col(check.column).cast("long") for check in checks))
    return (
        models[model]
        .select(id_column, F.posexplode(foreign_keys).alias("number", "missing_id"))
        .join(
            broadcast_if_small(checkpoint_dataframe(missing_ids_df)),
            ["number", "missing_id"],
        )
        .select(id_column, "column_name", "missing_id", "severity")
    )
