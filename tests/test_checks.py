"""Tests for data quality check failure counts and quality gate results."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.comparison import collect_rows
from tests.samples import NAN
from tripmart.quality import suites
from tripmart.quality.checks import (
    AcceptedValues,
    InRange,
    NotNull,
    Relationship,
    Unique,
    quality_report,
)
from tripmart.quality.gate import GateResult, QualityGateFailed
from tripmart.sources.inline import inline_table

EXPECTED_FAILURE_COUNTS = {
    NotNull("child", "code"): 2,
    Unique("child", "code"): 1,
    AcceptedValues("child", "code", (1, 2)): 2,
    InRange("child", "size", 0, 10, severity="warn"): 3,
    Relationship("child", "code", "parent", "id", severity="warn"): 4,
    AcceptedValues("parent", "id", (1,)): 0,
}


@pytest.fixture
def models(spark):
    child_rows = [
        (1, 0.0),
        (7, 10.0),
        (7, 11.0),
        (7, 11.0),
        (8, NAN),
        (None, None),
        (None, 5.0),
    ]
    return {
        "child": inline_table(spark, child_rows, "code int, size double"),
        "parent": inline_table(spark, [(1,), (1,), (None,)], "id int"),
    }


def test_report_counts_match_check_violations(models):
    assert {
        check: check.violations(models).count() for check in EXPECTED_FAILURE_COUNTS
    } == EXPECTED_FAILURE_COUNTS
    assert sorted(
        collect_rows(quality_report(models, list(EXPECTED_FAILURE_COUNTS)))
    ) == [
        ("child", "code", "accepted_values", "error", 2, "fail"),
        ("child", "code", "not_null", "error", 2, "fail"),
        ("child", "code", "relationships", "warn", 4, "warn"),
        ("child", "code", "unique", "error", 1, "fail"),
        ("child", "size", "in_range", "warn", 3, "warn"),
        ("parent", "id", "accepted_values", "error", 0, "pass"),
    ]


def test_empty_tables_pass_all_checks(models):
    empty_models = {name: df.limit(0) for name, df in models.items()}
    assert (
        collect_rows(
            quality_report(empty_models, list(EXPECTED_FAILURE_COUNTS)).select("status")
        )
        == [("pass",)] * 6
    )


def test_quality_gate_fails_on_errors_but_not_on_warnings(models):
    warn_checks = [
        check for check in EXPECTED_FAILURE_COUNTS if check.severity == "warn"
    ]
    warn_result = GateResult(quality_report(models, warn_checks))
    warn_result.raise_on_errors()
    assert ("all", 2, 0, 2, 0, 7, "warn") in collect_rows(warn_result.summary())
    with pytest.raises(QualityGateFailed, match="child.code: not_null fails 2 times"):
        GateResult(
            quality_report(models, list(EXPECTED_FAILURE_COUNTS))
        ).raise_on_errors()


def test_suites_have_expected_check_counts():
    counts_by_kind = Counter(check.kind for check in suites.STAR_SCHEMA_CHECKS)
    assert counts_by_kind == {
        "not_null": 32,
        "unique": 6,
        "accepted_values": 13,
        "relationships": 5,
    }
    assert sum(check.severity == "warn" for check in suites.STAR_SCHEMA_CHECKS) == 4
    assert len(suites.UNIFIED_CHECKS) == 10
