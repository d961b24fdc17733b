"""Data quality check suites for each warehouse table."""

from __future__ import annotations

from collections.abc import Iterable
from typing import TypeVar

from tripmart import codes
from tripmart.plans import tables
from tripmart.plans.gold import FACT_COLUMNS
from tripmart.plans.silver import DEFAULT_RULES, TIME_COLUMNS, ZONE_COLUMNS
from tripmart.quality.checks import (
    AcceptedValues,
    Check,
    InRange,
    NotNull,
    Relationship,
    Unique,
)

CheckType = TypeVar("CheckType", bound=Check)

VENDOR_IDS = tuple(vendor[0] for vendor in codes.VENDORS)
PAYMENT_IDS = tuple(payment[0] for payment in codes.PAYMENTS)
PASSENGER_COUNTS = (1, 2, 3, 4, 5, 6)
YEARS = (2016, 2017, 2018, 2019)
BOROUGHS = (*codes.BOROUGH_REGIONS, codes.UNKNOWN_BOROUGH)
REGIONS = (*dict.fromkeys(codes.BOROUGH_REGIONS.values()), codes.UNKNOWN_REGION)

_SILVER = tables.SILVER.name
_UNIFIED = tables.UNIFIED.name
_FACT = tables.FACT.name
_MINUTES = tables.DIM_DATETIME.name
_ZONES = tables.DIM_LOCATION.name
_VENDORS = tables.DIM_VENDOR.name
_PAYMENTS = tables.DIM_PAYMENT.name


def _not_null_checks(model: str, *columns: str) -> list[NotNull]:
    return [NotNull(model, column) for column in columns]


SILVER_CHECKS = (
    *_not_null_checks(_SILVER, "trip_id", *TIME_COLUMNS, *ZONE_COLUMNS),
    Unique(_SILVER, "trip_id", severity="warn"),
    AcceptedValues(_SILVER, "vendor_id", VENDOR_IDS),
    AcceptedValues(_SILVER, "passenger_count", PASSENGER_COUNTS),
    AcceptedValues(_SILVER, "payment_type", PAYMENT_IDS),
)

UNIFIED_CHECKS = (
    *_not_null_checks(_UNIFIED, "trip_id", "vendor_id", *TIME_COLUMNS, *ZONE_COLUMNS),
    Unique(_UNIFIED, "trip_id"),
    AcceptedValues(_UNIFIED, "vendor_id", (1, 2)),
    AcceptedValues(_UNIFIED, "passenger_count", PASSENGER_COUNTS),
    AcceptedValues(_UNIFIED, "payment_type", (1, 2, 3, 4, 5)),
)

DIMENSION_CHECKS = (
    *_not_null_checks(
        _MINUTES, "datetime_id", "pickup_datetime", "year", "quarter", "hour"
    ),
    *_not_null_checks(_MINUTES, "is_weekend", "is_rush_hour"),
    Unique(_MINUTES, "datetime_id"),
    AcceptedValues(_MINUTES, "year", YEARS),
    AcceptedValues(_MINUTES, "quarter", (1, 2, 3, 4)),
    AcceptedValues(_MINUTES, "hour", tuple(range(24))),
    *_not_null_checks(_VENDORS, "vendor_id", "vendor_name"),
    Unique(_VENDORS, "vendor_id"),
    AcceptedValues(_VENDORS, "vendor_id", VENDOR_IDS),
    *_not_null_checks(_PAYMENTS, "payment_id", "generates_tip"),
    Unique(_PAYMENTS, "payment_id"),
    AcceptedValues(_PAYMENTS, "payment_id", PAYMENT_IDS),
    AcceptedValues(_PAYMENTS, "generates_tip", (True, False)),
    *_not_null_checks(_ZONES, "location_id", "zone_name", "borough", "region_group"),
    Unique(_ZONES, "location_id"),
    AcceptedValues(_ZONES, "borough", BOROUGHS),
    AcceptedValues(_ZONES, "region_group", REGIONS),
)

FACT_CHECKS = (
    *_not_null_checks(
        _FACT, *(name for name in FACT_COLUMNS if name != "congestion_surcharge")
    ),
    Unique(_FACT, "fact_id"),
    AcceptedValues(_FACT, "passenger_count", PASSENGER_COUNTS),
    AcceptedValues(_FACT, "year", YEARS),
    Relationship(_FACT, "datetime_id", _MINUTES, "datetime_id", severity="warn"),
    Relationship(_FACT, "vendor_id", _VENDORS, "vendor_id"),
    Relationship(_FACT, "payment_id", _PAYMENTS, "payment_id"),
    *(
        Relationship(_FACT, key, _ZONES, "location_id", severity="warn")
        for key in ZONE_COLUMNS
    ),
)

# Expected ranges for the fact measures. These only warn and are not part of the quality gate.
MEASURE_CHECKS = tuple(
    InRange(_FACT, column, low, high, severity="warn")
    for column, low, high in (
        ("trip_distance", 0.01, DEFAULT_RULES.max_distance),
        ("trip_duration_min", 0.01, 24 * 60),
        ("tip_amount", 0, DEFAULT_RULES.max_total),
        ("total_amount", 0, DEFAULT_RULES.max_total),
        ("congestion_surcharge", 0, DEFAULT_RULES.max_total),
    )
)

STAR_SCHEMA_CHECKS = (*SILVER_CHECKS, *DIMENSION_CHECKS, *FACT_CHECKS)
ALL_CHECKS = (*STAR_SCHEMA_CHECKS, *UNIFIED_CHECKS)


def get_declared_checks(
    check_cls: type[CheckType], models: Iterable[str]
) -> list[CheckType]:
    """Return the declared checks of the given type for the named tables."""
    models = set(models)
    return [
        check
        for check in ALL_CHECKS
        if isinstance(check, check_cls) and check.model in models
    ]
