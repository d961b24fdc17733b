"""General-purpose column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Above this magnitude, a double loses cent precision.
_EXACT_AMOUNT_LIMIT = 2**53 / 100


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def first_matching_label(
    conditions: Mapping[object, Column], default: object = None
) -> Column:
    """Return the key of the first true condition, or ``default`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def recode(
    value: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up a value in a small mapping, returning ``default`` if it is null or unmapped."""
    sources_by_target: dict[object, list[object]] = {}
    for source, target in mapping.items():
        sources_by_target.setdefault(target, []).append(source)
    return first_matching_label(
        {target: value.isin(sources) for target, sources in sources_by_target.items()},
        default,
    )


def is_finite(number: Column) -> Column:
    """Return whether a number is finite, or null if it is null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` casts to double and loses precision on large values."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Perform exact ceiling division of a non-negative integer."""
    return int_div(dividend + (divisor - 1), divisor)


def two_places(number: Column) -> Column:
    """Round to two decimal places, with ties away from zero. NaN and infinities are unchanged.

    Decimal rounding is slow, so it is only applied to the few values with more decimal places.
    """
    rounded = F.rint(number * 100) / 100 + 0.0
    return F.when(rounded == number, rounded).otherwise(F.round(number, 2))


def hundredths(number: Column) -> Column:
    """Convert a finite number to integer hundredths, e.g. dollars to cents."""
    return F.rint(two_places(number) * 100).cast("long")


def exact_sum(amount: Column | str, window: WindowSpec | None = None) -> Column:
    """Sum amounts as whole cents plus a residual, which is normally zero.

    Whole cents add without floating-point error, so monetary totals are independent of row order.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    cents = F.when(F.abs(amount) < _EXACT_AMOUNT_LIMIT, F.rint(amount * 100)).otherwise(
        0.0
    )
    sums = (F.sum(cents), F.sum(amount - cents / 100))
    total_cents, residual = (
        sums if window is None else (total.over(window) for total in sums)
    )
    return total_cents / 100 + residual
