"""Cleaning rules that normalize or null out individual trip fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.values import recode

DEFAULT_PASSENGERS = 1
MAX_PASSENGERS = 6


def normalize_payment_text(text: Column) -> Column:
    """Trim and uppercase a payment label to match the mapping keys."""
    return F.upper(F.trim(text))


def normalize_payment(
    text: Column, words: Mapping[str, int] = codes.PAYMENT_WORDS
) -> Column:
    """Map a GPS-layout payment label to its id, or ``OTHER_PAYMENT`` if null or unmapped."""
    return recode(normalize_payment_text(text), words, default=codes.OTHER_PAYMENT)


def clean_passenger_count(count: Column) -> Column:
    """Default missing passenger counts to one and null out those that are out of range."""
    imputed_count = F.coalesce(count, F.lit(DEFAULT_PASSENGERS))
    return F.when(imputed_count.between(1, MAX_PASSENGERS), imputed_count)


def null_unless_positive(number: Column) -> Column:
    return F.when(number > 0, number)


def null_if_negative(number: Column) -> Column:
    return F.when(number >= 0, number)


def region_group(borough: Column) -> Column:
    """Map a trimmed borough name to its reporting region. Matching is case-sensitive."""
    return recode(F.trim(borough), codes.BOROUGH_REGIONS, default=codes.UNKNOWN_REGION)
