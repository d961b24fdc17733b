"""Deterministic surrogate keys derived from row values, so assigning them needs no lookup."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.values import int_div, is_finite


def format_double(number: Column) -> Column:
    """Format a double as its shortest round-trip string.

    Java 17's default conversion can emit extra digits for very large values.
    """
    candidates = [
        F.format_string(f"%.{decimals}E", number) for decimals in (14, 15, 16)
    ]
    lossless = F.coalesce(
        *(F.when(text.try_cast("double") == number, text) for text in candidates)
    )
    shortest = F.regexp_replace(lossless, r"(?<=\d)0*E\+", "E")
    is_large = (F.abs(number) >= 1e15) & is_finite(number)
    return F.coalesce(F.when(is_large, shortest), number.cast("string"))


def hash_key(columns: Iterable[Column], separator: str = "") -> Column:
    """Return the lowercase MD5 of the concatenated values, treating nulls as empty strings.

    Without a separator, different inputs can collide: (12, 3) and (1, 23) have the same hash.
    """
    parts = [F.coalesce(column.cast("string"), F.lit("")) for column in columns]
    return F.md5(F.concat_ws(separator, *parts))


def minute_key(time: Column) -> Column:
    """Encode a timestamp as a ``yyyyMMddHHmm`` bigint key."""
    date_key = (
        F.year(time).cast("long") * 10_000 + F.month(time) * 100 + F.dayofmonth(time)
    )
    return date_key * 10_000 + F.hour(time) * 100 + F.minute(time)


def key_month(key: Column) -> Column:
    """Extract the month (1-12) from a minute key."""
    return (int_div(key, 1_000_000) % 100).cast("int")


def key_hour(key: Column) -> Column:
    """Extract the hour (0-23) from a minute key."""
    return (int_div(key, 100) % 100).cast("int")


def key_date(key: Column) -> Column:
    """Extract the date from a minute key."""
    year = int_div(key, 100_000_000).cast("int")
    day = (int_div(key, 10_000) % 100).cast("int")
    return F.make_date(year, key_month(key), day)


def key_time(key: Column) -> Column:
    """Convert a minute key to the timestamp at the start of that minute."""
    minutes = key_hour(key) * 60 + (key % 100).cast("int")
    return F.timestamp_add("MINUTE", minutes, key_date(key).cast("timestamp"))
