"""Parse raw strings as integers, doubles and timestamps. Malformed values become null.

``try_cast`` throws and catches an exception for every malformed value, which costs as much as
parsing a hundred valid ones. Each parser therefore rejects obviously invalid input with a cheap
pre-check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
# Whitespace, signs, the decimal point and all digits sort before this character; letters do not.
_AFTER_DIGITS = ":"


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse a signed integer that fits ``data_type``: ``02`` gives 2, but ``2.0`` gives null."""
    is_candidate = (text < _AFTER_DIGITS) & ~text.contains(".")
    return F.when(is_candidate, text.try_cast(data_type))


def read_number(text: Column) -> Column:
    """Parse a double in decimal or scientific notation, including ``NaN`` and ``Infinity``."""
    is_candidate = (
        (text < _AFTER_DIGITS) | text.startswith("NaN") | text.startswith("Infinity")
    )
    return F.when(is_candidate, text.try_cast("double"))


def read_time(text: Column) -> Column:
    """Parse a full timestamp with seconds; a year, date or time alone gives null."""
    return F.when(
        F.octet_length(F.trim(text)) >= _FULL_TIME_LENGTH, text.try_cast("timestamp")
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as ``int``, ``bigint``, ``double`` or ``timestamp``."""
    if data_type in ("int", "bigint"):
        return read_integer(text, data_type)
    if data_type == "double":
        return read_number(text)
    if data_type == "timestamp":
        return read_time(text)
    raise ValueError(f"text cannot be read as {data_type!r}")


def is_unparseable(text: Column, data_type: str) -> Column:
    """Return whether a string is non-null and fails to parse as ``data_type``; never null."""
    return text.isNotNull() & parse_as(text, data_type).isNull()
