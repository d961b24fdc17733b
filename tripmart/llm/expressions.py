"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it repeatedly or Spark inlines it."""
    return F.transform(F.array(value), func)[0]


def sanitize_utf8(column: Column | str = "text") -> Column:
    """Replace invalid UTF-8 bytes so that the text is safe for character-level operations."""
    return F.make_valid_utf8(column).alias("text")
