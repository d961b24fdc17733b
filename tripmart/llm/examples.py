"""Deterministic, size-limited row sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_hash(*columns: str) -> Column:
    """Hash the column values to a deterministic number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_rows(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Sample about ``size`` rows by hashing ``key_cols``; smaller inputs are returned in full."""
    return df.filter(uniform_hash(*key_cols) * df.count() < size)
