"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [F.asc_nulls_last(name) for name in columns]


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1 in ``rank_column``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``limit`` rows per key regardless of its input size.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= limit)


def deduplicate(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Deterministic only if no distinct rows tie on ``order``."""
    return top_n_per_key(df, key, order, 1, "_copy").drop("_copy")
