"""Renaming, casting, union and filter operators. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import is_unparseable, parse_as


def conform_columns(
    df: DataFrame, renames: Mapping[str, str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select and rename the columns in ``renames``, followed by those in ``passthrough``."""
    return df.select(*renames, *passthrough).toDF(*renames.values(), *passthrough)


@cache
def _parse_column(name: str, data_type: str) -> Column:
    return parse_as(F.col(name), data_type)


def cast_lenient(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types; unparseable values become null."""
    return df.withColumns(
        {name: _parse_column(name, dtype) for name, dtype in types.items()}
    )


def require_parseable(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Return all rows unchanged, but fail the job on the first unparseable value.

    The check is a filter rather than part of a cast, so it also covers columns that downstream
    steps never read, and it does not depend on the session's ANSI mode.
    """
    errors = [
        F.when(
            is_unparseable(F.col(name), dtype),
            F.raise_error(
                F.concat(F.lit(f"{name} cannot be read as {dtype}: "), F.col(name))
            ),
        ).cast("boolean")
        for name, dtype in types.items()
    ]
    return df.filter(F.coalesce(*errors, F.lit(True)))


def cast_strict(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to the given types; unparseable values fail the job."""
    return cast_lenient(require_parseable(df, types), types)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls with per-column defaults. Unlike ``fillna``, this preserves NaN."""
    filled = {name: F.coalesce(name, F.lit(value)) for name, value in defaults.items()}
    return df.withColumns(filled)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on expensive derived columns without re-evaluating them.

    Spark pushes a plain ``where`` below the projection and inlines the expression for every
    column reference. That gains nothing for parsed strings, which cannot be used for data
    skipping. Conditionally exploding a one-element array keeps the same rows without pushdown.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(0))))).drop(
        "_kept"
    )
