"""Upserts and change detection between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import KeySet


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    dedupe: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``incoming`` into ``stored``, using ``dedupe`` to keep one row per key.

    Only stored rows whose key appears in ``incoming`` are deduplicated. The others pass through
    without a shuffle. Both inputs are read more than once.
    """
    keys = KeySet(incoming.select(*key))
    return dedupe(incoming.unionByName(keys.matching(stored))).unionByName(
        keys.others(stored)
    )


def changed_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys inserted or updated in ``new``, with ``old`` and ``new`` values as structs.

    ``changed_columns`` lists the differing columns alphabetically. For an inserted key, both it
    and ``old`` are null. Comparisons are null-safe, and NaN equals NaN.
    """
    columns = sorted(set(new.columns) - set(key))
    before = old.select(*key, F.struct(*columns).alias("old"))
    after = new.select(*key, F.struct(*columns).alias("new"))
    changed_columns = F.array_compact(
        F.array(
            *(
                F.when(~before.old[name].eqNullSafe(after.new[name]), name)
                for name in columns
            )
        )
    )
    return (
        after.join(before, list(key), "left")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .withColumn(
            "changed_columns", F.when(F.col("old").isNotNull(), changed_columns)
        )
    )
