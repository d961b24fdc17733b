"""Exact quantiles per group, without collecting a group's rows in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    count_as: str,
) -> DataFrame:
    """Return each group's value count n and nearest-rank percentiles (rank ``ceil(n * p / 100)``).

    Rows are first aggregated to a count per distinct value, and only these counts are sorted. For
    fixed-resolution measures, such as cents or seconds, a group's sort is therefore bounded by
    its value range rather than its row count. Nulls are ignored.
    """
    window = Window.partitionBy(*by)
    counts = (
        df.filter(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias("_rows"))
    )
    cumulative_counts = counts.withColumns(
        {
            "_through": F.sum("_rows").over(window.orderBy(value)),
            "_all": F.sum("_rows").over(window),
        }
    )
    conditions = {
        name: F.col("_through") * 100 >= F.col("_all") * p
        for name, p in percents.items()
    }
    return cumulative_counts.groupBy(*by).agg(
        F.sum("_rows").alias(count_as),
        *(
            F.min(F.when(cond, F.col(value))).alias(name)
            for name, cond in conditions.items()
        ),
    )
