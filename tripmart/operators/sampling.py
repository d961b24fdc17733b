"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.values import ceil_div
from tripmart.operators.joins import broadcast_if_small
from tripmart.session import get_shuffle_partitions
from tripmart.sources.scratch import checkpoint_dataframe


def stratified_sample_by_hash(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int
) -> DataFrame:
    """Sample the ``ceil(n / one_in)`` lowest-key rows of each n-row stratum and add a ``weight``.

    ``key`` must be a unique hexadecimal hash and the strata columns non-null. ``df`` is read twice.
    Each stratum is bucketed by key prefix, with more buckets than shuffle partitions. The bucket
    counts determine each bucket's sample quota. Only buckets with a positive quota are sorted,
    each independently, so no task sorts a whole stratum.
    """
    prefix_length = 1 + math.ceil(math.log(get_shuffle_partitions(df.sparkSession), 16))
    bucket_key = [*strata, "_slice"]
    bucketed = df.withColumn("_slice", F.substring(key, 1, prefix_length))

    stratum_window = Window.partitionBy(*strata)
    stratum_size = F.sum("count").over(stratum_window)
    sample_size = ceil_div(stratum_size, one_in)
    preceding_rows = F.sum("count").over(stratum_window.orderBy("_slice")) - F.col(
        "count"
    )
    quotas = (
        bucketed.groupBy(bucket_key)
        .count()
        .withColumns(
            {
                "_owed": sample_size - preceding_rows,
                "weight": stratum_size / sample_size,
            }
        )
        .filter(F.col("_owed") > 0)
        .drop("count")
    )
    rank = F.row_number().over(Window.partitionBy(bucket_key).orderBy(key))
    return (
        bucketed.join(broadcast_if_small(checkpoint_dataframe(quotas)), bucket_key)
        .withColumn("_place", rank)
        .filter(F.col("_place") <= F.col("_owed"))
        .select(*df.columns, "weight")
    )
