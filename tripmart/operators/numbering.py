"""Gapless global row numbering without moving the table to a single partition."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tripmart.session import get_shuffle_partitions
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import materialize

# Ranges between sampled keys vary in size; this many per partition balances the load.
_RANGES_PER_PARTITION = 16


def add_sequential_key(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Prepend a sequential bigint column that counts from ``start`` in ascending ``order``.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Partitioning uses all of ``order``, so it stays balanced even when the
    leading column is skewed. Range bounds are sampled, so the sorted rows must be materialized
    before they are counted. The numbering is deterministic if ``order`` is unique.
    List columns needed only for sorting in ``drop`` to avoid materializing them.
    """
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
        .drop(*drop)
    )
    # Collects one row per shuffle partition, regardless of table size.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets, next_id = [], start
    for partition_id, min_position, row_count in sorted(partition_stats):
        offsets.append((partition_id, next_id - min_position))
        next_id += row_count
    offsets_df = inline_table(df.sparkSession, offsets, "_range int, _shift bigint")
    row_id = (F.col("_place") + F.col("_shift")).alias(name)
    output_columns = [column for column in df.columns if column not in drop]
    return partitioned.join(F.broadcast(offsets_df), "_range").select(
        row_id, *output_columns
    )


def _with_range_bucket(
    df: DataFrame, key: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add ``_range``, the number of sorted bounds at or below ``key``, using binary search."""
    bucketed = df.withColumn("_range", F.lit(0))
    bucket = F.col("_range")
    for step in (1 << power for power in reversed(range(num_bounds.bit_length()))):
        increment = F.when(F.get(bounds, bucket + (step - 1)) <= key, step).otherwise(0)
        bucketed = bucketed.withColumn("_range", bucket + increment)
    return bucketed


def add_sequential_key_by_rescan(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    start: int = 1,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Number rows like ``add_sequential_key``, without materializing a sorted copy.

    Intended for inputs that are cheap to rescan. Range bounds are sampled once and the rows per
    range counted, scanning only the ``order`` columns. Both steps collect a few values per
    shuffle partition, regardless of table size.
    """
    keys, key = df.select(*order), F.struct(*order)
    rate = (
        _RANGES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
        / max(keys.count(), 1)
    )
    sample = [
        text
        for (text,) in keys.sample(min(rate, 1.0), 0).select(F.to_json(key)).collect()
    ]
    bounds = F.sort_array(
        F.from_json(F.lit(f"[{','.join(sample)}]"), ArrayType(keys.schema))
    )
    bucketed = _with_range_bucket(df, key, bounds, len(sample))
    bucket_sizes = dict(bucketed.groupBy("_range").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(i, 0) for i in range(len(sample))), initial=start - 1
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<long>"), "_range"
    )
    row_id = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + offset
    return bucketed.select(row_id.alias(name), *df.drop(*drop).columns)
