"""Streaming ingestion into the bronze and silver layers.

Duplicate trips can arrive arbitrarily late, so a watermark could never safely evict keys from a
state store. The target table serves as the deduplication state instead: each micro-batch is
deduplicated as a static DataFrame, with hot keys reduced before the shuffle, and compared against
only the affected pickup month partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripmart.layouts import ZONE_LAYOUT, Layout
from tripmart.plans.bronze import add_lineage
from tripmart.plans.incremental import append_missing, with_pickup_month
from tripmart.plans.silver import (
    DEFAULT_RULES,
    SilverRules,
    accepted_rows,
    distinct_trips,
)
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.sources.warehouse import Table, Warehouse
from tripmart.streaming.sources import stream_trip_files, create_table_writer

LIVE_SILVER = Table("silver", "silver_trips_live", "pickup_month", gather=True)


def live_bronze_table(layout: Layout) -> Table:
    return Table("bronze", f"{layout.table_name}_live")


def start_bronze_stream(
    warehouse: Warehouse,
    source_dir: str,
    layout: Layout = ZONE_LAYOUT,
    files_per_batch: int = 1000,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each incoming file for a layout to bronze exactly once, using Spark's file sink."""
    df = add_lineage(
        stream_trip_files(warehouse.spark, source_dir, layout, files_per_batch), layout
    )
    table = live_bronze_table(layout)
    warehouse.ensure(table, df.schema)
    writer = create_table_writer(df, warehouse, table, interval).format(
        warehouse.file_format
    )
    return writer.toTable(warehouse.register(table))


def start_silver_stream(
    warehouse: Warehouse,
    deliveries: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each trip to silver from the first batch containing it. Replays are idempotent."""

    def append_new_trips(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            trips_df = materialize(
                with_pickup_month(distinct_trips(batch_df)), compression="zstd"
            )
            append_missing(warehouse, LIVE_SILVER, trips_df, ["trip_id"])

    writer = create_table_writer(
        accepted_rows(deliveries, rules), warehouse, LIVE_SILVER, interval
    )
    return writer.foreachBatch(append_new_trips).start()
