"""Streaming file sources with recursive directory lookup, and trigger configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tripmart.layouts import ZONE_LAYOUT, Layout
from tripmart.sources import landing
from tripmart.sources.filesystem import escape_glob
from tripmart.sources.warehouse import Table, Warehouse

DELIVERY_SCHEMA = ZONE_LAYOUT.raw_schema.add("file_month", "date").add(
    "received_at", "timestamp"
)


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        # By default, Spark skips files more than a week older than the newest file.
        maxFileAge="36500d",
        # Without this, a file name with glob characters makes Spark read the whole batch twice.
        recursiveFileLookup=True,
    )


def stream_trip_files(
    spark: SparkSession,
    source_dir: str,
    layout: Layout,
    files_per_batch: int,
    chunk_bytes: int = landing.CHUNK_BYTES,
) -> DataFrame:
    """Stream raw records from a layout's incoming CSV files, including ``file_name``."""
    reader = _create_stream_reader(spark, files_per_batch).schema(landing.LINE_SCHEMA)
    reader = reader.options(
        **landing.WHOLE_LINE_CSV_OPTIONS, pathGlobFilter=layout.file_glob
    )
    lines_df = reader.csv(escape_glob(source_dir))
    return landing.parse_records(lines_df, layout.raw_schema, chunk_bytes)


def stream_deliveries(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream raw zone-layout records with ``file_month`` and ``received_at`` from Parquet files."""
    reader = _create_stream_reader(spark, files_per_batch).schema(DELIVERY_SCHEMA)
    return reader.parquet(escape_glob(source_dir))


def create_table_writer(
    df: DataFrame, warehouse: Warehouse, table: Table, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from the table's checkpoint.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it
    processes all available data in micro-batches and then stops.
    """
    writer = df.writeStream.option(
        "checkpointLocation", warehouse.stream_checkpoint(table)
    )
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)
