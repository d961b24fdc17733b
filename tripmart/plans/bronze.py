"""The bronze layer: every landed record as raw strings, with source and ingestion metadata."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.layouts import LAYOUTS, Layout
from tripmart.operators.columns import union_by_name
from tripmart.plans import inspection, tables
from tripmart.session import run_concurrently
from tripmart.sources import landing
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import checkpoint_dataframe
from tripmart.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# For incremental loads, the bronze tables and their file ledger are partitioned by load run.
BRONZE_BY_RUN = {
    layout: Table("bronze", layout.table_name, "load_run") for layout in LAYOUTS
}
LOADED_FILES = Table("bronze", "loaded_files", "load_run", gather=True)
_LEDGER_SCHEMA = "file_name string, table_name string, load_run int"


class IncompleteLoadError(RuntimeError):
    """Raised when a table's row count or columns do not match what was written to it."""


def add_lineage(
    raw: DataFrame, layout: Layout, at: datetime | None = None
) -> DataFrame:
    """Add lineage columns after the layout's fields and before any other columns of ``raw``."""
    return raw.select(
        *layout.raw_names,
        (F.current_timestamp() if at is None else F.lit(at)).alias(
            "ingestion_timestamp"
        ),
        F.lit(layout.source).alias("source"),
        F.lit("bronze").alias("layer"),
        F.lit(layout.schema_version).alias("schema_version"),
        *(name for name in raw.columns if name not in layout.raw_names),
    )


def write_and_verify(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table and verify its row count and columns.

    The expected count is observed during the write to avoid parsing the input twice.
    """
    observation = Observation()
    stored = warehouse.replace(
        table, df.observe(observation, F.count("*").alias("rows"))
    )
    expected = (observation.get["rows"], df.columns)
    actual = (stored.count(), stored.columns)
    if actual != expected:
        raise IncompleteLoadError(
            f"{table.name} should hold {expected} but holds {actual}"
        )
    logger.info("%s holds %d rows of %d columns", table.name, actual[0], len(actual[1]))
    return stored


def load_layout(warehouse: Warehouse, folder: str, layout: Layout) -> DataFrame:
    """Overwrite a layout's bronze table with the files that match its file name patterns."""
    raw = landing.read_trip_files(warehouse.spark, folder, layout).drop("file_name")
    return write_and_verify(warehouse, tables.BRONZE[layout], add_lineage(raw, layout))


def load_bronze(warehouse: Warehouse, folder: str) -> DataFrame:
    """Create the layers, overwrite both bronze tables and log a preview of each.

    Returns the row and column counts of each table, plus the total row count.
    """

    def load(layout: Layout) -> None:
        for row in inspection.preview(load_layout(warehouse, folder, layout)).collect():
            logger.info("%s: %s", layout.table_name, row)

    warehouse.create_layers()
    run_concurrently(warehouse.spark, *(partial(load, layout) for layout in LAYOUTS))
    return layer_summary(warehouse, list(tables.BRONZE.values()))


def layer_summary(warehouse: Warehouse, layer_tables: Sequence[Table]) -> DataFrame:
    """Return the row and column counts of each table, plus a ``total`` row."""
    table_name = F.col("table_name")
    return (
        inspection.table_sizes(warehouse, layer_tables)
        .rollup(table_name)
        .agg(
            F.sum("row_count").alias("row_count"), F.max("column_count").alias("width")
        )
        .select(
            F.coalesce(table_name, F.lit("total")).alias("table_name"),
            "row_count",
            F.when(table_name.isNotNull(), F.col("width")).alias("column_count"),
        )
    )


def load_by_header(warehouse: Warehouse, folder: str) -> dict[Layout, DataFrame]:
    """Overwrite both bronze tables, routing each trip file by its header instead of its year.

    The layout changed in mid-2016, so routing by file name reads half a year with the wrong
    schema. Files with an unknown layout are recorded in a quarantine table and not loaded.
    Returns the stored tables, which also include each row's ``file_name``.
    """
    spark = warehouse.spark
    files = checkpoint_dataframe(
        inspection.check_layouts(spark, folder).filter(F.col("name_layout").isNotNull())
    )
    file_layouts = files.select("file_name", "header_layout").collect()

    def load(layout: Layout) -> DataFrame:
        file_names = [
            name for name, header_layout in file_layouts if header_layout == layout.name
        ]
        raw = landing.read_trip_files(spark, folder, layout, file_names)
        return write_and_verify(
            warehouse, tables.BRONZE[layout], add_lineage(raw, layout)
        )

    def quarantine() -> None:
        warehouse.replace(
            tables.UNKNOWN_FILES, files.filter(F.col("header_layout") == "unknown")
        )

    _, *stored = run_concurrently(
        spark, quarantine, *(partial(load, layout) for layout in LAYOUTS)
    )
    return dict(zip(LAYOUTS, stored, strict=True))


def load_new_files(
    warehouse: Warehouse, folder: str, landed_before: datetime | None = None
) -> int:
    """Incrementally load the trip files that are not yet in the ledger and return the run ID.

    Each run writes one partition per table and updates the ledger last. If it fails before that,
    the next run reuses the run ID and overwrites those partitions, so that no file is lost or
    loaded twice.
    """
    spark = warehouse.spark
    ledger = warehouse.ensure(LOADED_FILES, StructType.fromDDL(_LEDGER_SCHEMA))
    run_id = 1 + max(map(int, warehouse.partitions(LOADED_FILES)), default=0)

    landed_files = landing.list_files(spark, folder)
    if landed_before is not None:
        landed_files = landed_files.filter(F.col("modified_at") < landed_before)
    new_files = landed_files.join(ledger, "file_name", "left_anti")
    pending_names = [name for (name,) in new_files.select("file_name").collect()]

    def load(layout: Layout) -> list[tuple[str, str, int]]:
        table = BRONZE_BY_RUN[layout]
        file_names = list(filter(layout.takes, pending_names))
        df = add_lineage(
            landing.read_trip_files(spark, folder, layout, file_names), layout
        )
        df = df.withColumn("load_run", F.lit(run_id))
        warehouse.ensure(table, df.schema)
        if file_names or str(run_id) in warehouse.partitions(table):
            warehouse.replace_partitions(table, df, clear=[run_id])
        return [(name, table.name, run_id) for name in file_names]

    batches = run_concurrently(spark, *(partial(load, layout) for layout in LAYOUTS))
    entries = inline_table(
        spark, [entry for batch in batches for entry in batch], _LEDGER_SCHEMA
    )
    warehouse.replace_partitions(LOADED_FILES, entries, clear=[run_id])
    return run_id


def loaded_file_counts(warehouse: Warehouse) -> DataFrame:
    """Return the ``load_new_files`` ledger with each file's row count in the bronze tables."""
    stored = union_by_name(
        warehouse.read(table).select("file_name") for table in BRONZE_BY_RUN.values()
    )
    counts = stored.groupBy("file_name").agg(F.count("*").alias("row_count"))
    return (
        warehouse.read(LOADED_FILES)
        .join(counts, "file_name", "left")
        .fillna(0, ["row_count"])
    )
