"""Inspect the landing folder and the warehouse: file listings, layouts, schemas and table sizes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart.functions.csv_text import header_names
from tripmart.functions.parsing import read_integer, read_number, read_time
from tripmart.functions.values import any_of, first_matching_label
from tripmart.layouts import LAYOUTS, Layout
from tripmart.operators.columns import union_by_name
from tripmart.plans.tables import FACT
from tripmart.sources import landing
from tripmart.sources.scratch import checkpoint_dataframe
from tripmart.sources.warehouse import Table, Warehouse

# Bit flags for the candidate types in schema inference, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8}


def is_routed_to(layout: Layout, file_name: Column) -> Column:
    """Check whether a file name matches one of the layout's patterns."""
    patterns = (
        pattern.replace(".", r"\.").replace("*", ".*")
        for pattern in layout.file_patterns
    )
    return file_name.rlike(rf"(?s)\A(?:{'|'.join(patterns)})\z")


def header_matches_layout(layout: Layout, header_line: Column) -> Column:
    """Check whether a header matches the layout's fields, ignoring case and padding."""
    names = header_names(F.lower(header_line))
    return any_of(names == F.lit(header) for header in layout.headers)


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each landed file with its modification time, sizes, record count and bronze table."""
    file_name = F.col("file_name")
    target = first_matching_label(
        {layout.table_name: is_routed_to(layout, file_name) for layout in LAYOUTS}
    )
    file_stats = landing.summarize_files(spark, folder)
    return (
        landing.list_files(spark, folder)
        .join(file_stats, "file_name", "left")
        .fillna(0, ["text_bytes", "record_count"])
        .select(
            "file_name",
            "modified_at",
            target.alias("target_table"),
            "text_bytes",
            "stored_bytes",
            "record_count",
        )
    )


def check_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the layout declared by each file's header with the one its name routes it to."""
    file_name = F.col("file_name")
    header = F.col("header_line")
    header_matches = {
        layout.name: header_matches_layout(layout, header) for layout in LAYOUTS
    }
    name_matches = {layout.name: is_routed_to(layout, file_name) for layout in LAYOUTS}
    mismatch = (F.col("name_layout") != F.col("header_layout")).eqNullSafe(True)
    return (
        landing.summarize_files(spark, folder)
        .withColumn("header_layout", first_matching_label(header_matches, "unknown"))
        .withColumn("name_layout", first_matching_label(name_matches))
        .select(
            "file_name",
            "header_layout",
            "name_layout",
            F.size(header_names(header)).alias("header_fields"),
            mismatch.alias("mismatch"),
            F.when(mismatch, F.col("record_count"))
            .otherwise(0)
            .alias("records_at_risk"),
        )
    )


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types that the text can be parsed as, or null for a null value.

    Timestamps are tried first because they start like numbers and are slow to fail numeric parsing.
    """
    int_bit, bigint_bit, double_bit, timestamp_bit = _TYPE_BITS.values()
    fits_int = read_integer(text, "bigint").between(-(2**31), 2**31 - 1).cast("int")
    return F.coalesce(
        F.when(read_time(text).isNotNull(), timestamp_bit),
        fits_int * int_bit + (bigint_bit + double_bit),
        F.when(read_number(text).isNotNull(), double_bit).when(text.isNotNull(), 0),
    )


def infer_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Spark's built-in inference returns one schema per read. This infers a schema per file, using
    one scan for the headers and one for the values.
    """
    headers = checkpoint_dataframe(
        landing.summarize_files(spark, folder).select(
            "file_name",
            F.posexplode(header_names(F.col("header_line"))).alias("place", "name"),
        )
    )
    num_fields = 1 + (headers.agg(F.max("place")).first()[0] or 0)
    schema = StructType(
        [
            StructField(f"field_{position}", StringType())
            for position in range(num_fields)
        ]
    )
    type_masks = (
        landing.read_csv_raw(spark, [folder], schema)
        .select(
            "file_name", F.posexplode(F.array(*schema.names)).alias("place", "text")
        )
        .groupBy("file_name", "place")
        .agg(F.bit_and(_compatible_type_mask(F.col("text"))).alias("types"))
    )
    type_matches = {
        name: F.col("types").bitwiseAND(bit) != 0 for name, bit in _TYPE_BITS.items()
    }
    return headers.join(type_masks, ["file_name", "place"], "left").select(
        "file_name",
        (F.col("place") + 1).alias("field_no"),
        F.col("name").alias("column_name"),
        first_matching_label(type_matches, "string").alias("inferred_type"),
    )


def table_sizes(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return each table's layer and its row, column and non-empty partition counts."""

    def compute_stats(table: Table) -> DataFrame:
        df = warehouse.read(table)
        partition_col = table.partition_by
        counts = df.groupBy([partition_col] if partition_col else []).count()
        partition_count = F.count(partition_col) if partition_col else F.lit(None)
        return counts.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(table.layer).alias("layer"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            partition_count.cast("int").alias("partitions"),
        )

    return union_by_name(map(compute_stats, tables))


def drill_through(
    warehouse: Warehouse, year: int | None = None, zone: int | None = None
) -> DataFrame:
    """Query the facts for one year and pickup zone through the catalog, as a dashboard would.

    Defaults to the latest year and its busiest zone. Partition pruning limits the scan to that
    year, and clustering by zone allows most of its row groups to be skipped.
    """
    if year is None:
        year = max(map(int, warehouse.partitions(FACT)), default=None)
    warehouse.register(FACT)
    facts = warehouse.spark.table(warehouse.qualified_name(FACT)).filter(
        F.col("year") == year
    )
    if zone is None:
        zone_counts = facts.groupBy("pu_location_id").count()
        busiest = zone_counts.orderBy(F.desc("count"), "pu_location_id").first()
        zone = busiest.pu_location_id if busiest else None
    return facts.filter(F.col("pu_location_id") == zone)


def preview(
    df: DataFrame, num_rows: int = 5, sort_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``sort_cols``, or arbitrary rows if none are given."""
    return (df.orderBy(*sort_cols) if sort_cols else df).limit(num_rows)
