"""Read a landing folder of CSV files as records, raw lines or a file listing.

Spark skips names that start with ``_`` or ``.`` as incomplete and infers the compression codec
from the extension. A file that would be skipped or misread can be stored under the name from
``to_safe_file_name``; all readers in this module report its original name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.functions.csv_text import is_blank
from tripmart.layouts import Layout
from tripmart.operators.columns import conform_columns
from tripmart.sources.filesystem import escape_glob, scanned_bytes
from tripmart.sources.scratch import materialize

# Quotes are escaped by doubling, so backslashes are treated as ordinary characters.
CSV_OPTIONS = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}
# Maps the zone file's header names to DataFrame column names.
ZONE_FILE_COLUMNS = {
    "LocationID": "locationid",
    "Borough": "borough",
    "Zone": "zone_name",
    "service_zone": "service_zone",
}
# Make the CSV reader drop each file's header and return all other lines unparsed.
# The separator and quote are Unicode noncharacters, which do not occur in text data.
WHOLE_LINE_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "sep": "\ufdd0\ufdd1",
    "quote": "\ufdd2",
    "escape": "\ufdd2",
}
LINE_SCHEMA = "value string"
# Minimum chunk size that justifies a separate task.
CHUNK_BYTES = 2 << 20

_UNSAFE_NAME_PATTERN = re.compile(
    r"[_.~].*|.*:.*|.*\.(_COPYING_|bz2|deflate|gzip|lz4|passthrough|snappy|zstd?|(?-i:G[Zz]|gZ))",
    re.DOTALL | re.IGNORECASE,
)


def to_safe_file_name(name: str) -> str:
    """Return a file name that Spark lists, and reads as plain text unless it ends in .gz."""
    return f"~{quote(name)}~" if _UNSAFE_NAME_PATTERN.fullmatch(name) else name


def scanned_file_name() -> Column:
    """Return the original name of each row's source file, which Spark reports URL-encoded."""
    name = F.col("_metadata.file_name")
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    original_name = F.try_url_decode(F.regexp_extract(decoded, "^~(.*)~$", 1))
    return F.coalesce(
        F.when(name.startswith("~") & name.endswith("~"), original_name),
        F.when(name.contains("%"), decoded),
        name,
    ).alias("file_name")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_name``, ``modified_at`` and ``stored_bytes`` without opening it."""
    files = spark.read.format("binaryFile").load(escape_glob(folder))
    return files.select(
        scanned_file_name(),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("stored_bytes"),
    )


def _line_text() -> Column:
    text = F.col("value")
    without_cr = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
    return without_cr.otherwise(text).alias("line_text")


def _repartition_large_files(
    df: DataFrame, columns: list[Column], chunk_bytes: int
) -> DataFrame:
    """Select columns from a line scan and repartition rows from large files across all cores.

    Decompressing a file is limited to one task, but is only a tenth of the work. A file is large
    if it exceeds twice the per-core input size, or two chunks when streaming. Rows from smaller
    files are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_bytes = (
        chunk_bytes if df.isStreaming else max(chunk_bytes, scanned_bytes(df) // cores)
    )
    is_large = F.col("_metadata.file_size") > 2 * task_bytes
    repartitioned = df.filter(is_large).select(columns).repartition(cores)
    return df.filter(~is_large).select(columns).union(repartitioned)


def parse_records(
    df: DataFrame, schema: StructType, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Parse CSV lines into ``schema`` by position and add ``file_name``.

    ``df`` is a batch or stream read with ``WHOLE_LINE_CSV_OPTIONS``. Each non-blank line yields one
    record: missing fields are padded with nulls and extra fields are dropped.
    """
    lines = _repartition_large_files(
        df, [_line_text(), scanned_file_name()], chunk_bytes
    )
    record = F.from_csv("line_text", schema.toDDL(), CSV_OPTIONS)
    parsed = lines.filter(~is_blank(F.col("line_text"))).withColumn("record", record)
    return parsed.select("record.*", "file_name")


def read_csv_raw(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    name_glob: str = "*",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Read CSV files, skip their headers and parse the remaining lines with ``parse_records``."""
    reader = spark.read.schema(LINE_SCHEMA).options(
        **WHOLE_LINE_CSV_OPTIONS, pathGlobFilter=name_glob
    )
    df = reader.load([escape_glob(path) for path in paths], "csv")
    return parse_records(df, schema, chunk_bytes)


def read_trip_files(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    file_names: Sequence[str] | None = None,
) -> DataFrame:
    """Read a layout's raw records from ``file_names``, defaulting to files that match its glob."""
    if file_names is None:
        return read_csv_raw(spark, [folder], layout.raw_schema, layout.file_glob)
    paths = [f"{folder}/{to_safe_file_name(name)}" for name in file_names]
    return read_csv_raw(spark, paths, layout.raw_schema)


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the four string columns of the zone lookup, matched by header name in any order."""
    zones = spark.read.options(**CSV_OPTIONS).csv(escape_glob(path), multiLine=True)
    return conform_columns(zones, ZONE_FILE_COLUMNS)


def read_lines(
    spark: SparkSession, folder: str, chunk_bytes: int | None = None
) -> DataFrame:
    """Read every line of every file as ``line_text``, with its ``file_name`` and ``line_bytes``.

    An uncompressed file may be split into several blocks, ordered by ``block``. ``position`` is
    consecutive within a block, but its starting value varies between scans. Pass ``chunk_bytes``
    if the lines will be parsed, so that large files are repartitioned.
    """
    df = spark.read.text(escape_glob(folder), lineSep="\n")
    columns = [
        scanned_file_name(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        _line_text(),
        (F.octet_length("value") + 1).alias("line_bytes"),
    ]
    if chunk_bytes is None:
        return df.select(columns)
    return _repartition_large_files(df, columns, chunk_bytes)


def summarize_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's ``header_line``, uncompressed ``text_bytes`` and ``record_count``."""
    line = F.col("line_text")
    # Spark uses sort-based aggregation for string aggregates unless a collect aggregate is present.
    # Take the block offset from a single-element collect_set to force hash aggregation.
    block_stats = (
        read_lines(spark, folder)
        .groupBy("file_name", "block")
        .agg(
            F.collect_set("block")[0].alias("start"),
            F.min_by(line, "position").alias("first_line"),
            F.sum("line_bytes").alias("text_bytes"),
            F.count_if(~is_blank(line)).alias("filled_lines"),
        )
    )
    header = F.min_by("first_line", "start")
    return block_stats.groupBy("file_name").agg(
        header.alias("header_line"),
        F.sum("text_bytes").alias("text_bytes"),
        (F.sum("filled_lines") - (~is_blank(header)).cast("long")).alias(
            "record_count"
        ),
    )


def find_line_numbers(lines: DataFrame, finding: Column) -> DataFrame:
    """Return ``file_name``, ``line_number`` and ``finding`` for lines with a non-null finding.

    ``lines`` comes from ``read_lines``. Lines without a finding are reduced to one count per block
    before the shuffle, which is enough to number the flagged lines.
    """
    flagged = lines.withColumn("finding", finding)
    finding_position = F.when(F.col("finding").isNotNull(), F.col("position")).alias(
        "own_position"
    )
    line_counts = materialize(
        flagged.groupBy("file_name", "block", finding_position, "finding").agg(
            F.min("position").alias("position"), F.count("*").alias("lines")
        )
    )
    block_window = Window.partitionBy("file_name").orderBy("block")
    preceding_lines = F.sum("lines").over(block_window) - F.col("lines")
    block_offsets = (
        line_counts.groupBy("file_name", "block")
        .agg(F.min("position").alias("start"), F.sum("lines").alias("lines"))
        .select(
            "file_name", "block", (preceding_lines + 1 - F.col("start")).alias("shift")
        )
    )
    return (
        line_counts.filter(F.col("finding").isNotNull())
        .join(materialize(block_offsets), ["file_name", "block"])
        .select(
            "file_name",
            (F.col("position") + F.col("shift")).alias("line_number"),
            "finding",
        )
    )
