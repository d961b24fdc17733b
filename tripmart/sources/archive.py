"""Restore the original delivery files from archived tables."""

from __future__ import annotations

import gzip
import re
import time
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.columns import conform_columns, union_by_name
from tripmart.session import run_concurrently
from tripmart.sources.filesystem import FileSystem, escape_glob
from tripmart.sources.inline import inline_table
from tripmart.sources.landing import CSV_OPTIONS, ZONE_FILE_COLUMNS, to_safe_file_name
from tripmart.sources.scratch import new_folder, scratch_scope

# Large files are sorted and compressed in chunks of this many lines, a few megabytes each.
LINES_PER_CHUNK = 50_000
_LINE_ORDER = ("file", "line_id")


def _write_text(lines: DataFrame, folder: str, **options: object) -> None:
    """Write each task's lines in order under ``file=<number>``. Headers (null id) sort first."""
    sorted_lines = lines.sortWithinPartitions(*_LINE_ORDER).select("file", "line_text")
    sorted_lines.write.partitionBy("file").options(**options).text(folder)


def _encode_in_chunks(
    lines: DataFrame, codec: str, piece_lines: int
) -> tuple[DataFrame, str]:
    """Encode files in parallel. Return one row per chunk and the separator that concatenates them.

    Concatenated gzip members form a valid gzip file. The text writer appends a separator to every
    row, so the last byte of each chunk is stripped and used as that separator. For gzip, a
    trailing empty member ensures that this byte is always the same.
    """
    spark = lines.sparkSession
    folder = f"{new_folder(spark, 'pieces')}/files"
    partitioned_lines = lines.repartitionByRange(*_LINE_ORDER)
    _write_text(
        partitioned_lines, folder, compression=codec, maxRecordsPerFile=piece_lines
    )

    suffix, last_byte = (gzip.compress(b""), "\0") if codec == "gzip" else (b"", "\n")
    chunk = F.concat("content", F.lit(suffix))
    task_id, file_counter = (
        F.regexp_extract("path", r"/part-(\d+)-[^/]*\.c(\d+)\.[^/]*$", group).cast(
            "long"
        )
        for group in (1, 2)
    )
    chunks = spark.read.load(escape_glob(folder), "binaryFile").select(
        "file",
        F.array(task_id, file_counter).alias("line_id"),
        F.substring(chunk, 1, F.length(chunk) - 1).cast("string").alias("line_text"),
    )
    return chunks, last_byte


def restore_landing_folder(
    files: DataFrame, lines: DataFrame, piece_lines: int = LINES_PER_CHUNK
) -> str:
    """Restore archived files with their names and modification times, and return the new folder.

    ``files`` has ``file_name``, ``modified_at`` and ``header_line``; ``lines`` has ``file_name``,
    ``line_id`` and ``line_text``. Only the file listing is collected to the driver. Each file is
    written by a single task. Files with over twice the per-core line count are first encoded in
    parallel, so that task only concatenates the chunks.
    """
    spark = files.sparkSession
    cores = files.sparkSession.sparkContext.defaultParallelism
    folder = new_folder(spark, "landing")
    file_system = FileSystem(spark, folder)
    headers = files.select("file_name", F.col("header_line").alias("line_text"))
    all_lines = union_by_name(
        [lines.select("file_name", "line_id", "line_text"), headers]
    )

    counts = files.join(lines.groupBy("file_name").count(), "file_name", "left").fillna(
        0, "count"
    )
    listing = counts.select(
        "file_name", F.unix_millis("modified_at"), "count"
    ).collect()
    lines_per_core = max(
        piece_lines, sum(line_count for *_, line_count in listing) // cores
    )
    file_groups = defaultdict(list)
    for file_id, (name, _, line_count) in enumerate(listing):
        if "/" in name or name in ("", ".", ".."):
            raise ValueError(f"{name!r} is not the name of a file")
        codec = "gzip" if to_safe_file_name(name).endswith(".gz") else "none"
        file_groups[codec, line_count > 2 * lines_per_core].append((name, file_id))

    def write_files(codec: str, is_large: bool) -> None:
        file_group = file_groups[codec, is_large]
        separator = "\n"
        file_ids = inline_table(spark, file_group, "file_name string, file int")
        df = all_lines.join(file_ids, "file_name")
        if is_large:
            (df, separator), codec = _encode_in_chunks(df, codec, piece_lines), "none"
        staging_path = f"{new_folder(spark, 'parts')}/files"
        by_file = df.repartition(min(len(file_group), 2 * cores), "file")
        _write_text(
            by_file,
            staging_path,
            compression=codec,
            lineSep=separator,
            maxRecordsPerFile=0,
        )
        for part_file in file_system.glob(staging_path, "file=*/part-*"):
            name, modified_millis, _ = listing[
                int(re.findall(r"/file=(\d+)/", part_file)[-1])
            ]
            path = f"{folder}/{to_safe_file_name(name)}"
            file_system.rename(part_file, path)
            file_system.set_modified(path, modified_millis)

    with scratch_scope():
        run_concurrently(
            spark, *(partial(write_files, *group_key) for group_key in file_groups)
        )
    return folder


def restore_zone_file(zones: DataFrame) -> str:
    """Write the zone lookup as CSV with its original header and whitespace, and return the path."""
    path = f"{new_folder(zones.sparkSession, 'zones')}/zone_lookup.csv"
    header_mapping = {column: name for name, column in ZONE_FILE_COLUMNS.items()}
    conform_columns(zones, header_mapping).write.options(**CSV_OPTIONS).csv(
        path,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def restore_delivery_files(df: DataFrame, min_files: int) -> tuple[str, int]:
    """Write raw records as at least ``min_files`` Parquet files, if there are enough rows.

    No shuffle is needed. Modification times are set so that a stream reads the records in table
    order. Returns the new folder and its file count.
    """
    spark = df.sparkSession
    folder = f"{new_folder(spark, 'deliveries')}/files"
    df.write.option("maxRecordsPerFile", max(1, df.count() // min_files)).parquet(
        folder
    )
    file_system = FileSystem(spark, folder)
    part_files = file_system.glob(folder, "part-*")
    start_seconds = int(time.time()) - len(part_files)
    for index, part_file in enumerate(part_files):
        file_system.set_modified(part_file, (start_seconds + index) * 1000)
    return folder, len(part_files)
