"""Tests for reading landing files and loading them into the bronze layer."""

from __future__ import annotations

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, collect_rows
from tests.samples import (
    GPS_HEADER,
    GPS_LINE,
    ZONE_HEADER,
    ZONE_LINE,
    write_landing_file,
)
from tests.stops import stop_before
from tripmart.layouts import GPS_LAYOUT, ZONE_LAYOUT
from tripmart.plans import bronze, tables
from tripmart.plans.inspection import file_manifest
from tripmart.quality.profiling import find_malformed_lines
from tripmart.sources import landing
from tripmart.streaming.sources import stream_trip_files

JANUARY = "yellow_tripdata_2016-01.csv.gz"
FEBRUARY = "yellow_tripdata_2019-02.csv.gz"


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "landing"


def test_csv_fields_map_to_columns_by_position(spark, inbox):
    lines = ["", "1,,x", "  ", ZONE_LINE + ",extra"]
    folder = write_landing_file(inbox, JANUARY, "any,header", *lines, line_end="\r\n")
    assert collect_rows(landing.read_trip_files(spark, folder, ZONE_LAYOUT)) == [
        ("1", None, "x", *[None] * 15, JANUARY),
        (*ZONE_LINE.split(","), JANUARY),
    ]


def test_batch_and_streaming_reads_match_for_small_and_large_files(
    spark, inbox, tmp_path
):
    lines = ["1,a", "\t", "2,b\rc", "", " ", '"open,3', "\0,4", "\t\t,5", "#6"]
    folder = write_landing_file(
        inbox, JANUARY, ZONE_HEADER, *lines * 50, line_end="\r\n"
    )
    fields = [
        ("1", "a"),
        ("\t", None),
        ("2", "b\rc"),
        ("open,3", None),
        ("\0", "4"),
        ("\t\t", "5"),
    ]
    expected = [(*pair, *[None] * 16, JANUARY) for pair in [*fields, ("#6", None)]] * 50
    assert file_manifest(spark, folder).first().record_count == len(expected)
    for chunk_bytes, num_tasks in ((landing.CHUNK_BYTES, 1), (10, 4)):
        batch_df = landing.read_csv_raw(
            spark, [folder], ZONE_LAYOUT.raw_schema, "*", chunk_bytes
        )
        assert_rows_equal(collect_rows(batch_df), expected)
        sink = str(tmp_path / f"streamed-{num_tasks}")
        writer = stream_trip_files(
            spark, folder, ZONE_LAYOUT, 1, chunk_bytes
        ).writeStream
        writer = writer.trigger(availableNow=True).option(
            "checkpointLocation", f"{sink}-progress"
        )
        writer.start(sink).awaitTermination()
        streamed_df = spark.read.parquet(sink)
        assert_rows_equal(collect_rows(streamed_df), expected)
        assert streamed_df.select("_metadata.file_name").distinct().count() == num_tasks


def test_large_file_is_scanned_for_malformed_lines_in_parallel(spark, inbox):
    folder = write_landing_file(
        inbox, JANUARY, "a,b", *["1,2"] * 200, "short", *["1,2"] * 200
    )
    lines_df = landing.read_lines(spark, folder, chunk_bytes=10)
    assert lines_df.select(F.spark_partition_id()).distinct().count() == 4
    assert [
        row.line_number for row in find_malformed_lines(spark, folder, 10).collect()
    ] == [202]


def test_oversized_gzip_file_is_repartitioned_without_changing_rows(spark, inbox):
    edge_cases = [
        "",
        "  ",
        ",",
        "# note",
        '"a,b","",\\," c "',
        " ñ\t",
        ZONE_LINE + ",,x",
        ZONE_HEADER,
    ]
    write_landing_file(inbox, "small.csv.gz", ZONE_HEADER, ZONE_LINE)
    lines = [f"{number**3},{ZONE_LINE}" for number in range(1000)]
    folder = write_landing_file(
        inbox, "large [1] 5%.csv.gz", ZONE_HEADER, *edge_cases, *lines, line_end="\r\n"
    )
    repartitioned_df = landing.read_csv_raw(
        spark, [folder], ZONE_LAYOUT.raw_schema, chunk_bytes=10
    )
    rows_per_partition = [
        count
        for _, count in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_partition) == 1007 and max(rows_per_partition) < 350
    baseline_df = landing.read_csv_raw(spark, [folder], ZONE_LAYOUT.raw_schema)
    assert_rows_equal(collect_rows(repartitioned_df), collect_rows(baseline_df))


def test_zone_file_columns_are_resolved_by_header(spark, inbox):
    write_landing_file(
        inbox,
        "z.csv",
        "Zone,note,service_zone,LocationID,Borough",
        '"A, B",x,,7, Bronx',
    )
    assert collect_rows(landing.read_zone_file(spark, str(inbox))) == [
        ("7", " Bronx", "A, B", None)
    ]


def test_lineage_uses_explicit_load_timestamp(spark, inbox):
    raw_df = landing.read_trip_files(
        spark, write_landing_file(inbox, JANUARY, "h", ZONE_LINE), ZONE_LAYOUT
    )
    (row,) = collect_rows(
        bronze.add_lineage(raw_df, ZONE_LAYOUT, at=datetime(2020, 1, 2, tzinfo=UTC))
    )
    lineage = (
        datetime(2020, 1, 2),
        "nyctaxi_yellow_2016_2019",
        "bronze",
        "v2_locationid",
        JANUARY,
    )
    assert row[18:] == lineage


def test_bronze_reload_is_idempotent(warehouse, inbox):
    folder = write_landing_file(inbox, FEBRUARY, ZONE_HEADER, ZONE_LINE, ZONE_LINE)
    write_landing_file(inbox, "yellow_tripdata_2020-01.csv.gz", ZONE_HEADER, ZONE_LINE)
    for _ in range(2):
        summary = sorted(collect_rows(bronze.load_bronze(warehouse, folder)))
        assert summary == [("total", 2, None), ("trips_v1", 0, 22), ("trips_v2", 2, 22)]


def test_load_by_header_reroutes_files_and_quarantines_unknown_layouts(
    warehouse, inbox
):
    write_landing_file(inbox, "yellow_tripdata_2016-01[a].csv.gz", GPS_HEADER, GPS_LINE)
    dfs_by_layout = bronze.load_by_header(
        warehouse, write_landing_file(inbox, FEBRUARY, "who,knows", ZONE_LINE)
    )
    assert collect_rows(dfs_by_layout[GPS_LAYOUT].select("pickup_longitude")) == [
        ("-73.98",)
    ]
    assert dfs_by_layout[ZONE_LAYOUT].isEmpty()
    quarantined_df = warehouse.read(tables.UNKNOWN_FILES).select(
        "file_name", "records_at_risk"
    )
    assert collect_rows(quarantined_df) == [(FEBRUARY, 1)]


def test_files_load_exactly_once_despite_crash_before_ledger_write(warehouse, inbox):
    folder = write_landing_file(inbox, JANUARY, ZONE_HEADER, ZONE_LINE)
    assert bronze.load_new_files(warehouse, folder) == 1
    write_landing_file(inbox, FEBRUARY, ZONE_HEADER, ZONE_LINE, ZONE_LINE)
    with stop_before(warehouse, "replace_partitions", bronze.LOADED_FILES):
        bronze.load_new_files(warehouse, folder)
    write_landing_file(inbox, "yellow_tripdata_2009-01.csv.gz", GPS_HEADER)
    assert [bronze.load_new_files(warehouse, folder) for _ in range(2)] == [2, 3]
    assert sorted(collect_rows(bronze.loaded_file_counts(warehouse))) == [
        ("yellow_tripdata_2009-01.csv.gz", "trips_v1", 2, 0),
        (JANUARY, "trips_v2", 1, 1),
        (FEBRUARY, "trips_v2", 2, 2),
    ]


def test_line_numbers_are_correct_across_file_splits(spark, inbox, configure):
    lines = [
        "short" if number % 97 == 0 else ("1,2", "")[number % 2]
        for number in range(2, 3000)
    ]
    folder = write_landing_file(inbox, "plain.csv", "a,b", *lines)
    configure("spark.sql.files.maxPartitionBytes", "1000")
    assert landing.read_lines(spark, folder).select("block").distinct().count() > 5
    malformed_rows = find_malformed_lines(spark, folder).collect()
    assert sorted(row.line_number for row in malformed_rows) == list(
        range(97, 3000, 97)
    )
