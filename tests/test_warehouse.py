"""Tests for table overwrites, partition overwrites and appends, including mid-write failures."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tripmart.plans.inspection import preview, table_sizes
from tripmart.sources import scratch
from tripmart.sources.dataset import Dataset
from tripmart.sources.inline import inline_table
from tripmart.sources.warehouse import Table, Warehouse

UNPARTITIONED_TABLE = Table("silver", "plain")
PARTITIONED_TABLE = Table("gold", "yearly", partition_by="year")


@pytest.fixture
def rows(spark):
    return lambda *records: inline_table(spark, records, "year int, text string")


def read_verified_rows(warehouse: Warehouse, table: Table) -> list[tuple]:
    """Return the table's sorted rows, asserting that file and catalog reads match."""
    file_rows = sorted(collect_rows(warehouse.read(table)), key=repr)
    catalog_df = warehouse.spark.table(warehouse.qualified_name(table)).select(
        "year", "text"
    )
    assert sorted(collect_rows(catalog_df), key=repr) == file_rows
    return file_rows


@pytest.mark.parametrize(
    "table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=lambda table: table.name
)
def test_replace_overwrites_without_breaking_existing_readers(warehouse, rows, table):
    old_snapshot_df = warehouse.replace(table, rows((2018, "old"), (None, "old")))
    assert read_verified_rows(warehouse, table) == [(2018, "old"), (None, "old")]
    warehouse.replace(table, rows((2019, "new")))
    assert read_verified_rows(warehouse, table) == [(2019, "new")]
    assert old_snapshot_df.count() == 2
    warehouse.replace(table, rows())
    assert read_verified_rows(warehouse, table) == []


@pytest.mark.parametrize("write", ["replace", "replace_partitions", "append"])
def test_failed_write_leaves_table_unchanged(warehouse, rows, write):
    warehouse.replace(PARTITIONED_TABLE, rows((2018, "old")))
    text_col = F.when(F.col("id") == 99, F.raise_error(F.lit("stopped"))).otherwise(
        "new"
    )
    failing_df = warehouse.spark.range(100).select(
        F.lit(2018).alias("year"), text_col.alias("text")
    )
    with pytest.raises(Exception, match="stopped"):
        getattr(warehouse, write)(PARTITIONED_TABLE, failing_df)
    assert read_verified_rows(warehouse, PARTITIONED_TABLE) == [(2018, "old")]
    warehouse.replace_partitions(PARTITIONED_TABLE, rows((2019, "new")))
    assert read_verified_rows(warehouse, PARTITIONED_TABLE) == [
        (2018, "old"),
        (2019, "new"),
    ]


def test_partitions_are_replaced_cleared_and_appended_to(warehouse, rows):
    warehouse.replace(PARTITIONED_TABLE, rows((2016, "a"), (2017, "a"), (2018, "a")))
    warehouse.replace_partitions(PARTITIONED_TABLE, rows((2018, "b")), clear=[2017])
    warehouse.append(PARTITIONED_TABLE, rows((2016, "c"), (2018, "c"), (2019, "c")))
    expected = [(2016, "a"), (2016, "c"), (2018, "b"), (2018, "c"), (2019, "c")]
    assert read_verified_rows(warehouse, PARTITIONED_TABLE) == expected
    assert collect_rows(table_sizes(warehouse, [PARTITIONED_TABLE])) == [
        ("yearly", "gold", 5, 2, 3)
    ]
    assert (
        collect_rows(preview(warehouse.read(PARTITIONED_TABLE), 2, ["text", "year"]))
        == expected[0:3:2]
    )


def test_superseded_folders_are_listed_but_not_deleted(warehouse, rows):
    for text in "ab":
        warehouse.replace(PARTITIONED_TABLE, rows((2018, text)))
    for text in "cd":
        warehouse.replace_partitions(PARTITIONED_TABLE, rows((2019, text)))
    folders = [
        Path(urlparse(folder).path)
        for folder in warehouse.superseded_folders(PARTITIONED_TABLE)
    ]
    assert [folder.parts[-2:] for folder in folders] == [
        ("snapshot=1", "patch=0"),
        ("snapshot=2", "patch=1"),
    ]
    assert all(folder.exists() for folder in folders)


def test_table_can_be_registered_from_existing_files(spark, tmp_path, rows):
    root = str(tmp_path / "it's here")
    Warehouse(spark, root, "orc").replace(PARTITIONED_TABLE, rows((2018, "kept")))
    reopened = Warehouse(spark, root, "orc", namespace_prefix="reopened_")
    reopened.register(PARTITIONED_TABLE)
    assert reopened.qualified_name(PARTITIONED_TABLE) == "reopened_gold.yearly"
    assert read_verified_rows(reopened, PARTITIONED_TABLE) == [(2018, "kept")]


def test_conflicting_managed_table_is_renamed_without_data_loss(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "new"), namespace_prefix="taken_")
    spark.sql(f"CREATE SCHEMA taken_silver LOCATION '{tmp_path}/old'")
    rows((2018, "theirs")).write.saveAsTable("taken_silver.plain")
    warehouse.replace(UNPARTITIONED_TABLE, rows((2019, "ours")))
    assert read_verified_rows(warehouse, UNPARTITIONED_TABLE) == [(2019, "ours")]
    (backup_table,) = spark.catalog.listTables("taken_silver", "plain_replaced_*")
    assert collect_rows(spark.table(f"taken_silver.{backup_table.name}")) == [
        (2018, "theirs")
    ]


def test_replace_is_atomic_for_catalog_readers(spark, warehouse, rows):
    warehouse.replace(PARTITIONED_TABLE, rows((2018, "old"), (2019, "old")))
    original_sql, observed_states = spark.sql, []

    def spy_on_sql(statement: str):
        result = original_sql(statement)
        observed_states.append(
            [
                row.text
                for row in spark.table(
                    warehouse.qualified_name(PARTITIONED_TABLE)
                ).collect()
            ]
        )
        return result

    with patch.object(spark, "sql", spy_on_sql):
        warehouse.replace(PARTITIONED_TABLE, rows((2018, "new"), (2019, "new")))
    assert [state for state, _ in groupby(observed_states)] == [
        ["old"] * 2,
        ["new"] * 2,
    ]


def test_temporary_warehouse_does_not_overwrite_persistent_catalog_entries(
    spark, warehouse, rows
):
    warehouse.replace(UNPARTITIONED_TABLE, rows((2018, "lasting")))
    temp_warehouse = Dataset(spark, "unused").new_warehouse()
    temp_warehouse.replace(UNPARTITIONED_TABLE, rows((2018, "trial")))
    assert [
        read_verified_rows(wh, UNPARTITIONED_TABLE)[0][1]
        for wh in (warehouse, temp_warehouse)
    ] == ["lasting", "trial"]


def test_retire_deletes_only_superseded_folders_from_current_run(
    spark, warehouse, rows
):
    warehouse.replace_partitions(PARTITIONED_TABLE, rows((2019, "earlier run")))
    reopened = Warehouse(spark, warehouse.root)
    for year in (2018, 2019, 2019, 2019):
        reopened.replace_partitions(PARTITIONED_TABLE, rows((year, "later")))
    reopened.retire(PARTITIONED_TABLE)
    assert [
        path.rsplit("/", 1)[1]
        for path in reopened.superseded_folders(PARTITIONED_TABLE)
    ] == ["patch=1"]
    assert read_verified_rows(reopened, PARTITIONED_TABLE) == [
        (2018, "later"),
        (2019, "later"),
    ]


def test_timestamps_have_parquet_statistics_regardless_of_session_config(
    spark, warehouse, configure
):
    configure("spark.sql.parquet.outputTimestampType", "INT96")
    (path,) = warehouse.replace(
        UNPARTITIONED_TABLE, spark.sql("SELECT now() AS time")
    ).inputFiles()
    assert (
        pq.read_metadata(urlparse(path).path)
        .row_group(0)
        .column(0)
        .statistics.has_min_max
    )
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_invalid_operations_raise_descriptive_errors(warehouse, rows):
    with pytest.raises(LookupError, match="gold.yearly has not been built"):
        warehouse.read(PARTITIONED_TABLE)
    warehouse.replace(PARTITIONED_TABLE, rows((2018, "a")))
    with pytest.raises(ValueError, match="yearly is stored as"):
        warehouse.append(
            PARTITIONED_TABLE, rows((2018, "b")).withColumn("more", F.lit(1))
        )
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.replace_partitions(UNPARTITIONED_TABLE, rows())


def test_scratch_scope_deletes_only_its_own_folders(spark):
    outer_dir = Path(urlparse(scratch.new_folder(spark, "outer")).path)
    with scratch.scratch_scope():
        inner_dir = Path(urlparse(scratch.new_folder(spark, "inner")).path)
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()
    assert outer_dir.parent == Path(urlparse(scratch.get_checkpoint_root(spark)).path)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert scratch.get_checkpoint_root(configured_session) == "hdfs:///shared"
