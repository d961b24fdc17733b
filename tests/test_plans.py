"""Tests for the physical plan properties that determine whether the jobs scale."""

from __future__ import annotations

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.samples import (
    create_df,
    gps_record,
    write_landing_file,
    create_zone_trips_df,
    zone_record,
)
from tripmart.analytics import maps, queries, star
from tripmart.operators.joins import broadcast_if_small, find_new_rows
from tripmart.plans import gold, refresh, silver
from tripmart.quality.gate import check_warehouse
from tripmart.quality.suites import STAR_SCHEMA_CHECKS
from tripmart.sources import scratch
from tripmart.sources.dataset import Dataset
from tripmart.sources.landing import summarize_files


@pytest.fixture
def plan(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(params=["sf0.001", "sf0.1"])
def dataset(spark, data_root, request) -> Dataset:
    return Dataset(spark, str(data_root / request.param))


def test_silver_partially_deduplicates_before_single_shuffle(plan, dataset):
    plan_text = plan(silver.clean_trips(dataset.zone_trips()))
    _, before_shuffle = plan_text.split("Exchange")
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "Python" not in plan_text


def test_silver_parses_each_timestamp_once(plan, dataset):
    plan_text = plan(silver.clean_trips(dataset.zone_trips()), "formatted")
    assert plan_text.count("try_cast(tpep_pickup_datetime") == 1


def test_unified_trips_has_no_shuffle(plan, dataset):
    assert "Exchange" not in plan(
        silver.unified_trips(dataset.gps_trips(), dataset.zone_trips())
    )


def test_fact_ids_are_assigned_without_global_window(spark, plan):
    plan_text = plan(
        gold.fact_trips(silver.clean_trips(create_zone_trips_df(spark, zone_record())))
    )
    assert "SinglePartition" not in plan_text and "Window" not in plan_text


def test_reports_scan_once_with_column_pruning(spark, plan, awkward_data):
    grid_plan = plan(queries.gps_pickup_grid(spark, awkward_data), "formatted")
    (grid_read_schema,) = re.findall("ReadSchema: .*", grid_plan)
    assert grid_read_schema.count(":string") == 4
    trend_plan = plan(queries.daily_revenue_trend(spark, awkward_data), "formatted")
    (trend_read_schema,) = re.findall("ReadSchema: .*vendorid.*", trend_plan)
    assert "fare_amount" not in trend_read_schema
    assert "Cartesian" not in trend_plan and "NestedLoop" not in trend_plan


def test_summarize_files_has_no_sort_before_shuffle(spark, plan, tmp_path):
    plan_text = plan(
        summarize_files(spark, write_landing_file(tmp_path, "any.csv.gz", "a,b", "1,2"))
    )
    assert "Sort" not in plan_text.split("Exchange")[-1]


def test_broadcast_if_small_respects_size_threshold(spark, plan, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_df = spark.range(1000)
    small_df = spark.range(10)
    assert "BroadcastHashJoin" in plan(
        large_df.join(broadcast_if_small(small_df, 560), "id")
    )
    assert "Broadcast" not in plan(
        large_df.join(broadcast_if_small(small_df, 559), "id")
    )


def test_small_batch_filters_existing_keys_before_shuffle(spark, plan):
    plan_text = plan(find_new_rows(spark.range(10), spark.range(10**12), ["id"]))
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(0, 1000000000000", plan_text
    )


def test_full_datetime_dimension_is_not_broadcast(spark, plan):
    timestamp_col = F.timestamp_seconds(1_451_606_400 + 60 * F.col("id")).alias(
        "pickup_datetime"
    )
    datetime_df = gold.dim_datetime(spark.range(2_103_840).select(timestamp_col))
    facts_df = gold.unnumbered_facts(
        silver.accepted_rows(create_zone_trips_df(spark, zone_record()))
    )
    plan_text = plan(
        star.star_join(
            facts_df, datetime_df, gold.dim_vendor(spark), gold.dim_payment(spark)
        )
    )
    assert "SortMergeJoin [datetime_id" in plan_text


def test_star_build_avoids_scratch_copy_and_quality_gate_scans_facts_three_times(
    spark, warehouse, plan
):
    with patch.object(
        scratch, "new_folder", side_effect=AssertionError("a scratch copy")
    ):
        raw_df = create_zone_trips_df(spark, zone_record())
        refresh.build_star_schema(
            warehouse, raw_df, create_df(spark, "zone_lookup", [])
        )
    plan_text = plan(check_warehouse(warehouse, STAR_SCHEMA_CHECKS), "formatted")
    assert len(re.findall("Location: .*/gold_fact_trips/", plan_text)) == 3


def test_map_reports_push_down_bounding_box_filter(spark, warehouse, plan):
    raw_dfs = create_df(spark, "gps_trips", [gps_record()]), create_zone_trips_df(spark)
    plan_text = plan(
        maps.pickup_grid(refresh.build_unified(warehouse, *raw_dfs)), "formatted"
    )
    assert "GreaterThanOrEqual(pickup_longitude" in plan_text
