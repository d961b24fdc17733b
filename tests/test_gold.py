"""Test the star schema's contents and storage layout."""

from __future__ import annotations

import inspect
from datetime import date, datetime
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, collect_rows
from tests.samples import create_zone_trips_df, zone_record
from tripmart.analytics.reports import REPORTS, publish_report
from tripmart.analytics.star import star_join
from tripmart.crosscheck import crosscheck_sql
from tripmart.plans import gold, inspection, refresh, silver, tables
from tripmart.quality.reconciliation import compare_layers
from tripmart.sources.dataset import Dataset
from tripmart.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def built(spark, awkward_data, tmp_path_factory) -> Warehouse:
    dataset = Dataset(spark, awkward_data)
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("star")), namespace_prefix="built_"
    )
    refresh.build_star_schema(warehouse, dataset.zone_trips(), dataset.zone_lookup())
    return warehouse


def test_fact_trips_rounds_measures_and_fills_nulls(spark):
    missing_values = {
        "pulocationid": None,
        "congestion_surcharge": None,
        "passenger_count": "0",
    }
    record = zone_record(
        trip_distance="0.004", total_amount="1.005", tip_amount="-1", **missing_values
    )
    facts = gold.fact_trips(silver.clean_trips(create_zone_trips_df(spark, record)))
    assert facts.columns == list(gold.FACT_COLUMNS)
    assert collect_rows(facts) == [
        (1, 201903091705, 2, 1, 264, 3, 1, 0.0, 12.5, 0.0, 1.01, 0.0, 2019)
    ]


def test_dim_datetime_has_one_row_per_minute_with_calendar_attributes(spark):
    trips = silver.clean_trips(
        create_zone_trips_df(spark, zone_record(), zone_record("2019-03-09 17:05:59"))
    )
    assert collect_rows(gold.dim_datetime(trips)) == [
        (
            *(201903091705, datetime(2019, 3, 9, 17, 5), 2019, 1, 3, "March", 9, 17, 5),
            *(7, "Saturday", True, True, "tarde", date(2019, 3, 9)),
        )
    ]


def test_static_dimensions(spark):
    assert [row.vendor_id for row in gold.dim_vendor(spark).collect()] == [
        -1,
        1,
        2,
        3,
        4,
    ]
    payments = gold.dim_payment(spark).collect()
    assert [row.payment_code for row in payments if row.generates_tip] == ["CRD"]
    assert [row.payment_id for row in payments if row.is_digital] == [1, 3, 4]


def test_tables_are_registered_in_catalog_with_year_partitions(spark, built):
    view_names = {
        view.viewName for view in spark.sql("SHOW VIEWS IN built_gold").collect()
    }
    assert view_names == {table.name for table in (*tables.DIMENSIONS, tables.FACT)}
    for table in (tables.FACT, tables.DIM_DATETIME):
        partitions = spark.sql(f"SHOW PARTITIONS {built.register(table)}")
        assert collect_rows(partitions) == [
            (f"year={year}",) for year in range(2016, 2020)
        ]


@pytest.mark.parametrize(
    "table", [tables.FACT, tables.DIM_DATETIME], ids=lambda table: table.name
)
def test_files_are_sorted_with_disjoint_key_ranges(built, table):
    key_ranges = []
    for path in built.read(table).inputFiles():
        rows = (
            pq.ParquetFile(urlparse(path).path).read(list(table.cluster_by)).to_pylist()
        )
        keys = [
            (path.split("/")[-2], *(row[name] for name in table.cluster_by))
            for row in rows
        ]
        assert keys == sorted(keys)
        key_ranges.append((keys[0], keys[-1]))
    assert all(left[1] < right[0] for left, right in pairwise(sorted(key_ranges)))


def test_drill_through_prunes_by_year_and_zone(built, capsys):
    filtered_facts = inspection.drill_through(built, year=2018, zone=12)
    all_rows = built.read(tables.FACT).collect()
    expected = [row for row in all_rows if (row.year, row.pu_location_id) == (2018, 12)]
    assert expected and sorted(filtered_facts.collect()) == sorted(expected)
    filtered_facts.explain("formatted")
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("PartitionFilters") and "= 2018" in line for line in plan_lines
    )
    assert any("EqualTo(pu_location_id,12)" in line for line in plan_lines)


def test_star_join_keeps_unmatched_facts(built):
    facts, dim_datetime, vendors, payments = map(
        built.read,
        (tables.FACT, tables.DIM_DATETIME, tables.DIM_VENDOR, tables.DIM_PAYMENT),
    )
    joined = star_join(facts, dim_datetime.filter("year <> 2017"), vendors, payments)
    assert joined.count() == facts.count()
    assert collect_rows(
        joined.filter("day_name IS NULL").select("year").distinct()
    ) == [(2017,)]


def test_reconciliation_detects_inconsistent_years(built):
    trips, facts, dim_datetime = map(
        built.read, (tables.SILVER, tables.FACT, tables.DIM_DATETIME)
    )
    surcharge = F.when(F.col("year") == 2019, 0.01).otherwise(0)
    corrupted_facts = facts.filter("fact_id <> 2").withColumn(
        "total_amount", facts.total_amount + surcharge
    )
    report = compare_layers(gold.unnumbered_facts(trips), corrupted_facts, dim_datetime)
    assert sorted(
        row.year for row in report.filter(~F.col("consistent")).collect()
    ) == [2016, 2019]


@pytest.mark.parametrize("name", ["tip_rate_by_borough_month", "pickup_coverage_gaps"])
def test_reports_are_published_from_stored_tables(spark, built, duck, name):
    publish_report(built, name)
    assert_matches_sql(spark.table(f"built_gold.{name}"), duck, crosscheck_sql(name))


def test_report_input_tables_match_signatures():
    allowed_tables = {
        "facts": [tables.FACT],
        "minutes": [tables.DIM_DATETIME],
        "pickups": [tables.DIM_DATETIME],
        "zones": [tables.DIM_LOCATION],
        "vendors": [tables.DIM_VENDOR],
        "payments": [tables.DIM_PAYMENT],
        "rows": [tables.FACT],
        "trips": [tables.SILVER, tables.UNIFIED],
        "unified": [tables.UNIFIED],
    }
    for report, *inputs in REPORTS.values():
        arguments = inspect.signature(report).bind(*inputs).arguments
        assert all(table in allowed_tables[name] for name, table in arguments.items())
