"""End-to-end tests that compare each built-in query with an independent reference result."""

from __future__ import annotations

from hashlib import md5
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import tripmart
from tests import samples
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    collect_rows,
)
from tripmart.analytics.summaries import borough_shares
from tripmart.cli import discover_queries
from tripmart.crosscheck import crosscheck_sql
from tripmart.layouts import GPS_LAYOUT, ZONE_LAYOUT
from tripmart.plans.gold import dim_location
from tripmart.plans.silver import unified_rows

QUERIES = discover_queries()
SQL_STATEMENT_NAMES = {
    path.stem for path in Path(tripmart.__file__).parent.glob("*/sql/*.sql")
}
GPS_COLUMN_ALIASES = ", ".join(
    map(" AS ".join, zip(ZONE_LAYOUT.raw_names, GPS_LAYOUT.raw_names))
)
CONVERTED_TRIPS_SQL = f"""
    SELECT *, trip_id IN (
        SELECT trip_id FROM ({crosscheck_sql("accepted_zone_records")}) WHERE file_month IS NULL
    ) AS recovered, row_number() OVER (ORDER BY pickup_datetime, trip_id) AS fact_id
    FROM ({crosscheck_sql("silver_trips")})
"""


@pytest.mark.parametrize("name", sorted(SQL_STATEMENT_NAMES & set(QUERIES)))
def test_query_matches_reference_sql(spark, awkward_data, duck, name):
    assert_matches_sql(QUERIES[name](spark, awkward_data), duck, crosscheck_sql(name))


@pytest.mark.parametrize(
    ("name", "statement", "columns"),
    [
        ("bronze_v1_ingest", "gps_bronze_rows", "* EXCLUDE (file_name)"),
        ("bronze_v2_ingest", "zone_bronze_rows", "* EXCLUDE (file_name)"),
        ("stream_bronze_ingest", "zone_bronze_rows", "*"),
    ],
)
def test_ingestion_keeps_every_record(
    spark, awkward_data, duck, name, statement, columns
):
    bronze_df = QUERIES[name](spark, awkward_data)
    expected_sql = f"SELECT {columns} FROM ({crosscheck_sql(statement)})"
    assert_matches_sql(bronze_df.drop("ingestion_timestamp"), duck, expected_sql)
    assert bronze_df.dtypes[18] == ("ingestion_timestamp", "timestamp")
    load_times = [
        ts for (ts,) in bronze_df.select("ingestion_timestamp").distinct().collect()
    ]
    assert None not in load_times
    assert (len(load_times) > 1) == name.startswith("stream")


def test_manifest_lists_every_file(spark, awkward_data, duck):
    manifest_df = QUERIES["source_file_manifest"](spark, awkward_data)
    assert_matches_sql(
        manifest_df.drop("stored_bytes"), duck, crosscheck_sql("landed_file_sizes")
    )
    assert manifest_df.agg(F.min("stored_bytes")).first()[0] > 0


def test_full_refresh_matches_build_from_landing_files(spark, awkward_data):
    duck = connect_duckdb(awkward_data)
    duck.sql(
        "CREATE OR REPLACE VIEW zone_trips AS FROM late_zone_trips WHERE false UNION ALL BY NAME "
        f"SELECT {', '.join(ZONE_LAYOUT.raw_names)} FROM ({crosscheck_sql('zone_bronze_rows')})"
    )
    expected_sql = f"""
        SELECT table_name, ifnull(layer, 'bronze') AS layer, row_count,
            CASE table_name
                WHEN 'silver_trips'
                    THEN (SELECT sum(total_amount) FROM ({crosscheck_sql("silver_trips")}))
                WHEN 'gold_fact_trips'
                    THEN (SELECT sum(total_amount) FROM ({crosscheck_sql("gold_fact_trips")}))
            END AS revenue,
            ifnull(failed, 0) AS checks_failed, ifnull(warned, 0) AS checks_warned
        FROM (({crosscheck_sql("bronze_layer_load")})
              UNION ALL BY NAME ({crosscheck_sql("star_schema_build")}))
        LEFT JOIN ({crosscheck_sql("warehouse_quality_gate")}) ON model = table_name
        WHERE table_name <> 'total'
    """
    assert_matches_sql(
        QUERIES["warehouse_full_refresh"](spark, awkward_data), duck, expected_sql
    )


def test_silver_stream_keeps_one_valid_source_record_per_trip(
    spark, awkward_data, duck
):
    streamed_rows = collect_rows(QUERIES["stream_silver_trips"](spark, awkward_data))
    accepted_rows = (
        duck.sql(crosscheck_sql("accepted_zone_records"))
        .filter("NOT is_late")
        .fetchall()
    )
    assert sorted(row[0] for row in streamed_rows) == sorted(
        {row[0] for row in accepted_rows}
    )
    assert set(map(repr, streamed_rows)) <= {repr(row[:20]) for row in accepted_rows}


def _with_misrouted_files(data_dir: str, gps_rows: str):
    """Return a DuckDB connection with pre-July 2016 zone files moved into ``gps_trips``.

    ``gps_rows`` is a SQL predicate that selects which of the original GPS rows to keep.
    """
    duck = connect_duckdb(data_dir)
    zone_path = f"'{data_dir}/zone_trips.parquet'"
    gps_path = f"'{data_dir}/gps_trips.parquet'"
    duck.sql(
        f"CREATE OR REPLACE VIEW zone_trips AS FROM {zone_path} WHERE file_month >= '2016-07-01'"
    )
    duck.sql(
        f"CREATE OR REPLACE VIEW gps_trips AS FROM {gps_path} WHERE {gps_rows} UNION ALL BY NAME "
        f"SELECT {GPS_COLUMN_ALIASES} FROM {zone_path} WHERE file_month < '2016-07-01'"
    )
    return duck


def test_misrouted_rows_are_recovered_as_gps_rows(spark, awkward_data):
    duck = _with_misrouted_files(awkward_data, gps_rows="false")
    recovered_df = QUERIES["misfiled_trip_recovery"](spark, awkward_data).checkpoint()
    assert recovered_df.count() > 0
    backfill_sql = crosscheck_sql("gps_zone_backfill")
    assert_matches_sql(
        recovered_df.select(duck.sql(backfill_sql).columns), duck, backfill_sql
    )
    without_zones_df = recovered_df.drop("pu_location_id", "do_location_id")
    expected = duck.sql(crosscheck_sql("silver_trips_unified")).filter(
        "schema_version = 'v1_gps'"
    )
    assert_rows_equal(
        collect_rows(without_zones_df),
        expected.select(*without_zones_df.columns).fetchall(),
    )


def _with_converted_records(data_dir: str, gps_rows: str):
    """Return the ``_with_misrouted_files`` connection with GPS records added to ``zone_trips``.

    The records are converted to the zone schema and have a null ``file_month``.
    """
    duck = _with_misrouted_files(data_dir, gps_rows)
    duck.sql(f"CREATE TABLE placed AS {crosscheck_sql('gps_zone_backfill')}")
    zone_subqueries = [
        f"(SELECT ifnull(min({zone_col}), 264) FROM placed p "
        f"WHERE p.{prefix}_longitude = try_cast(g.{prefix}_longitude AS DOUBLE) "
        f"AND p.{prefix}_latitude = try_cast(g.{prefix}_latitude AS DOUBLE))::VARCHAR"
        for prefix, zone_col in (
            ("pickup", "pu_location_id"),
            ("dropoff", "do_location_id"),
        )
    ]
    duck.sql(f"""
        CREATE TABLE both_layouts AS FROM zone_trips UNION ALL
        SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
            rate_code, store_and_fwd_flag, {", ".join(zone_subqueries)},
            CASE upper(trim(payment_type, ' '))
                WHEN 'CREDIT' THEN '1' WHEN 'CREDIT CARD' THEN '1' WHEN 'CASH' THEN '2'
                WHEN 'NO CHARGE' THEN '3' WHEN 'DISPUTE' THEN '4' ELSE '5'
            END,
            fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, NULL, total_amount,
            NULL, NULL, NULL
        FROM gps_trips g
    """)
    duck.sql("CREATE OR REPLACE VIEW zone_trips AS FROM both_layouts")
    return duck


def test_repaired_silver_matches_build_from_converted_records(spark, awkward_data):
    repaired_df = QUERIES["misfiled_trip_repair"](spark, awkward_data)
    duck = _with_converted_records(awkward_data, gps_rows="false")
    assert_matches_sql(repaired_df, duck, CONVERTED_TRIPS_SQL)


def test_full_history_star_schema_matches_build_from_converted_records(
    spark, awkward_data
):
    expected_sql = f"""
        SELECT year, month(t.pickup_datetime)::INTEGER AS month,
            ifnull(z.region_group, 'Desconocido') AS region_group, count(*) AS trips,
            count(*) FILTER (recovered) AS gps_era_trips,
            count(DISTINCT datetime_id) AS pickup_minutes,
            count(*) FILTER (hour(t.pickup_datetime) IN (7, 8, 9, 17, 18, 19)) AS rush_hour_trips,
            min(fact_id) AS first_fact_id, max(fact_id) AS last_fact_id,
            sum(f.trip_distance) AS miles, sum(f.total_amount) AS revenue
        FROM ({crosscheck_sql("gold_fact_trips")}) f JOIN ({CONVERTED_TRIPS_SQL}) t USING (fact_id)
        LEFT JOIN ({crosscheck_sql("unique_zones")}) z ON z.location_id = f.pu_location_id
        GROUP BY 1, 2, 3
    """.replace("NOT IN (2016, 2017, 2018, 2019)", "NOT BETWEEN 2009 AND 2019")
    duck = _with_converted_records(awkward_data, gps_rows="true")
    assert_matches_sql(
        QUERIES["full_history_star_build"](spark, awkward_data), duck, expected_sql
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, awkward_data, duck):
    scores = QUERIES["trip_anomaly_scores"](spark, awkward_data).toArrow()
    trips = duck.sql(crosscheck_sql("silver_trips")).fetchall()
    assert sorted(scores["trip_id"].to_pylist()) == sorted(trip[0] for trip in trips)
    assert all(
        0 <= score < float("inf") for score in scores["anomaly_score"].to_pylist()
    )


def test_borough_history_counts_each_trip_once(spark, awkward_data):
    expected_sql = f"""
        WITH trips AS (
            SELECT DISTINCT trip_id, year(pickup_datetime)::INTEGER AS year,
                ifnull(pu_location_id, 264) AS location_id
            FROM (({crosscheck_sql("gps_zone_backfill")}) UNION ALL BY NAME
                  FROM ({crosscheck_sql("silver_trips_unified")}) WHERE schema_version <> 'v1_gps')
        )
        SELECT year, ifnull(z.borough, 'Unknown') AS borough, count(*) AS trips,
            count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
        FROM trips LEFT JOIN ({crosscheck_sql("unique_zones")}) z USING (location_id)
        GROUP BY 1, 2
    """
    history_df = QUERIES["borough_history"](spark, awkward_data)
    assert_matches_sql(
        history_df, _with_misrouted_files(awkward_data, gps_rows="true"), expected_sql
    )


def test_same_trip_id_is_counted_in_each_borough(spark):
    raw_df = samples.create_zone_trips_df(
        spark, *(samples.zone_record(pulocationid=zone) for zone in "112")
    )
    lookup_df = samples.create_df(
        spark, "zone_lookup", [("1", "Bronx", "a", ""), ("2", "EWR", "b", "")]
    )
    shares_df = borough_shares(
        unified_rows(raw_df, ZONE_LAYOUT), dim_location(lookup_df)
    )
    assert sorted(collect_rows(shares_df)) == [
        (2019, "Bronx", 1, 0.5),
        (2019, "EWR", 1, 0.5),
    ]


def test_trip_id_hashes_shortest_representation_of_large_distances(spark):
    distances = [
        "2.0E23",
        "1.0E23",
        "-2.277E23",
        "1.2345678901234568E17",
        "3.1",
        "Infinity",
    ]
    raw_df = samples.create_zone_trips_df(
        spark, *(samples.zone_record(trip_distance=d) for d in distances)
    )
    keys = [
        f"22019-03-09 17:05:102019-03-09 17:17:40{distance}" for distance in distances
    ]
    trip_ids = [row.trip_id for row in unified_rows(raw_df, ZONE_LAYOUT).collect()]
    assert trip_ids == [md5(key.encode()).hexdigest() for key in keys]


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("warehouse_full_refresh", 8),
        ("bronze_ingest_by_header", 0),
        ("bronze_resumable_load", 0),
        ("source_schema_inference", 0),
        ("fact_zone_drill_through", 0),
        ("fact_incremental_append", 0),
        ("fact_year_backfill", 0),
        ("silver_late_upsert", 0),
        ("warehouse_incremental_refresh", 0),
        ("delivery_withdrawal", 0),
        ("raw_column_profile", 36),
        ("strict_typing_failures", 33),
        ("approx_key_cardinality", 1),
        ("revenue_drilldown", 0),
        ("gps_hotspot_areas", 0),
        ("gps_zone_backfill", 0),
        ("pickup_point_clusters", 0),
        ("zone_flow_rank", 0),
        ("zone_fastest_paths", 0),
        ("zone_communities", 0),
        ("stream_zone_demand", 0),
        ("stream_delivery_quality", 0),
        ("model_holdout_scores", 3),
        ("trip_anomaly_scores", 0),
    ],
)
def test_query_handles_empty_tables(spark, tmp_path, name, rows):
    assert (
        len(QUERIES[name](spark, samples.write_dataset(tmp_path, {})).collect()) == rows
    )
