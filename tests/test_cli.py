"""End-to-end tests that invoke the CLI as a scheduler would."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from tests import samples
from tests.samples import (
    GPS_HEADER,
    GPS_LINE,
    ZONE_HEADER,
    ZONE_LINE,
    write_landing_file,
    zone_record,
)
from tests.stops import stop_before
from tripmart.cli import main
from tripmart.plans import tables
from tripmart.plans.refresh import build_star_schema, full_refresh
from tripmart.sources.dataset import Dataset


@pytest.fixture
def paths(spark, tmp_path) -> dict[str, list[str]]:
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir, "yellow_tripdata_2019-03.csv.gz", ZONE_HEADER, ZONE_LINE
    )
    write_landing_file(
        landing_dir, "yellow_tripdata_2012-05.csv.gz", GPS_HEADER, GPS_LINE
    )
    write_landing_file(
        tmp_path,
        "zones.csv",
        "LocationID,Borough,Zone,service_zone",
        "12,Bronx,Park,Outer",
    )
    option_paths = {
        "landing": landing_dir,
        "zones": tmp_path / "zones.csv",
        "warehouse": tmp_path / "tables",
    }
    return {name: [f"--{name}", str(path)] for name, path in option_paths.items()}


def test_refresh_exits_with_zero_on_warnings_and_one_on_errors(paths, tmp_path, capsys):
    command = ["refresh", *paths["landing"], *paths["zones"], *paths["warehouse"]]
    assert main(command) == 0
    unknown_vendor_line = "9" + ZONE_LINE[1:]
    write_landing_file(
        tmp_path / "landing",
        "yellow_tripdata_2019-04.csv.gz",
        ZONE_HEADER,
        unknown_vendor_line,
    )
    assert main(command) == 1
    assert "gold_fact_trips.vendor_id: relationships" in capsys.readouterr().err


def test_interrupted_refresh_leaves_tables_intact_and_can_be_retried(
    spark, warehouse, paths
):
    def get_row_counts() -> list[int]:
        table_names = (
            warehouse.qualified_name(table) for table in (tables.SILVER, tables.FACT)
        )
        return [spark.table(name).count() for name in table_names]

    landing_dir = paths["landing"][1]
    zones_path = paths["zones"][1]
    full_refresh(warehouse, landing_dir, zones_path)
    write_landing_file(
        Path(landing_dir),
        "yellow_tripdata_2019-04.csv.gz",
        ZONE_HEADER,
        "1" + ZONE_LINE[1:],
    )
    with stop_before(warehouse, "replace", tables.FACT):
        full_refresh(warehouse, landing_dir, zones_path)
    assert get_row_counts() == [2, 1]
    assert full_refresh(
        warehouse, landing_dir, zones_path
    ).errors() == [] and get_row_counts() == [2, 2]


def test_inspect_shows_files_and_inferred_schemas(paths, capsys):
    for view, expected in (("files", "trips_v2"), ("schemas", "timestamp")):
        assert main(["inspect", "--show", view, *paths["landing"]]) == 0
        assert expected in capsys.readouterr().out


def test_pipeline_steps_run_individually(spark, paths, tmp_path, capsys):
    assert main(["inspect", *paths["landing"]]) == 0
    assert (
        main(["load", "--mode", "new-files", *paths["landing"], *paths["warehouse"]])
        == 0
    )
    assert (
        main(["build", "--unified", "--strict", *paths["zones"], *paths["warehouse"]])
        == 0
    )
    late_dir = tmp_path / "late"
    samples.write_delivery(late_dir, "first", zone_record("2017-01-01 00:00:00"))
    for mode in ("append", "upsert"):
        assert (
            main(["late", mode, "--deliveries", str(late_dir), *paths["warehouse"]])
            == 0
        )
    assert (
        main(
            ["stream", "region-revenue", "--source", str(late_dir), *paths["warehouse"]]
        )
        == 0
    )
    assert main(["report", "monthly_kpi_growth", *paths["warehouse"]]) == 0
    assert spark.table("gold.monthly_kpi_growth").count() == 2
    assert main(["check", *paths["warehouse"]]) == 0
    assert main(["check", "--unified", *paths["warehouse"]]) == 1
    assert "silver_trips_unified.pu_location_id: not_null" in capsys.readouterr().err
    table_names = (
        "silver.silver_trips_unified",
        "silver.silver_trips_current",
        "gold.gold_fact_trips",
    )
    assert [spark.table(name).count() for name in table_names] == [2, 2, 2]
    assert (
        spark.table("gold.region_daily_revenue").first().region_group
        == "Outer Boroughs"
    )


def test_interrupted_star_schema_build_can_be_retried_and_corrected(
    spark, warehouse, tmp_path, capsys
):
    records = [
        zone_record(),
        zone_record("2017-01-01 00:00:00", received_at=datetime(2017, 2, 1)),
    ]
    dataset = Dataset(spark, samples.write_dataset(tmp_path, {"zone_trips": records}))
    with stop_before(warehouse, "replace", tables.DIM_DATETIME):
        build_star_schema(warehouse, dataset.zone_trips(), dataset.zone_lookup())
    build_star_schema(warehouse, dataset.zone_trips(), dataset.zone_lookup())
    assert [warehouse.read(table).count() for table in tables.STAR_SCHEMA] == [
        2,
        2,
        0,
        5,
        6,
        2,
    ]

    delivery_args = ["--deliveries", f"{tmp_path}/zone_trips.parquet"]
    repair_command = [
        "repair",
        *delivery_args,
        "--outlines",
        f"{tmp_path}/zone_outlines.parquet",
    ]
    for command in (
        ["withdraw", "2017-02-01", *delivery_args],
        repair_command,
        ["publish"],
        ["reconcile"],
    ):
        assert main([*command, "--warehouse", warehouse.root]) == 0
    published_df = spark.table("gold.published_fact_trips").select("fact_id", "year")
    assert published_df.collect() == [(1, 2019)]
    assert "true" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "payment_text_audit",
                "--data",
                awkward_data,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output_path).filter("payment_text = 'CRÉDITO'").count() == 1
    )
