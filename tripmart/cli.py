"""The command line: one sub-command for each job that a scheduler would run."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.analytics import queries as analytics_queries
from tripmart.analytics.reports import REPORTS, publish_report
from tripmart.layouts import LAYOUTS
from tripmart.models import queries as model_queries
from tripmart.plans import bronze, corrections, incremental, inspection, refresh, tables
from tripmart.plans import queries as plan_queries
from tripmart.plans.silver import SilverRules
from tripmart.quality import publishing, reconciliation, suites
from tripmart.quality import queries as quality_queries
from tripmart.quality.gate import QualityGateFailed, run_quality_gate
from tripmart.session import build_session
from tripmart.sources.landing import read_zone_file
from tripmart.sources.warehouse import Warehouse
from tripmart.streaming import dashboards, ingest
from tripmart.streaming import queries as streaming_queries
from tripmart.streaming.sources import DELIVERY_SCHEMA, stream_deliveries

QueryFunction = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, QueryFunction]:
    """Every function of a ``queries`` module that runs on a dataset folder, by name."""
    modules = (
        plan_queries,
        quality_queries,
        analytics_queries,
        streaming_queries,
        model_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def _show(df: DataFrame, rows: int = 200) -> None:
    df.show(rows, truncate=60)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.format, args.namespace_prefix)


def _read_deliveries(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(args.deliveries)


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the landed files, their inferred types, or those whose header belies their name."""
    views = {
        "files": inspection.file_manifest,
        "schemas": inspection.infer_schemas,
        "mismatches": lambda *folder: inspection.check_layouts(*folder).filter(
            "mismatch"
        ),
    }
    listing = views[args.show](spark, args.landing)
    _show(listing.orderBy(listing.columns[:2]), rows=100_000)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the landed trip files into the bronze layer."""
    warehouse = _open_warehouse(spark, args)
    loaders = {
        "by-name": bronze.load_bronze,
        "by-header": bronze.load_by_header,
        "new-files": bronze.load_new_files,
    }
    loaders[args.mode](warehouse, args.landing)
    _show(bronze.layer_summary(warehouse, list(tables.BRONZE.values())))


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild silver and gold from the stored bronze layer."""
    warehouse = _open_warehouse(spark, args)
    zone_raw = warehouse.read(tables.ZONE_BRONZE)
    lookup = read_zone_file(spark, args.zones)
    refresh.build_star_schema(
        warehouse, zone_raw, lookup, SilverRules(strict=args.strict)
    )
    if args.unified:
        refresh.build_unified(
            warehouse, warehouse.read(tables.GPS_BRONZE), zone_raw, args.strict
        )
    _show(inspection.table_sizes(warehouse, tables.STAR_SCHEMA))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the quality checks; exit with 1 on errors, but not on warnings."""
    checks = suites.ALL_CHECKS if args.unified else suites.STAR_SCHEMA_CHECKS
    gate = run_quality_gate(_open_warehouse(spark, args), checks)
    _show(gate.summary().orderBy("model"))
    gate.raise_on_errors()


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Hold silver, the facts and the time dimension against each other, year by year."""
    _show(reconciliation.reconcile(_open_warehouse(spark, args)).orderBy("year"))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the facts that pass their checks, and hold back the others."""
    publishing.publish_checked_facts(_open_warehouse(spark, args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, build and check in one go."""
    warehouse = _open_warehouse(spark, args)
    rules = SilverRules(strict=args.strict)
    gate = refresh.full_refresh(warehouse, args.landing, args.zones, rules)
    _show(refresh.refresh_report(warehouse, gate).orderBy("layer", "table_name"))
    gate.raise_on_errors()


def _late(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take in late deliveries without a full rebuild."""
    warehouse = _open_warehouse(spark, args)
    jobs = {
        "refresh": corrections.refresh_incrementally,
        "upsert": incremental.upsert_silver,
        "append": incremental.append_late_facts,
        "backfill": incremental.backfill_fact_years,
    }
    jobs[args.mode](warehouse, _read_deliveries(spark, args))


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take one of the deliveries that the warehouse was built from back out."""
    arrival = args.received_at.replace(tzinfo=UTC)
    corrections.withdraw_delivery(
        _open_warehouse(spark, args), _read_deliveries(spark, args), arrival
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the trips of early 2016 that were read under the wrong layout."""
    outlines = spark.read.parquet(args.outlines)
    corrections.repair_misfiled(
        _open_warehouse(spark, args), _read_deliveries(spark, args), outlines
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from a folder of CSV files (bronze) or of Parquet deliveries."""
    warehouse = _open_warehouse(spark, args)
    batch = args.files_per_batch
    every = args.every
    if args.target == "bronze":
        streams = [
            ingest.start_bronze_stream(warehouse, args.source, layout, batch, every)
            for layout in LAYOUTS
        ]
    else:
        inputs = [stream_deliveries(spark, args.source, batch)]
        if args.target == "region-revenue":
            inputs.append(warehouse.read(tables.DIM_LOCATION))
        starters = {
            "silver": ingest.start_silver_stream,
            "zone-demand": dashboards.start_zone_demand_stream,
            "region-revenue": dashboards.start_region_revenue_stream,
            "delivery-quality": dashboards.start_delivery_quality_stream,
        }
        streams = [starters[args.target](warehouse, *inputs, interval=every)]
    for stream in streams:
        stream.awaitTermination()


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute reports from the stored warehouse and publish them as gold tables."""
    for name in args.names:
        _show(publish_report(_open_warehouse(spark, args), name))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a dataset folder."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tripmart", description="Build and query a trip warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    paths = {
        "warehouse": "the folder that holds the tables",
        "landing": "the folder of gzipped CSV trip files",
        "zones": "the zone lookup CSV file",
        "deliveries": "Parquet files of raw records with file_month and received_at",
        "outlines": "Parquet files with the polygons of the zones",
        "source": "the folder to watch",
        "data": "a dataset folder of Parquet tables",
    }

    def command(job: Callable, *needs: str) -> argparse.ArgumentParser:
        summary = job.__doc__
        sub = commands.add_parser(
            job.__name__.lstrip("_"), help=summary, description=summary
        )
        sub.set_defaults(job=job)
        for name in needs:
            sub.add_argument(f"--{name}", required=True, help=paths[name])
        if "warehouse" in needs:
            sub.add_argument("--format", default="parquet", choices=("parquet", "orc"))
            sub.add_argument(
                "--namespace-prefix", default="", help="put before each layer's name"
            )
        if "zones" in needs:
            sub.add_argument(
                "--strict", action="store_true", help="fail on unreadable values"
            )
        return sub

    look = command(_inspect, "landing")
    look.add_argument(
        "--show", default="mismatches", choices=("files", "schemas", "mismatches")
    )
    load = command(_load, "landing", "warehouse")
    load.add_argument(
        "--mode", default="by-name", choices=("by-name", "by-header", "new-files")
    )
    build = command(_build, "zones", "warehouse")
    build.add_argument(
        "--unified", action="store_true", help="also build the table of all years"
    )
    check = command(_check, "warehouse")
    check.add_argument(
        "--unified", action="store_true", help="also check the table of all years"
    )
    command(_reconcile, "warehouse")
    command(_publish, "warehouse")
    command(_refresh, "landing", "zones", "warehouse")
    late = command(_late, "deliveries", "warehouse")
    late.add_argument("mode", choices=("refresh", "upsert", "append", "backfill"))
    withdraw = command(_withdraw, "deliveries", "warehouse")
    withdraw.add_argument(
        "received_at", type=datetime.fromisoformat, help="when it arrived"
    )
    command(_repair, "deliveries", "outlines", "warehouse")
    stream = command(_stream, "source", "warehouse")
    targets = ("bronze", "silver", "zone-demand", "region-revenue", "delivery-quality")
    stream.add_argument("target", choices=targets)
    stream.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)
    report = command(_report, "warehouse")
    report.add_argument("names", nargs="+", choices=sorted(REPORTS), metavar="name")
    query = command(_query, "data")
    query.add_argument("name", choices=sorted(discover_queries()), metavar="name")
    query.add_argument(
        "--output", help="a new folder to write the whole result to as Parquet"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except QualityGateFailed as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0
