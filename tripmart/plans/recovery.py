"""Derive zone ids for GPS-layout trips, and recover trips loaded with the wrong layout.

Files from the first half of 2016 are named like zone-layout files but contain GPS-layout records.
Columns are mapped by position, so the rate code is read as the pickup zone and the tolls as the
total, and many of these records pass silver validation with the wrong values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.cleaning import normalize_payment
from tripmart.functions.parsing import read_integer
from tripmart.layouts import GPS_LAYOUT, ZONE_LAYOUT
from tripmart.operators.columns import cast_lenient, conform_columns, fill_nulls
from tripmart.operators.polygons import PolygonIndex
from tripmart.plans import silver

MISFILED_MONTHS = (date(2016, 1, 1), date(2016, 6, 30))


def with_zones_from_points(trips: DataFrame, polygons: DataFrame) -> DataFrame:
    """Assign both zone ids by point-in-polygon lookup. Unmatched points get the unknown zone."""
    index = PolygonIndex(
        polygons.select(
            F.col("outline_id").alias("polygon_id"),
            read_integer(F.col("locationid")).alias("label"),
            "ring",
        )
    )
    zoned = trips.drop(*silver.ZONE_COLUMNS)
    for prefix, zone_col in zip(
        ("pickup", "dropoff"), silver.ZONE_COLUMNS, strict=True
    ):
        zoned = index.locate(
            zoned, f"{prefix}_longitude", f"{prefix}_latitude", zone_col
        )
    return fill_nulls(zoned, dict.fromkeys(silver.ZONE_COLUMNS, codes.UNKNOWN_ZONE))


def as_zone_records(gps_raw: DataFrame, polygons: DataFrame) -> DataFrame:
    """Convert raw GPS-layout records to the raw zone-layout schema."""
    coordinate_types = dict.fromkeys(silver.COORDINATE_COLUMNS, "double")
    df = cast_lenient(conform_columns(gps_raw, GPS_LAYOUT.renames), coordinate_types)
    df = with_zones_from_points(df, polygons)
    df = df.withColumn("payment_type", normalize_payment(F.col("payment_type")))
    return df.select(
        *(
            (F.col(name) if name in df.columns else F.lit(None))
            .cast("string")
            .alias(raw_name)
            for raw_name, name in ZONE_LAYOUT.renames.items()
        )
    )


def is_misfiled() -> Column:
    return F.col("file_month").between(*MISFILED_MONTHS)


def split_by_true_layout(zone_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the misfiled rows, remapped to GPS-layout column names, and the remaining rows."""
    misfiled = is_misfiled()
    remapped = (
        zone_raw.filter(misfiled)
        .select(ZONE_LAYOUT.raw_names)
        .toDF(*GPS_LAYOUT.raw_names)
    )
    return remapped, zone_raw.filter(~misfiled)


def recover_misfiled(zone_raw: DataFrame, polygons: DataFrame) -> DataFrame:
    """Reparse the misfiled rows for the unified table and assign their zone ids."""
    remapped, _ = split_by_true_layout(zone_raw)
    zoned = with_zones_from_points(silver.unified_rows(remapped, GPS_LAYOUT), polygons)
    return zoned.select(
        [name for name in silver.UNIFIED_COLUMNS if name in zoned.columns]
    )


def zoned_history(
    gps_raw: DataFrame, zone_raw: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Return the unified trips with misfiled rows corrected and zone ids added to GPS rows."""
    remapped, zone_raw = split_by_true_layout(zone_raw)
    gps_raw = gps_raw.select(GPS_LAYOUT.raw_names).union(remapped)
    zoned = with_zones_from_points(silver.unified_rows(gps_raw, GPS_LAYOUT), polygons)
    trips = zoned.unionByName(
        silver.unified_rows(zone_raw, ZONE_LAYOUT), allowMissingColumns=True
    )
    return trips.select(*silver.UNIFIED_COLUMNS)
