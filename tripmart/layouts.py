"""Schemas for the two raw trip file layouts: v1 with GPS coordinates and v2 with zone ids."""

from __future__ import annotations

from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql.types import StringType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A raw string field with its target type and an optional rename for silver."""

    raw_name: str
    data_type: str
    renamed: str | None = None

    @property
    def name(self) -> str:
        return self.renamed or self.raw_name


@dataclass(frozen=True)
class Layout:
    """A schema version: its fields in file order and the filename patterns routed to it."""

    name: str
    schema_version: str
    source: str
    file_patterns: tuple[str, ...]
    fields: tuple[Field, ...]
    # Number of trailing fields that were added later and are missing from older files.
    optional_fields: int = 0

    @property
    def table_name(self) -> str:
        return f"trips_{self.name}"

    @property
    def file_glob(self) -> str:
        """A glob combining all file patterns, so the files can be read in a single scan."""
        return "{" + ",".join(self.file_patterns) + "}"

    @property
    def raw_names(self) -> list[str]:
        return [field.raw_name for field in self.fields]

    @property
    def raw_schema(self) -> StructType:
        """A schema of nullable strings, so no value is lost during ingestion."""
        return StructType([StructField(name, StringType()) for name in self.raw_names])

    @property
    def renames(self) -> dict[str, str]:
        """Mapping of raw to silver column names, covering every field."""
        return {field.raw_name: field.name for field in self.fields}

    @property
    def typed_fields(self) -> list[Field]:
        return [field for field in self.fields if field.data_type != "string"]

    @property
    def types(self) -> dict[str, str]:
        """Mapping of silver column names to data types, for non-string fields."""
        return {field.name: field.data_type for field in self.typed_fields}

    @property
    def headers(self) -> list[list[str]]:
        """Header variants that identify this layout, as lists of lowercase column names."""
        num_fields = len(self.fields)
        return [
            self.raw_names[: num_fields - num_missing]
            for num_missing in range(self.optional_fields + 1)
        ]

    def takes(self, file_name: str) -> bool:
        """Return whether the filename matches one of this layout's patterns."""
        return any(fnmatchcase(file_name, pattern) for pattern in self.file_patterns)


GPS_LAYOUT = Layout(
    name="v1",
    schema_version="v1_gps",
    source="nyctaxi_yellow_2009_2015",
    file_patterns=(
        "yellow_tripdata_2009-*.csv.gz",
        "yellow_tripdata_201[0-5]-*.csv.gz",
    ),
    fields=(
        Field("vendor_id", "int"),
        Field("pickup_datetime", "timestamp"),
        Field("dropoff_datetime", "timestamp"),
        Field("passenger_count", "int"),
        Field("trip_distance", "double"),
        Field("pickup_longitude", "double"),
        Field("pickup_latitude", "double"),
        Field("rate_code", "int", "ratecode_id"),
        Field("store_and_fwd_flag", "string"),
        Field("dropoff_longitude", "double"),
        Field("dropoff_latitude", "double"),
        Field("payment_type", "string"),
        Field("fare_amount", "double"),
        Field("surcharge", "double", "extra"),
        Field("mta_tax", "double"),
        Field("tip_amount", "double"),
        Field("tolls_amount", "double"),
        Field("total_amount", "double"),
    ),
)

ZONE_LAYOUT = Layout(
    name="v2",
    schema_version="v2_locationid",
    source="nyctaxi_yellow_2016_2019",
    file_patterns=("yellow_tripdata_201[6-9]-*.csv.gz",),
    fields=(
        Field("vendorid", "int", "vendor_id"),
        Field("tpep_pickup_datetime", "timestamp", "pickup_datetime"),
        Field("tpep_dropoff_datetime", "timestamp", "dropoff_datetime"),
        Field("passenger_count", "int"),
        Field("trip_distance", "double"),
        Field("ratecodeid", "int", "ratecode_id"),
        Field("store_and_fwd_flag", "string"),
        Field("pulocationid", "int", "pu_location_id"),
        Field("dolocationid", "int", "do_location_id"),
        Field("payment_type", "int"),
        Field("fare_amount", "double"),
        Field("extra", "double"),
        Field("mta_tax", "double"),
        Field("tip_amount", "double"),
        Field("tolls_amount", "double"),
        Field("improvement_surcharge", "double"),
        Field("total_amount", "double"),
        Field("congestion_surcharge", "double"),
    ),
    optional_fields=1,
)

LAYOUTS = (GPS_LAYOUT, ZONE_LAYOUT)
