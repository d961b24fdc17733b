"""Silver layer: transform raw string records into typed, keyed and cleaned trips.

There are two tables. ``silver_trips`` covers the zone-layout years, excludes outliers and
duplicates, and feeds the star schema. ``silver_trips_unified`` covers all years of both layouts
and retains outliers and duplicates, for long-term analysis.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions import cleaning
from tripmart.functions.clock import duration_minutes
from tripmart.functions.keys import hash_key, format_double
from tripmart.functions.values import all_of, first_matching_label
from tripmart.layouts import GPS_LAYOUT, ZONE_LAYOUT, Layout
from tripmart.operators.columns import (
    cast_lenient,
    cast_strict,
    conform_columns,
    fill_nulls,
    union_by_name,
    filter_without_pushdown,
)
from tripmart.operators.dedupe import deduplicate, asc_nulls_last

TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ZONE_COLUMNS = ("pu_location_id", "do_location_id")
COORDINATE_COLUMNS = (
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
)
METERED_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
)
CHARGE_COLUMNS = (
    *METERED_CHARGE_COLUMNS,
    "improvement_surcharge",
    "congestion_surcharge",
)
AMOUNT_COLUMNS = (*CHARGE_COLUMNS, "total_amount")
_DETAIL_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "store_and_fwd_flag",
    "payment_type",
)
_TRIP_COLUMNS = (*TIME_COLUMNS, "trip_duration_min", *_DETAIL_COLUMNS, *ZONE_COLUMNS)

SILVER_COLUMNS = ("trip_id", "vendor_id", *_TRIP_COLUMNS, *AMOUNT_COLUMNS)
UNIFIED_COLUMNS = (
    "trip_id",
    "vendor_id",
    "schema_version",
    *_TRIP_COLUMNS,
    *COORDINATE_COLUMNS,
    *AMOUNT_COLUMNS,
)

# Fields hashed into trip_id, in order. The vendor is hashed as its raw string from the source file.
UNIFIED_KEY_FIELDS = ("vendor_text", *TIME_COLUMNS, "trip_distance")
SILVER_KEY_FIELDS = (*UNIFIED_KEY_FIELDS, "payment_type", *ZONE_COLUMNS, "total_amount")

# Duplicates of a trip can differ in these columns; deduplication keeps the row that sorts lowest.
TIE_BREAK_COLUMNS = (*_DETAIL_COLUMNS, *ZONE_COLUMNS, *AMOUNT_COLUMNS)

# Low-cardinality trip and fact columns, ordered from least to most variable.
_LOW_CARDINALITY_COLUMNS = (
    *(
        "store_and_fwd_flag",
        "ratecode_id",
        "mta_tax",
        "improvement_surcharge",
        "tolls_amount",
    ),
    *("congestion_surcharge", "extra", "vendor_id", "payment_type", "payment_id"),
    *("passenger_count", "fare_amount", "tip_amount", "total_amount"),
)

UNIFIED_YEARS = (2009, 2019)


@dataclass(frozen=True)
class SilverRules:
    """Validation rules and key generation settings for raw zone-layout rows."""

    years: tuple[int, int] = (2016, 2019)
    max_distance: float = 200.0
    max_total: float = 1000.0
    # An empty separator preserves existing ids. A non-empty one prevents key collisions.
    key_separator: str = ""
    # Fail the job on an unparseable timestamp instead of rejecting the row.
    strict: bool = False

    def trip_id(self) -> Column:
        """Return the hash key expression for a typed row."""
        return _trip_key(SILVER_KEY_FIELDS, self.key_separator)

    def limits(self) -> dict[str, Column]:
        """Return the range checks on distance and total, keyed by rejection reason."""
        distance = F.col("trip_distance")
        return {
            "bad_distance": (distance > 0) & (distance <= self.max_distance),
            "bad_total": F.col("total_amount").between(0, self.max_total),
        }

    def requirements(self) -> dict[str, Column]:
        """Return all checks on a typed row in order of precedence, keyed by rejection reason."""
        return {**time_requirements(self.years), **self.limits()}

    def rejection_reason(self) -> Column:
        """Return the name of the first check a typed row fails, or null if it is accepted."""
        violations = {
            name: ~check.eqNullSafe(True) for name, check in self.requirements().items()
        }
        return first_matching_label(violations)


DEFAULT_RULES = SilverRules()


def time_requirements(years: tuple[int, int]) -> dict[str, Column]:
    """Return the checks on pickup and dropoff timestamps, keyed by rejection reason."""
    pickup, dropoff = map(F.col, TIME_COLUMNS)
    return {
        "missing_time": pickup.isNotNull() & dropoff.isNotNull(),
        "time_order": dropoff > pickup,
        "out_of_period": F.year(pickup).between(*years),
    }


def cast_raw_rows(
    raw: DataFrame, layout: Layout, strict: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast raw columns for silver, preserving the raw vendor in ``vendor_text``.

    An unparseable value fails the job in the ``strict`` columns and becomes null in the others.
    The columns in ``keep`` are passed through unchanged.
    """
    df = conform_columns(raw, layout.renames, keep).withColumn(
        "vendor_text", F.col("vendor_id")
    )
    if strict:
        df = cast_strict(df, {name: layout.types[name] for name in strict})
    lenient_types = {
        name: dtype for name, dtype in layout.types.items() if name not in strict
    }
    return cast_lenient(df, lenient_types)


# Every job uses these expressions, and building them takes thousands of JVM calls.
# They are immutable, so each is built once and cached.


@cache
def _meets_rules(rules: SilverRules) -> Column:
    return all_of(rules.requirements().values())


@cache
def _trip_key(fields: tuple[str, ...], separator: str = "") -> Column:
    return hash_key(map(F.col, fields), separator)


@cache
def _unified_key() -> Column:
    """Build the unified trip key. Distance is unbounded here, so it is formatted explicitly."""
    *other_cols, distance = map(F.col, UNIFIED_KEY_FIELDS)
    return hash_key([*other_cols, format_double(distance)])


@cache
def _cleaned_measures() -> Mapping[str, Column]:
    non_negative_cols = (*METERED_CHARGE_COLUMNS, "total_amount")
    return {
        "trip_duration_min": duration_minutes(*map(F.col, TIME_COLUMNS)),
        "passenger_count": cleaning.clean_passenger_count(F.col("passenger_count")),
        "trip_distance": cleaning.null_unless_positive(F.col("trip_distance")),
        **{name: cleaning.null_if_negative(F.col(name)) for name in non_negative_cols},
    }


def _add_key_and_clean(typed: DataFrame, trip_id: Column) -> DataFrame:
    """Add the key and duration and clean the measures. The key uses the uncleaned values."""
    return typed.withColumns({"trip_id": trip_id, **_cleaned_measures()})


def accepted_rows(
    raw: DataFrame, rules: SilverRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return keyed and cleaned zone-layout rows that pass validation, including duplicates.

    The transformation is stateless, so it works on both batch and streaming DataFrames.
    """
    typed = cast_raw_rows(raw, ZONE_LAYOUT, TIME_COLUMNS if rules.strict else (), keep)
    accepted = filter_without_pushdown(typed, _meets_rules(rules))
    cleaned = _add_key_and_clean(accepted, rules.trip_id())
    defaults = {
        "vendor_id": codes.UNKNOWN_VENDOR,
        "payment_type": codes.UNKNOWN_PAYMENT,
    }
    return fill_nulls(cleaned, defaults).select(*SILVER_COLUMNS, *keep)


def one_row_per_trip(
    rows: DataFrame, prefer: Sequence[Column] = (), per: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by trip and ``per``, keeping the first row by ``prefer``, then the tie-breakers.

    The pickup time is already part of ``trip_id``. Listing it first keeps each task's rows sorted
    by time, which enables data skipping when the stored table is scanned for a time range.
    """
    tie_breakers = asc_nulls_last(
        name for name in TIE_BREAK_COLUMNS if name in rows.columns
    )
    return deduplicate(
        rows, ["pickup_datetime", "trip_id", *per], [*prefer, *tie_breakers]
    )


def pack_trip_id(trips: DataFrame) -> DataFrame:
    """Convert ``trip_id`` from 32 hex digits to 16 bytes, preserving sort order and equality.

    Low-cardinality columns are placed together so they compress as one repeated run in a shuffle.
    """
    low_cardinality_cols = [
        name for name in _LOW_CARDINALITY_COLUMNS if name in trips.columns
    ]
    other_cols = [
        name for name in trips.columns if name not in ("trip_id", *low_cardinality_cols)
    ]
    return trips.select(
        F.unhex("trip_id").alias("trip_id"), *low_cardinality_cols, *other_cols
    )


def unpack_trip_id(trips: DataFrame) -> DataFrame:
    return trips.withColumn("trip_id", F.lower(F.hex("trip_id")))


def pack_trips(trips: DataFrame) -> DataFrame:
    """Reduce shuffle size by encoding the id as binary and dropping the derivable duration."""
    return pack_trip_id(trips).drop("trip_duration_min")


def unpack_trips(trips: DataFrame) -> DataFrame:
    """Reverse ``pack_trips``, without restoring the column order."""
    return unpack_trip_id(trips).withColumn(
        "trip_duration_min", duration_minutes(*map(F.col, TIME_COLUMNS))
    )


def distinct_trips(accepted: DataFrame) -> DataFrame:
    """Deduplicate large inputs with ``one_row_per_trip``, packing rows to reduce shuffle size."""
    return unpack_trips(one_row_per_trip(pack_trips(accepted))).select(accepted.columns)


def clean_trips(
    raw: DataFrame, rules: SilverRules = DEFAULT_RULES, itemized: bool = True
) -> DataFrame:
    """Cast, clean and deduplicate raw zone-layout rows in a single shuffle.

    If ``itemized`` is false, the individual charges are neither read nor shuffled. They are the
    last tie-breakers, applied after the key and zones have determined the total, so pruning them
    does not affect any other column.
    """
    accepted = accepted_rows(raw, rules)
    return distinct_trips(accepted if itemized else accepted.drop(*CHARGE_COLUMNS))


def unified_rows(
    raw: DataFrame,
    layout: Layout,
    years: tuple[int, int] = UNIFIED_YEARS,
    strict: bool = False,
    payment_words: Mapping[str, int] = codes.PAYMENT_WORDS,
) -> DataFrame:
    """Return one layout's rows for the unified table, with only the columns it provides."""
    typed = cast_raw_rows(raw, layout, list(layout.types) if strict else ())
    df = filter_without_pushdown(typed, all_of(time_requirements(years).values()))
    if "payment_type" not in layout.types:
        payment = cleaning.normalize_payment(F.col("payment_type"), payment_words)
        df = df.withColumn("payment_type", payment)
    df = _add_key_and_clean(df, _unified_key())
    return df.withColumn("schema_version", F.lit(layout.schema_version)).drop(
        "vendor_text"
    )


def unified_trips(
    gps_raw: DataFrame,
    zone_raw: DataFrame,
    years: tuple[int, int] = UNIFIED_YEARS,
    strict: bool = False,
    payment_words: Mapping[str, int] = codes.PAYMENT_WORDS,
) -> DataFrame:
    """Union the rows with valid timestamps from both layouts into one schema, without a shuffle.

    With ``strict``, any value that cannot be cast fails the job instead of becoming null.
    """
    return union_by_name(
        unified_rows(raw, layout, years, strict, payment_words)
        for raw, layout in ((gps_raw, GPS_LAYOUT), (zone_raw, ZONE_LAYOUT))
    ).select(*UNIFIED_COLUMNS)
