"""Incremental load strategies for late and corrected deliveries.

- ``upsert_silver`` upserts the latest delivery of each trip.
- ``append_late_facts`` appends new trips and preserves every existing fact id.
- ``backfill_fact_years`` matches a full rebuild but rewrites only from the first affected year on.
- ``find_rebuild_changes`` previews what a full rebuild would change.

Each job is idempotent and can be resumed after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.columns import union_by_name
from tripmart.operators.joins import MAX_BROADCAST_BYTES, KeySet, find_new_rows
from tripmart.operators.merge import changed_rows, upsert
from tripmart.operators.numbering import add_sequential_key
from tripmart.plans import gold, tables
from tripmart.plans.silver import (
    DEFAULT_RULES,
    SilverRules,
    accepted_rows,
    distinct_trips,
    one_row_per_trip,
)
from tripmart.session import run_concurrently
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.sources.warehouse import Table, Warehouse

# Silver trips with corrections applied, in partitions small enough to rewrite per delivery.
CURRENT_SILVER = Table("silver", "silver_trips_current", "pickup_month", gather=True)
# Appended facts with their trip ids, which the fact table does not store.
APPENDED_FACTS = Table("gold", "appended_facts", "first_fact_id")
# Late trips backfilled into the fact table since its last full rebuild.
BACKFILLED_TRIPS = Table("silver", "backfilled_trips")
# Every trip version ingested by incremental refreshes, partitioned by run.
DELIVERED_TRIPS = Table("silver", "delivered_trips", "run")

# Above this row count, writing one file per task and month is cheaper than shuffling by month.
MAX_GATHERED_ROWS = 500_000


def with_pickup_month(
    rows: DataFrame, timestamp_col: str = "pickup_datetime"
) -> DataFrame:
    """Add the partition column. Duplicates share a partition, as pickup time is in the trip key."""
    return rows.withColumn("pickup_month", F.trunc(timestamp_col, "month"))


def _is_small_enough_to_gather(stored: DataFrame) -> bool:
    return stored.count() <= MAX_GATHERED_ROWS


def read_affected_partitions(
    warehouse: Warehouse, table: Table, incoming: DataFrame
) -> DataFrame:
    """Read only the table partitions that ``incoming`` has rows for."""
    partition_values = [
        value for (value,) in incoming.select(table.partition_by).distinct().collect()
    ]
    return warehouse.read(table).filter(
        F.col(table.partition_by).isin(partition_values)
    )


def append_missing(
    warehouse: Warehouse,
    table: Table,
    rows: DataFrame,
    key: Sequence[str],
    among: Column | None = None,
) -> None:
    """Idempotently append rows whose key is not in the table. ``rows`` must be unique by ``key``.

    ``among`` is an optional filter that narrows the search for existing rows in each partition.
    """
    warehouse.ensure(table, rows.schema)
    stored = read_affected_partitions(warehouse, table, rows)
    candidates = stored if among is None else stored.filter(among)
    arrange = bool(table.cluster_by) or _is_small_enough_to_gather(rows)
    with scratch_scope():
        warehouse.append(table, find_new_rows(rows, candidates, key), arrange)


def _silver_build_id(warehouse: Warehouse) -> Column:
    """Return the silver snapshot id. A rebuild changes it, invalidating earlier corrections."""
    version = warehouse.version(tables.SILVER)
    return F.lit(version.snapshot if version else 0)


def _reset_current_silver(warehouse: Warehouse, trips: DataFrame) -> None:
    """Overwrite ``CURRENT_SILVER`` with ``trips``, setting ``updated_at`` to null."""
    audit_cols = {
        "updated_at": F.lit(None).cast("timestamp"),
        "build": _silver_build_id(warehouse),
    }
    rows = with_pickup_month(trips.withColumns(audit_cols))
    warehouse.replace(CURRENT_SILVER, rows, arrange=_is_small_enough_to_gather(trips))


def current_silver(warehouse: Warehouse) -> DataFrame:
    """Return silver with corrections applied, reinitializing it whenever silver is rebuilt."""
    is_current = F.col("build") == _silver_build_id(warehouse)
    exists = warehouse.exists(CURRENT_SILVER)
    if not exists or warehouse.read(CURRENT_SILVER).filter(is_current).isEmpty():
        _reset_current_silver(warehouse, warehouse.read(tables.SILVER))
    return warehouse.read(CURRENT_SILVER)


def upsert_trips(warehouse: Warehouse, accepted: DataFrame) -> None:
    """Upsert accepted rows into ``CURRENT_SILVER``, rewriting only the affected months.

    Each trip keeps the row with the latest ``received_at``, which is stored as ``updated_at``.
    Deliveries can therefore be applied individually or in batches, in any order, and replayed.
    """
    columns = current_silver(warehouse).columns
    keep_latest = partial(one_row_per_trip, prefer=[F.desc_nulls_last("updated_at")])
    audit_cols = {
        "updated_at": F.col("received_at"),
        "build": _silver_build_id(warehouse),
    }
    with scratch_scope():
        incoming = with_pickup_month(accepted.withColumns(audit_cols)).select(columns)
        incoming = materialize(keep_latest(incoming))
        stored = read_affected_partitions(warehouse, CURRENT_SILVER, incoming)
        merged = upsert(stored, incoming, ["trip_id"], keep_latest)
        warehouse.replace_partitions(
            CURRENT_SILVER, merged, arrange=_is_small_enough_to_gather(stored)
        )


def upsert_silver(
    warehouse: Warehouse, deliveries: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> None:
    """Validate raw deliveries and upsert the accepted rows with ``upsert_trips``."""
    upsert_trips(warehouse, accepted_rows(deliveries, rules, keep=["received_at"]))


def read_additions(warehouse: Warehouse, table: Table) -> list[DataFrame]:
    """Return a table's rows for the current fact build as ``[df]``, or ``[]`` if it is missing."""
    if not warehouse.exists(table):
        return []
    return [warehouse.read(table).filter(F.col("build") == fact_build_id(warehouse))]


def has_additions(warehouse: Warehouse, table: Table) -> bool:
    return any(not df.isEmpty() for df in read_additions(warehouse, table))


def require_no_other_late_data(warehouse: Warehouse, *allowed_journals: Table) -> None:
    """Raise if a journal outside ``allowed_journals`` has late data the caller would overwrite."""
    for journal in (APPENDED_FACTS, BACKFILLED_TRIPS, DELIVERED_TRIPS):
        if journal not in allowed_journals and has_additions(warehouse, journal):
            raise ValueError(
                f"{journal.name} holds late data; rebuild the fact table first"
            )


def expected_facts(warehouse: Warehouse) -> DataFrame:
    """Compute the expected fact rows, without ids, from silver and all ingested late data."""
    trips = warehouse.read(tables.SILVER)
    for late_trips in read_additions(warehouse, BACKFILLED_TRIPS):
        trips = upsert(trips, late_trips.drop("build"), ["trip_id"], one_row_per_trip)
    for late_trips in read_additions(warehouse, DELIVERED_TRIPS):
        latest = one_row_per_trip(late_trips, prefer=[F.desc("received_at")]).select(
            trips.columns
        )
        trips = trips.join(late_trips, "trip_id", "left_anti").unionByName(latest)
    facts = gold.unnumbered_facts(trips)
    return union_by_name([facts, *read_additions(warehouse, APPENDED_FACTS)]).select(
        facts.columns
    )


def fact_build_id(warehouse: Warehouse) -> Column:
    """Return the fact table snapshot id. A rebuild changes it, invalidating earlier additions."""
    return F.lit(warehouse.version(tables.FACT).snapshot)


def _min_pickup_year(trips: DataFrame) -> int | None:
    return trips.agg(F.year(F.min("pickup_datetime"))).first()[0]


def _pickup_since_year(year: int | None) -> Column:
    """Match pickups in or after ``year``, using a range predicate that allows data skipping."""
    return F.col("pickup_datetime") >= F.make_date(F.lit(year), F.lit(1), F.lit(1))


def append_late_facts(
    warehouse: Warehouse, deliveries: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> None:
    """Append facts for trips in the raw deliveries that are not yet in the warehouse.

    Each trip uses the values from its first delivery. New ids are assigned in order of delivery,
    pickup time and trip id. The facts are first committed atomically to a journal, then any rows
    missing from the fact table and the time dimension are appended from that journal.
    """
    require_no_other_late_data(warehouse, APPENDED_FACTS, BACKFILLED_TRIPS)
    appended = read_additions(warehouse, APPENDED_FACTS)
    backfilled = read_additions(warehouse, BACKFILLED_TRIPS)
    trip_sources = [warehouse.read(tables.SILVER), *backfilled, *appended]
    existing_trips = union_by_name(
        trips.select("trip_id", "pickup_datetime") for trips in trip_sources
    )
    fact_sources = [warehouse.read(tables.FACT), *appended]
    used_ids = union_by_name(facts.select("fact_id") for facts in fact_sources)
    first_id = 1 + (used_ids.agg(F.max("fact_id")).first()[0] or 0)

    sort_cols = ("received_at", *gold.FACT_ORDER)
    accepted = accepted_rows(deliveries, rules, keep=["received_at"])
    with scratch_scope():
        incoming = materialize(
            one_row_per_trip(accepted, prefer=[F.asc("received_at")])
        )
        existing_trips = existing_trips.filter(
            _pickup_since_year(_min_pickup_year(incoming))
        )
        new_facts = gold.unnumbered_facts(
            find_new_rows(incoming, existing_trips, ["trip_id"]), keep=sort_cols
        )
        entries = add_sequential_key(
            materialize(new_facts), sort_cols, "fact_id", first_id
        ).withColumns(
            {
                "build": fact_build_id(warehouse),
                "first_fact_id": F.lit(first_id).cast("long"),
            }
        )
        warehouse.replace_partitions(APPENDED_FACTS, entries)

    (journal,) = read_additions(warehouse, APPENDED_FACTS)
    facts = journal.select(*gold.FACT_COLUMNS)
    datetime_dim = gold.dim_datetime(journal)
    is_late = F.col("fact_id") >= min(
        map(int, warehouse.partitions(APPENDED_FACTS)), default=0
    )
    run_concurrently(
        warehouse.spark,
        partial(
            append_missing,
            warehouse,
            tables.DIM_DATETIME,
            datetime_dim,
            ["datetime_id"],
        ),
        partial(append_missing, warehouse, tables.FACT, facts, ["fact_id"], is_late),
    )


def backfill_fact_years(
    warehouse: Warehouse, deliveries: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> int | None:
    """Backfill the facts and the time dimension to match a full rebuild with the deliveries.

    Fact ids are ordered by pickup time, so a late trip renumbers only its own year and later ones,
    and only those years are rewritten. Silver is not modified; late trips are stored in a
    separate table so that backfills are cumulative. Returns the first rewritten year, or None if
    the deliveries contain no valid rows.
    """
    require_no_other_late_data(warehouse, BACKFILLED_TRIPS)
    with scratch_scope():
        late_trips = materialize(accepted_rows(deliveries, rules))
        first_year = _min_pickup_year(late_trips)
        if first_year is None:
            return None
        late_trips = late_trips.withColumn("build", fact_build_id(warehouse))
        late_trips = union_by_name(
            [late_trips, *read_additions(warehouse, BACKFILLED_TRIPS)]
        )
        late_trips = warehouse.replace(
            BACKFILLED_TRIPS, one_row_per_trip(late_trips)
        ).drop("build")
        year_filter = _pickup_since_year(first_year)
        stored = warehouse.read(tables.SILVER).filter(year_filter)
        trips = upsert(
            stored, late_trips.filter(year_filter), ["trip_id"], distinct_trips
        )

        def rewrite_facts() -> None:
            retained_count = (
                warehouse.read(tables.FACT).filter(F.col("year") < first_year).count()
            )
            facts = gold.fact_trips(trips, first_id=retained_count + 1)
            warehouse.replace_partitions(tables.FACT, facts)

        def append_datetime_rows() -> None:
            append_missing(
                warehouse,
                tables.DIM_DATETIME,
                gold.dim_datetime(late_trips),
                ["datetime_id"],
            )

        run_concurrently(warehouse.spark, rewrite_facts, append_datetime_rows)
    return first_year


def find_rebuild_changes(
    trips: DataFrame, deliveries: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> DataFrame:
    """Return the trips that a rebuild with the raw deliveries would insert or update in silver.

    ``trips`` is the silver table, or its accepted rows before deduplication. Only redelivered
    trips can change, so the rest are filtered out before the comparison.
    """
    late_trips = materialize(one_row_per_trip(accepted_rows(deliveries, rules)))
    late_ids = KeySet(late_trips.select("trip_id"), MAX_BROADCAST_BYTES)
    # Deduplicate first to avoid skew: a shuffle join would send all of a trip's rows to one task.
    # False-positive candidates were not redelivered, so they compare equal and produce no row.
    old = materialize(one_row_per_trip(late_ids.candidates(trips)))
    new = one_row_per_trip(old.unionByName(late_trips))
    return changed_rows(old, new, ["trip_id"]).select(
        "trip_id",
        F.when(F.col("old").isNull(), "added")
        .otherwise("changed")
        .alias("change_type"),
        F.array_join("changed_columns", ",").alias("changed_columns"),
        "new.pickup_datetime",
        F.col("old.tip_amount").alias("old_tip_amount"),
        F.col("new.tip_amount").alias("new_tip_amount"),
    )
