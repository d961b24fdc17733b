"""Apply corrections to stored trips and propagate them to the fact table.

``refresh_incrementally`` ingests late and corrected deliveries, ``withdraw_delivery`` rolls back a
bad delivery, and ``repair_misfiled`` replaces trips that were parsed with the wrong layout.
Each job is idempotent and can be resumed after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.keys import key_date
from tripmart.functions.values import exact_sum, recode
from tripmart.operators.columns import union_by_name
from tripmart.operators.joins import KeySet, broadcast_if_small, find_new_rows
from tripmart.operators.numbering import add_sequential_key_by_rescan
from tripmart.plans import gold, incremental, recovery, refresh, silver, tables
from tripmart.plans.incremental import (
    CURRENT_SILVER,
    read_affected_partitions,
    with_pickup_month,
)
from tripmart.plans.silver import (
    DEFAULT_RULES,
    SilverRules,
    accepted_rows,
    one_row_per_trip,
)
from tripmart.session import run_concurrently, using_setting
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import materialize, scratch_scope
from tripmart.sources.warehouse import Table, Warehouse

# Maps trip ids to fact ids for modified months, since the fact table does not store trip ids.
FACT_IDS = Table("gold", "fact_ids", "pickup_month", gather=True)
MONTHLY_FIGURES = Table("gold", "monthly_figures", gather=True)
RESTATEMENTS = Table("gold", "restatements", "run", gather=True)
WITHDRAWALS = Table("silver", "withdrawn_deliveries", gather=True)

_MONEY = ("revenue", "card_tips", "card_revenue")
_VERSION_KEY = ["trip_id", "received_at"]


def _collect_months(df: DataFrame) -> list[date]:
    return [month for (month,) in df.select("pickup_month").distinct().collect()]


def _recorded_months(warehouse: Warehouse) -> list[date]:
    """Return the months recorded in ``FACT_IDS`` for the current fact table build."""
    if not incremental.has_additions(warehouse, FACT_IDS):
        return []
    return [date.fromisoformat(month) for month in warehouse.partitions(FACT_IDS)]


def _reconstruct_fact_ids(
    warehouse: Warehouse, trips: DataFrame, month_filter: Column
) -> DataFrame:
    """Return completed trips with their ``fact_id``, for months unchanged since the last build.

    In these months, fact ids are still contiguous and follow the sort order of the trips.
    """
    facts = _read_facts_with_month(warehouse).filter(month_filter)
    month_stats = (
        facts.groupBy("pickup_month").agg(F.min("fact_id"), F.count("*")).collect()
    )
    offsets, position = [], 1
    for month, first_id, count in sorted(month_stats):
        offsets.append((month, first_id - position))
        position += count
    offsets_df = inline_table(
        warehouse.spark, offsets, "pickup_month date, shift bigint"
    )
    trips = with_pickup_month(trips).filter(month_filter).drop("pickup_month")
    packed = silver.pack_trips(gold.completed_trips(trips))
    numbered = silver.unpack_trips(
        add_sequential_key_by_rescan(packed, gold.FACT_ORDER, "place")
    )
    with_offsets = with_pickup_month(numbered).join(
        F.broadcast(offsets_df), "pickup_month", "left"
    )
    return with_offsets.select(
        *trips.columns, (F.col("place") + F.col("shift")).alias("fact_id")
    )


def get_fact_ids(
    warehouse: Warehouse, months: Iterable[date] | None = None
) -> DataFrame:
    """Return the ``trip_id`` to ``fact_id`` mapping for the given pickup months (default: all).

    A month's mapping is derived from silver and persisted on first access after a build. That
    first access must happen before the month's trips or facts are modified.
    """
    recorded = _recorded_months(warehouse)
    months = (
        {*recorded, *_collect_months(_read_facts_with_month(warehouse))}
        if months is None
        else set(months)
    )
    missing = months - set(recorded)
    if missing or not recorded:
        is_missing = F.col("pickup_month").isin(missing)
        trips = _reconstruct_fact_ids(
            warehouse, warehouse.read(tables.SILVER), is_missing
        )
        write = warehouse.replace_partitions if recorded else warehouse.replace
        write(FACT_IDS, _to_fact_id_rows(warehouse, trips))
    return warehouse.read(FACT_IDS).filter(F.col("pickup_month").isin(months))


def with_fact_ids(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Add the ``fact_id`` of each trip's stored fact, or null if it has none.

    ``trips`` must be a full scan of the silver table, optionally with extra columns.
    """
    months = _recorded_months(warehouse)
    trips = with_pickup_month(trips)
    is_recorded = F.col("pickup_month").isin(months)
    without_fact = trips.filter(~is_recorded & ~gold.is_completed().eqNullSafe(True))
    parts = [_reconstruct_fact_ids(warehouse, trips, ~is_recorded), without_fact]
    if months:
        id_mapping = broadcast_if_small(
            get_fact_ids(warehouse, months).select("trip_id", "fact_id")
        )
        parts.append(trips.filter(is_recorded).join(id_mapping, "trip_id", "left"))
    return union_by_name(parts).drop("pickup_month")


def count_vacated_ids(warehouse: Warehouse) -> int:
    """Count the fact ids left unused by trips withdrawn since the last build."""
    if not incremental.has_additions(warehouse, FACT_IDS):
        return 0
    current_trips = gold.completed_trips(warehouse.read(tables.SILVER))
    withdrawn = warehouse.read(FACT_IDS).join(current_trips, "trip_id", "left_anti")
    return withdrawn.join(warehouse.read(tables.FACT), "fact_id", "left_anti").count()


def _to_fact_id_rows(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    build_id = incremental.fact_build_id(warehouse).alias("build")
    return with_pickup_month(facts).select(
        "trip_id", "fact_id", build_id, "pickup_month"
    )


def _lookup_fact_ids(warehouse: Warehouse, affected_keys: DataFrame) -> DataFrame:
    id_mapping = get_fact_ids(warehouse, _collect_months(affected_keys)).select(
        "trip_id", "fact_id"
    )
    return materialize(KeySet(affected_keys.select("trip_id")).matching(id_mapping))


def _get_affected_keys(df: DataFrame) -> DataFrame:
    return materialize(
        with_pickup_month(df).select("trip_id", "pickup_month").distinct()
    )


def _collect_years(affected_keys: DataFrame) -> list[int]:
    return [
        year
        for (year,) in affected_keys.select(F.year("pickup_month")).distinct().collect()
    ]


def _read_facts_with_month(warehouse: Warehouse) -> DataFrame:
    month = F.trunc(key_date(F.col("datetime_id")), "month")
    return warehouse.read(tables.FACT).withColumn("pickup_month", month)


def _restate_facts(
    warehouse: Warehouse, affected_keys: DataFrame, trips: DataFrame
) -> None:
    """Restate affected facts and time dimension rows from ``trips``, rewriting only their years."""
    id_mapping = _lookup_fact_ids(warehouse, affected_keys)
    years = _collect_years(affected_keys)
    year_filter = F.col("year").isin(years)
    restated = (
        gold.unnumbered_facts(trips, keep=["trip_id"])
        .join(id_mapping, "trip_id")
        .drop("trip_id")
    )
    unaffected = KeySet(id_mapping.select("fact_id")).others(
        warehouse.read(tables.FACT).filter(year_filter)
    )
    warehouse.replace_partitions(
        tables.FACT, unaffected.unionByName(restated), clear=years
    )
    datetime_dim = gold.dim_datetime_from_facts(
        warehouse.read(tables.FACT).filter(year_filter)
    )
    warehouse.replace_partitions(tables.DIM_DATETIME, datetime_dim, clear=years)


def _metric_aggregates() -> list[Column]:
    is_card = F.col("payment_id") == codes.CARD
    total = F.col("total_amount")
    tip = F.col("tip_amount")
    amounts = zip(_MONEY, (total, F.when(is_card, tip), F.when(is_card, total)))
    return [
        F.count("datetime_id").alias("trips"),
        *(exact_sum(col).alias(name) for name, col in amounts),
    ]


def _format_metrics(metrics: DataFrame, *extra_cols: str) -> DataFrame:
    return metrics.select(
        F.year("pickup_month").alias("year"),
        F.month("pickup_month").alias("month"),
        *extra_cols,
        "trips",
        *(
            F.coalesce(name, F.lit(0.0)).alias(name)
            for name in ("revenue", "card_tips")
        ),
        F.try_divide("card_tips", "card_revenue").alias("tip_rate"),
    )


def _compute_restatements(
    warehouse: Warehouse, versions: DataFrame, prior_versions: DataFrame
) -> DataFrame:
    """Compute change counts and resulting metrics per delivery and month for an entire run.

    The fact table must still be in its pre-run state. Monthly totals are recomputed rather than
    adjusted by deltas, because a NaN cannot be subtracted back out of a sum.
    """
    affected_keys = _get_affected_keys(versions)
    month = "pickup_month"
    received_at = F.col("received_at")
    id_mapping = _lookup_fact_ids(warehouse, affected_keys)
    fact_struct = F.struct(*gold.FACT_COLUMNS[1:])
    stored = _read_facts_with_month(warehouse).filter(
        F.col("year").isin(_collect_years(affected_keys))
    )
    restated_ids = KeySet(id_mapping.select("fact_id"))
    original = restated_ids.candidates(stored).join(
        broadcast_if_small(id_mapping), "fact_id"
    )
    original = original.select("trip_id", fact_struct.alias("original"))
    delivered = gold.unnumbered_facts(versions, keep=_VERSION_KEY).select(
        *_VERSION_KEY, fact_struct.alias("fact")
    )
    last_received = prior_versions.groupBy("trip_id").agg(
        F.max(received_at).alias("newest")
    )

    trip_window = Window.partitionBy("trip_id").orderBy(received_at)
    before = F.col("before")
    after = F.when(received_at < F.col("newest"), F.col("original")).otherwise(
        F.col("fact")
    )
    transitions = materialize(
        versions.join(delivered, _VERSION_KEY, "left")
        .join(original, "trip_id", "left")
        .join(last_received, "trip_id", "left")
        .select(
            month,
            received_at,
            (F.row_number().over(trip_window) == 1).alias("is_first"),
            F.lead(received_at).over(trip_window).alias("until"),
            F.coalesce(F.lag(after).over(trip_window), "original").alias("before"),
            after.alias("after"),
        )
    )
    changes = transitions.groupBy(month, received_at).agg(
        F.count_if(before.isNull()).alias("inserted"),
        F.count_if(before != F.col("after")).alias("corrected"),
        F.count_if(before == F.col("after")).alias("unchanged"),
    )
    # Each fact version is valid over the interval [since, until); a null bound is open-ended.
    intervals = union_by_name(
        [
            transitions.select(month, received_at.alias("since"), "until", "after.*"),
            transitions.filter("is_first").select(
                month, received_at.alias("until"), "before.*"
            ),
            restated_ids.others(stored),
        ]
    )
    intervals = intervals.groupBy(month, "since", "until").agg(*_metric_aggregates())
    outside_interval = (F.col("since") > received_at) | (F.col("until") <= received_at)
    effective = changes.join(intervals, month).filter(
        ~outside_interval.eqNullSafe(True)
    )
    sums = [
        F.sum("trips").alias("trips"),
        *(exact_sum(name).alias(name) for name in _MONEY),
    ]
    return _format_metrics(
        effective.groupBy(changes.columns).agg(*sums), *changes.drop(month).columns
    )


def _complete_last_run(warehouse: Warehouse) -> None:
    """Apply the latest journal run to all tables, writing monthly metrics last to mark it done."""
    journal = incremental.read_additions(warehouse, incremental.DELIVERED_TRIPS)
    run_id = journal[0].agg(F.max("run")).first()[0] if journal else None
    is_current_run = F.col("run") == run_id
    if (
        run_id is None
        or not warehouse.read(MONTHLY_FIGURES).filter(is_current_run).isEmpty()
    ):
        return
    versions = journal[0].filter(is_current_run).drop("build", "run")
    audit_cols = {"build": incremental.fact_build_id(warehouse), "run": F.lit(run_id)}
    if not (
        warehouse.exists(RESTATEMENTS)
        and str(run_id) in warehouse.partitions(RESTATEMENTS)
    ):
        restatements = _compute_restatements(
            warehouse, versions, journal[0].filter(~is_current_run)
        )
        warehouse.replace_partitions(RESTATEMENTS, restatements.withColumns(audit_cols))

    incremental.upsert_trips(warehouse, versions)
    affected_keys = _get_affected_keys(versions)
    trips = read_affected_partitions(warehouse, CURRENT_SILVER, affected_keys)
    trips = materialize(KeySet(affected_keys.select("trip_id")).matching(trips))
    id_mapping = get_fact_ids(warehouse, _collect_months(affected_keys))
    used_ids = id_mapping.select("fact_id").union(
        warehouse.read(tables.FACT).select("fact_id")
    )
    first_id = 1 + (used_ids.agg(F.max("fact_id")).first()[0] or 0)
    new_trips = find_new_rows(trips, id_mapping, ["trip_id"])
    new_facts = gold.fact_trips(new_trips, first_id, keep=gold.FACT_ORDER)
    warehouse.append(FACT_IDS, _to_fact_id_rows(warehouse, new_facts))
    _restate_facts(warehouse, affected_keys, trips)

    year_filter = F.col("year").isin(_collect_years(affected_keys))
    restated = _aggregate_monthly_metrics(
        _read_facts_with_month(warehouse).filter(year_filter)
    ).withColumns(audit_cols)
    unchanged = warehouse.read(MONTHLY_FIGURES).filter(~year_filter)
    warehouse.replace(MONTHLY_FIGURES, restated.unionByName(unchanged))


def _aggregate_monthly_metrics(facts: DataFrame) -> DataFrame:
    return _format_metrics(facts.groupBy("pickup_month").agg(*_metric_aggregates()))


def refresh_incrementally(
    warehouse: Warehouse, deliveries: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> None:
    """Apply raw deliveries to current silver, the facts, the time dimension and monthly metrics.

    The latest delivery of a trip takes precedence. Corrected trips keep their fact ids and new
    trips get the next ones. New versions go to a write-ahead journal that drives all other writes.
    """
    journal = incremental.DELIVERED_TRIPS
    incremental.require_no_other_late_data(warehouse, journal)
    build_id = incremental.fact_build_id(warehouse)
    with scratch_scope():
        if not incremental.has_additions(warehouse, MONTHLY_FIGURES):
            metrics = _aggregate_monthly_metrics(_read_facts_with_month(warehouse))
            audit_cols = {"build": build_id, "run": F.lit(0)}
            warehouse.replace(MONTHLY_FIGURES, metrics.withColumns(audit_cols))
        _complete_last_run(warehouse)
        accepted = accepted_rows(deliveries, rules, keep=["received_at"])
        versions = materialize(
            with_pickup_month(one_row_per_trip(accepted, per=["received_at"]))
        )
        run_id = 1
        for ingested in incremental.read_additions(warehouse, journal):
            versions = find_new_rows(versions, ingested, _VERSION_KEY)
            run_id += max(map(int, warehouse.partitions(journal)), default=0)
        audit_cols = {"build": build_id, "run": F.lit(run_id)}
        warehouse.replace_partitions(journal, versions.withColumns(audit_cols))
        _complete_last_run(warehouse)


def restatement_log(warehouse: Warehouse) -> DataFrame:
    """Return change counts and resulting metrics per delivery and month since the last build."""
    count_fields = ", ".join(
        f"{name} long" for name in ("inserted", "corrected", "unchanged", "trips")
    )
    metric_fields = "revenue double, card_tips double, tip_rate double"
    schema = (
        f"received_at timestamp, year int, month int, {count_fields}, {metric_fields}"
    )
    empty = inline_table(warehouse.spark, [], schema)
    restatements = union_by_name(
        [empty, *incremental.read_additions(warehouse, RESTATEMENTS)]
    )
    return restatements.select(empty.columns)


def _restate_silver(
    warehouse: Warehouse, affected_keys: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Replace the affected trips with their deduplicated ``accepted`` rows and return those rows."""
    affected_ids = KeySet(affected_keys.select("trip_id"))
    # Deduplicate first to avoid skew: the exact join would send all of a trip's rows to one task.
    restated = materialize(
        affected_ids.matching(
            materialize(one_row_per_trip(affected_ids.candidates(accepted)))
        )
    )
    unaffected = affected_ids.others(warehouse.read(tables.SILVER))
    warehouse.replace(tables.SILVER, unaffected.unionByName(restated))
    return restated


def withdraw_delivery(
    warehouse: Warehouse,
    zone_raw: DataFrame,
    received_at: datetime | None,
    rules: SilverRules = DEFAULT_RULES,
) -> DataFrame:
    """Remove the delivery with this ``received_at`` from silver and gold, and log the withdrawal.

    Affected trips fall back to rows from the remaining deliveries, or are deleted and leave a gap
    in the fact ids. Returns the ``trip_id`` of each trip in any withdrawn delivery.
    """
    incremental.require_no_other_late_data(warehouse)
    entry = inline_table(
        warehouse.spark, [(received_at,)], "received_at timestamp"
    ).dropna()
    recorded = warehouse.ensure(WITHDRAWALS, entry.schema)
    withdrawn = broadcast_if_small(
        warehouse.replace(WITHDRAWALS, recorded.union(entry).distinct())
    )
    affected_keys = _get_affected_keys(
        accepted_rows(zone_raw.join(withdrawn, "received_at", "left_semi"), rules)
    )
    get_fact_ids(warehouse, _collect_months(affected_keys))
    with scratch_scope():
        remaining = accepted_rows(
            zone_raw.join(withdrawn, "received_at", "left_anti"), rules
        )
        _restate_facts(
            warehouse,
            affected_keys,
            _restate_silver(warehouse, affected_keys, remaining),
        )
    return affected_keys.select("trip_id")


def _shift_fact_ids(facts: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Filter facts to the years in ``offsets`` and add each year's offset to its fact ids."""
    shifted_id = F.col("fact_id") + (recode(F.col("year"), offsets) if offsets else 0)
    return facts.filter(F.col("year").isin(list(offsets))).withColumn(
        "fact_id", shifted_id
    )


def _renumber_facts(
    warehouse: Warehouse, trips: DataFrame, changed_years: list[int]
) -> None:
    """Rebuild the fact table from the stored trips, sorting only the years that need it.

    An unchanged year with contiguous ids and a matching row count and checksum keeps its sort
    order and clustering, so its ids only need an offset.
    """
    if not warehouse.exists(tables.FACT):
        refresh.build_fact(warehouse, trips, stored=True)
        return
    stored = warehouse.read(tables.FACT)
    checksum_expr = F.sum(F.hash(*gold.FACT_COLUMNS[1:]))
    stored_stats = stored.groupBy("year").agg(
        F.count("*"), checksum_expr, F.min("fact_id"), F.max("fact_id")
    )
    first_ids = {
        (year, count, checksum): min_id
        for year, count, checksum, min_id, max_id in stored_stats.collect()
        if year not in changed_years and max_id - min_id + 1 == count
    }
    expected_stats = (
        gold.unnumbered_facts(trips)
        .groupBy("year")
        .agg(F.count("*"), checksum_expr)
        .collect()
    )
    reused_offsets = {}
    rebuilt_offsets = {}
    next_id = 1
    next_position = 1
    for year, count, checksum in sorted(expected_stats):
        if (year, count, checksum) in first_ids:
            reused_offsets[year] = next_id - first_ids[year, count, checksum]
        else:
            rebuilt_offsets[year] = next_id - next_position
            next_position += count
        next_id += count
    rebuilt = gold.fact_trips(
        trips.filter(F.year("pickup_datetime").isin(list(rebuilt_offsets))), stored=True
    )
    facts = tables.FACT.arrange(_shift_fact_ids(rebuilt, rebuilt_offsets)).unionByName(
        _shift_fact_ids(stored, reused_offsets)
    )
    facts = facts.sortWithinPartitions("year", *tables.FACT.cluster_by)
    # Limit each task to one input file so that the output files keep non-overlapping ranges.
    with using_setting(warehouse.spark, "spark.sql.files.openCostInBytes", "1t"):
        warehouse.replace(tables.FACT, facts, arrange=False)


def repair_misfiled(
    warehouse: Warehouse,
    zone_raw: DataFrame,
    zone_boundaries: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
) -> DataFrame:
    """Replace trips parsed with the wrong layout with their correctly parsed records.

    These are the earliest trips, so all facts are renumbered. Returns the ``trip_id`` of each
    recovered trip.
    """
    incremental.require_no_other_late_data(warehouse)
    if warehouse.exists(WITHDRAWALS):
        zone_raw = zone_raw.join(
            warehouse.read(WITHDRAWALS), "received_at", "left_anti"
        )
    remapped_gps, zone_records = recovery.split_by_true_layout(zone_raw)
    recovered = materialize(
        accepted_rows(recovery.as_zone_records(remapped_gps, zone_boundaries), rules)
    )
    with scratch_scope():
        misparsed = accepted_rows(zone_raw.filter(recovery.is_misfiled()), rules)
        accepted = recovered.unionByName(accepted_rows(zone_records, rules))
        affected_keys = _get_affected_keys(recovered.unionByName(misparsed))
        _restate_silver(warehouse, affected_keys, accepted)
        years = _collect_years(affected_keys)
    trips = warehouse.read(tables.SILVER)
    run_concurrently(
        warehouse.spark,
        partial(_renumber_facts, warehouse, trips, years),
        partial(refresh.build_dim_datetime, warehouse, trips),
    )
    return recovered.select("trip_id").distinct()
