"""Score trips by their deviation from a peer group to detect meter faults and overcharging.

Peer groups are defined by distance bucket and rate type (metered or special). The center and
spread of each signal are estimated from quantiles, which are robust to the anomalies themselves.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.values import is_finite
from tripmart.plans.silver import CHARGE_COLUMNS
from tripmart.sources.inline import inline_table

ALERT_SCORE = 6.0
# Upper bound on anomaly scores, also assigned to non-finite values.
MAX_SCORE = 1000.0
# Smaller peer groups fall back to statistics over all trips.
MIN_PEER_GROUP_SIZE = 30
_METERED_RATE = 1
# Log-scale distance buckets, two per doubling, from 1/8 mile or less to 32 miles or more.
_BANDS = 17
# The 10th to 90th percentile range of a normal distribution, in standard deviations.
_INTERDECILE_RANGE = 2.563


class Signal(NamedTuple):
    """A trip metric with its minimum spread and the alert reasons for low and high outliers."""

    value: Callable[[], Column]
    min_spread: float
    too_low: str
    too_high: str


def _log_per_mile(col_name: str) -> Column:
    """Return the log of a value per mile, adding one mile to account for fixed per-trip costs."""
    return F.log((F.col(col_name) + 0.1) / (F.col("trip_distance") + 1))


def _total_amount_residual() -> Column:
    """Return the total minus itemized charges. Null extras count as 0; a null fare yields null."""
    total_charges = sum(F.coalesce(name, F.lit(0.0)) for name in CHARGE_COLUMNS)
    return F.when(F.isnotnull("fare_amount"), F.col("total_amount") - total_charges)


SIGNALS = {
    "pace": Signal(
        lambda: _log_per_mile("trip_duration_min"), 0.2, "too_fast", "too_slow"
    ),
    "fare": Signal(
        lambda: _log_per_mile("fare_amount"), 0.15, "fare_too_low", "fare_too_high"
    ),
    "tip": Signal(
        lambda: F.col("tip_amount") / (F.col("fare_amount") + 5),
        0.1,
        "tip_too_low",
        "tip_too_high",
    ),
    "balance": Signal(
        _total_amount_residual, 1.0, "total_below_charges", "total_above_charges"
    ),
}


def _with_signals(trips: DataFrame) -> DataFrame:
    raw_bucket = F.floor(2 * F.log2(8 * F.col("trip_distance")))
    bucket = F.least(F.greatest(raw_bucket, F.lit(0)), F.lit(_BANDS - 1))
    group_id = bucket + F.when(F.col("ratecode_id") != _METERED_RATE, _BANDS).otherwise(
        0
    )
    signals = {name: signal.value() for name, signal in SIGNALS.items()}
    return trips.withColumns({"peers": group_id.cast("int"), **signals})


def compute_peer_stats(
    trips: DataFrame, min_group_size: int = MIN_PEER_GROUP_SIZE
) -> DataFrame:
    """Compute the median and spread of every signal for each of the 34 peer groups in one pass."""
    deciles = [
        F.percentile_approx(
            F.when(is_finite(F.col(name)), F.col(name)), [0.1, 0.5, 0.9], 1000
        )
        for name in SIGNALS
    ]
    groups = _with_signals(trips).rollup("peers").agg(F.count("*"), *deciles).collect()
    by_group = {
        row[0]: row[2:] for row in groups if row[0] is None or row[1] >= min_group_size
    }
    overall = by_group.get(None, [None] * len(SIGNALS))

    def get_group_stats(group_id: int) -> list[float | None]:
        stats = []
        for signal, quantiles, fallback in zip(
            SIGNALS.values(), by_group.get(group_id, overall), overall
        ):
            p10, median, p90 = quantiles or fallback or (0.0, None, 0.0)
            stats += [median, max((p90 - p10) / _INTERDECILE_RANGE, signal.min_spread)]
        return stats

    stats_schema = ", ".join(
        f"{name}_middle double, {name}_spread double" for name in SIGNALS
    )
    rows = [(group_id, *get_group_stats(group_id)) for group_id in range(2 * _BANDS)]
    return inline_table(trips.sparkSession, rows, f"peers int, {stats_schema}")


def score_trips(
    trips: DataFrame,
    peer_stats: DataFrame,
    threshold: float = ALERT_SCORE,
    max_score: float = MAX_SCORE,
) -> DataFrame:
    """Score each silver trip by its largest absolute robust z-score, with a ``reason`` per alert."""

    def score_signal(name: str, signal: Signal) -> Column:
        z_score = (F.col(name) - F.col(f"{name}_middle")) / F.col(f"{name}_spread")
        score = F.least(F.abs(F.coalesce(z_score, F.lit(0.0))), F.lit(max_score))
        reason = F.when(~is_finite(z_score), "amount_not_a_number")
        reason = reason.when(z_score < 0, signal.too_low).otherwise(signal.too_high)
        return F.struct(score.alias("score"), reason.alias("reason"))

    worst_signal = F.greatest(
        *(score_signal(name, signal) for name, signal in SIGNALS.items())
    )
    is_anomaly = F.col("worst.score") >= threshold
    return (
        _with_signals(trips)
        .join(F.broadcast(peer_stats), "peers", "left")
        .withColumn("worst", worst_signal)
        .select(
            "trip_id",
            "vendor_id",
            "pickup_datetime",
            "trip_distance",
            "trip_duration_min",
            "total_amount",
            F.col("worst.score").alias("anomaly_score"),
            is_anomaly.alias("is_anomaly"),
            F.when(is_anomaly, F.col("worst.reason")).alias("reason"),
        )
    )
