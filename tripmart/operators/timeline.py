"""Time series operators: interval overlap, gap detection and daily gap filling.

Each works on one aggregated row per timestamp or period, so window sizes grow with the time
range covered rather than with data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PERIODS_PER_BUCKET = 1000


def daily_peak_overlap(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Compute the ``peak`` number of concurrent intervals for each ``date`` with an active one.

    Intervals are half-open, ``[start, end)``, with ``end`` after ``start``. ``peak_at`` is when the
    peak is first reached, and ``touching`` counts the intervals active at any time on that date.
    Each interval yields two sweep-line events regardless of its duration; the active count
    carries over from one date to the next.
    """
    instant, date = F.col("instant"), F.col("date")
    events = F.array(
        F.struct(F.col(start).alias("instant"), F.lit(1).alias("step")),
        F.struct(F.col(end).alias("instant"), F.lit(-1).alias("step")),
    )
    deltas = (
        intervals.select(F.inline(events))
        .groupBy(instant)
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
        .withColumn("date", F.to_date(instant))
        .withColumn(
            "rise", F.sum("step").over(Window.partitionBy(date).orderBy(instant))
        )
    )
    midnight = date.cast("timestamp")
    daily_stats = deltas.groupBy(date).agg(
        F.sum("step").alias("net"),
        F.sum(F.when(instant == midnight, F.col("step")).otherwise(0)).alias(
            "rise_at_midnight"
        ),
        F.sum(F.when(instant > midnight, F.col("starts")).otherwise(0)).alias(
            "later_starts"
        ),
        F.max("rise").alias("top_rise"),
        F.min(F.struct(-F.col("rise"), instant))["instant"].alias("top_at"),
    )

    date_window = Window.orderBy(date)
    closing_count = F.col("closing")
    opening_count = F.col("closing") - F.col("net")
    fill_end_date = F.when(closing_count > 0, F.date_sub("next_date", 1)).otherwise(
        date
    )
    has_events = date == F.col("event_date")
    peaks_after_midnight = has_events & (F.col("top_rise") > F.col("rise_at_midnight"))
    peak = opening_count + F.greatest("top_rise", "rise_at_midnight")
    active_count = opening_count + F.col("rise_at_midnight") + F.col("later_starts")
    return (
        daily_stats.withColumns(
            {
                "event_date": date,
                "next_date": F.lead(date).over(date_window),
                "closing": F.sum("net").over(date_window),
            }
        )
        .withColumn("date", F.explode(F.sequence(date, fill_end_date)))
        .select(
            date,
            F.when(has_events, peak).otherwise(closing_count).alias("peak"),
            F.when(peaks_after_midnight, F.col("top_at"))
            .otherwise(midnight)
            .alias("peak_at"),
            F.when(has_events, active_count).otherwise(closing_count).alias("touching"),
        )
        .filter(F.col("peak") > 0)
    )


def find_minute_gaps(
    events: DataFrame, time_column: str, min_minutes: int
) -> DataFrame:
    """Find gaps of at least ``min_minutes`` whole minutes between consecutive events.

    Returns ``gap_start`` (the first empty minute), ``gap_end`` (the next minute with an event) and
    ``missing_minutes``. Such a gap cannot lie within a period of ``min_minutes``, so only each
    period's first and last event minutes are needed. Gaps are detected between the periods within
    each time bucket, and then between buckets.
    """
    minute = F.floor(F.unix_seconds(time_column) / 60)
    periods = (
        events.groupBy(F.floor(minute / min_minutes).alias("period"))
        .agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
        .withColumn("stretch", F.floor(F.col("period") / _PERIODS_PER_BUCKET))
    )
    buckets = periods.groupBy("stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    def get_gap_bounds(spans: DataFrame, *partition_by: str) -> DataFrame:
        first_empty = (
            F.lag("last").over(Window.partitionBy(*partition_by).orderBy("first")) + 1
        )
        return spans.select(first_empty.alias("first_empty"), "first")

    return (
        get_gap_bounds(periods, "stretch")
        .union(get_gap_bounds(buckets))
        .select(
            F.timestamp_seconds(F.col("first_empty") * 60).alias("gap_start"),
            F.timestamp_seconds(F.col("first") * 60).alias("gap_end"),
            (F.col("first") - F.col("first_empty")).alias("missing_minutes"),
        )
        .filter(F.col("missing_minutes") >= min_minutes)
    )


def fill_missing_days(
    daily: DataFrame, series_key: Sequence[str], date: str, measures: Sequence[str]
) -> DataFrame:
    """Zero-fill missing dates so that each series of daily totals spans the table's date range.

    Each row generates the missing days before it; the last row of a series also those after it.
    """
    by_series = Window.partitionBy(*series_key).orderBy(date)
    global_window = Window.partitionBy()
    start = F.coalesce(
        F.date_add(F.lag(date).over(by_series), 1), F.min(date).over(global_window)
    )
    is_last = F.lead(date).over(by_series).isNull()
    end = F.when(is_last, F.max(date).over(global_window)).otherwise(F.col(date))
    is_observed = F.col("_day") == F.col(date)
    return (
        daily.withColumn("_days", F.sequence(start, end))
        .withColumn("_day", F.explode("_days"))
        .select(
            *series_key,
            F.col("_day").alias(date),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
