"""Forecast each zone's daily pickups for a month.

Most zones have too few daily trips to model individually, so the forecast is top-down. Citywide
demand is forecast from its recent level and its annual and weekly seasonality, then allocated to
zones by their share of trips on that day of the week.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.analytics import star
from tripmart.models.regression import Holdout, score_holdout
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import checkpoint_dataframe

# Lookback window for the citywide level and decay half-life for zone shares, both in days.
RECENT_DAYS = 42
SHARE_HALF_LIFE = 180
# Pseudo-count of trips that shrinks the seasonal and weekday factors towards 1.
PRIOR_TRIPS = 50.0
# Use whole weeks so that year-over-year lags preserve the day of the week.
_YEAR = timedelta(weeks=52)
_SEASON_YEARS = 3


def _date_range(start: date, n_days: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(n_days)]


def _replace_demand_spikes(daily_counts: DataFrame) -> DataFrame:
    """Replace spikes (e.g. stadium events) with the mean of the zone's other days that month."""
    trips = F.col("trips")
    month_window = Window.partitionBy("pu_location_id", F.trunc("pickup_date", "month"))
    other_days_mean = (F.sum(trips).over(month_window) - trips) / (
        F.dayofmonth(F.last_day("pickup_date")) - 1
    )
    is_spike = trips > 3 * other_days_mean + 5 * F.sqrt(other_days_mean + 1)
    return daily_counts.withColumn(
        "trips", F.when(is_spike, other_days_mean).otherwise(trips)
    )


def _forecast_city_totals(
    history: dict[date, float], forecast_days: list[date]
) -> dict[date, float]:
    """Forecast citywide trips per date from daily totals, skipping missing days as outages."""

    def mean_trips(days: Iterable[date]) -> float:
        return fmean([history[day] for day in days if day in history] or [0.0])

    recent_days = _date_range(
        forecast_days[0] - timedelta(days=RECENT_DAYS), RECENT_DAYS
    )
    last_year = _date_range(forecast_days[0] - _YEAR, _YEAR.days)

    def seasonal_factor(day: date) -> float:
        """Return the prior-year demand ratio of the three weeks around ``day`` to the lookback."""
        centered_days = _date_range(day - timedelta(days=10), 21)
        yearly_means = [
            [
                mean_trips(d - lag * _YEAR for d in days)
                for days in (centered_days, recent_days)
            ]
            for lag in range(1, _SEASON_YEARS + 1)
        ]
        prior = PRIOR_TRIPS / len(centered_days)
        seasonal_level, base_level = (
            sum(pair[i] for pair in yearly_means if all(pair)) for i in (0, 1)
        )
        return (seasonal_level + prior) / (base_level + prior)

    def weekday_factor(day: date) -> float:
        weekday_mean = mean_trips(d for d in last_year if d.weekday() == day.weekday())
        prior = PRIOR_TRIPS / (_YEAR.days / 7)
        return (weekday_mean + prior) / (mean_trips(last_year) + prior)

    return {
        day: mean_trips(recent_days) * seasonal_factor(day) * weekday_factor(day)
        for day in forecast_days
    }


def _compute_weekday_shares(history: DataFrame, start: date) -> DataFrame:
    """Compute each zone's ``share`` of citywide trips per ``weekday``, weighted by recency."""
    weight = F.pow(0.5, F.datediff(F.lit(start), "pickup_date") / SHARE_HALF_LIFE)
    weekday_sums = [
        F.sum(
            F.when(
                F.weekday("pickup_date") == weekday, weight * F.col("trips")
            ).otherwise(0.0)
        )
        for weekday in range(7)
    ]
    weighted = (
        history.groupBy("pu_location_id")
        .agg(F.array(*weekday_sums).alias("week"))
        .select("pu_location_id", F.posexplode("week").alias("weekday", "trips"))
    )
    zone_total, weekday_total, grand_total = (
        F.sum("trips").over(Window.partitionBy(*keys))
        for keys in (["pu_location_id"], ["weekday"], [])
    )
    overall_share = F.coalesce(F.try_divide(zone_total, grand_total), F.lit(0.0))
    lift = (F.col("trips") + PRIOR_TRIPS) / (
        overall_share * weekday_total + PRIOR_TRIPS
    )
    return weighted.select(
        "pu_location_id", "weekday", (overall_share * lift).alias("share")
    )


def forecast_demand(facts: DataFrame, year: int, month: int) -> Holdout:
    """Forecast a month of daily pickups from earlier facts, for every zone with history.

    The seasonal naive baseline repeats the last week before the month. Only citywide totals, one
    value per calendar day, are collected to the driver.
    """
    start = date(year, month, 1)
    days = _date_range(start, calendar.monthrange(year, month)[1])
    zone = F.col("pu_location_id")
    day = F.col("pickup_date")
    trips = F.col("trips")
    daily_counts = checkpoint_dataframe(
        facts.groupBy(zone, star.pickup_date()).agg(F.count("*").alias("trips"))
    )
    history = _replace_demand_spikes(daily_counts.filter(day < start))

    city_forecast = _forecast_city_totals(
        dict(history.groupBy(day).agg(F.sum(trips)).collect()), days
    )
    city_forecast_df = inline_table(
        facts.sparkSession,
        [(d, d.weekday(), city_trips) for d, city_trips in city_forecast.items()],
        "pickup_date date, weekday int, city_trips double",
    )
    last_week = daily_counts.filter(
        (day < start) & (day >= start - timedelta(weeks=1))
    ).select(zone, F.weekday(day).alias("weekday"), trips.alias("baseline_trips"))
    predictions = checkpoint_dataframe(
        _compute_weekday_shares(history, start)
        .join(F.broadcast(city_forecast_df), "weekday")
        .join(
            daily_counts.filter(day >= start), ["pu_location_id", "pickup_date"], "left"
        )
        .join(last_week, ["pu_location_id", "weekday"], "left")
        .fillna(0, ["trips", "baseline_trips"])
        .select(
            zone,
            day.alias("forecast_date"),
            trips.alias("actual_trips"),
            "baseline_trips",
            (F.col("share") * F.col("city_trips")).alias("predicted_trips"),
        )
    )
    baseline = F.col("baseline_trips")
    score = score_holdout(
        "zone_demand",
        predictions,
        "actual_trips",
        "predicted_trips",
        baseline,
        metric="rmse",
    )
    return Holdout(predictions, score)
