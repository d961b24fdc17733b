"""Date and time attributes shared by the time dimension and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.values import first_matching_label

SUNDAY, SATURDAY = 1, 7
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
# Time-of-day buckets and their exclusive end hours.
TIMES_OF_DAY = {"madrugada": 6, "mañana": 12, "tarde": 18, "noche": 24}


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the duration in minutes, computed from whole seconds and rounded to two decimals.

    Multiples of 1/60 never produce a rounding tie at two decimals, so ``rint`` gives the same
    result as the much slower decimal rounding.
    """
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return F.rint(seconds * 100 / 60) / 100


def is_weekend(day: Column) -> Column:
    """Return whether a date or timestamp falls on a Saturday or Sunday."""
    return F.dayofweek(day).isin(SUNDAY, SATURDAY)


def is_rush_hour(hour: Column) -> Column:
    """Return whether an hour (0-23) is a rush hour, regardless of the day of the week."""
    return hour.isin(*RUSH_HOURS)


def time_of_day(hour: Column) -> Column:
    """Map an hour (0-23) to its time-of-day bucket."""
    return first_matching_label(
        {label: hour < end for label, end in TIMES_OF_DAY.items()}
    )


def month_index(year: Column, month: Column) -> Column:
    """Return a sequential index in which consecutive calendar months differ by one."""
    return year * 12 + month


def calendar_attributes(timestamp: Column) -> dict[str, Column]:
    """Return the time dimension's attribute expressions in column order."""
    hour = F.hour(timestamp)
    return {
        "year": F.year(timestamp),
        "quarter": F.quarter(timestamp),
        "month": F.month(timestamp),
        "month_name": F.element_at(F.lit(MONTH_NAMES), F.month(timestamp)),
        "day": F.dayofmonth(timestamp),
        "hour": hour,
        "minute": F.minute(timestamp),
        "day_of_week": F.dayofweek(timestamp),
        "day_name": F.element_at(F.lit(DAY_NAMES), F.dayofweek(timestamp)),
        "is_weekend": is_weekend(timestamp),
        "is_rush_hour": is_rush_hour(hour),
        "time_of_day": time_of_day(hour),
        "date_only": F.to_date(timestamp),
    }
