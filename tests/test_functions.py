"""Test column expressions on boundary values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_rows
from tests.samples import INFINITY, NAN
from tripmart.functions import cleaning, clock, csv_text, keys, parsing, values
from tripmart.sources.inline import inline_table


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input to its expected value, compared exactly."""

    def assert_cases(expression, input_type: str, cases: dict) -> None:
        input_df = inline_table(spark, [(value,) for value in cases], f"x {input_type}")
        results = [
            repr(result)
            for (result,) in collect_rows(input_df.select(expression(F.col("x"))))
        ]
        assert dict(zip(cases, results)) == {
            value: repr(expected) for value, expected in cases.items()
        }

    return assert_cases


def test_parses_integers(check):
    valid = {"02": 2, " +7\t": 7, "-3": -3, "2147483647": 2147483647}
    invalid = dict.fromkeys(["2.0", "1e2", "2147483648", "two", "", "- 1", "٣", None])
    check(parsing.read_integer, "string", valid | invalid)


def test_parses_numbers(check):
    valid = {".50": 0.5, "-3": -3.0, "1e2": 100.0, " 03.1 ": 3.1, "NaN ": NAN}
    infinite = {"Infinity": INFINITY, "-Infinity": -INFINITY}
    invalid = dict.fromkeys(["$5.00", "1.2.3", "n/a", "NaNa", "1,5", "", None])
    check(parsing.read_number, "string", valid | infinite | invalid)


def test_parses_timestamps(check):
    noon = datetime(2016, 2, 29, 12)
    invalid = [
        "2017-02-29 12:00:00",
        "0000-00-00 00:00:00",
        "2017",
        "12:00:00",
        "n/a",
        None,
    ]
    valid = {"2016-02-29 12:00:00": noon, "\t2016-02-29 12:00:00 ": noon}
    check(parsing.read_time, "string", valid | dict.fromkeys(invalid))


def test_rounding_matches_decimal_rounding(check):
    rng = random.Random(1)
    numbers = [1.005, -1.005, 2.675, 0.004, 1e15]
    numbers += [round(rng.uniform(-999, 999), rng.randint(1, 4)) for _ in range(2000)]
    cent = Decimal("0.01")
    rounded = {x: Decimal(repr(x)).quantize(cent, ROUND_HALF_UP) for x in numbers}
    check(
        values.two_places,
        "double",
        {x: float(exact) + 0.0 for x, exact in rounded.items()},
    )
    check(
        values.hundredths,
        "double",
        {x: int(exact * 100) for x, exact in rounded.items()},
    )
    check(
        values.two_places,
        "double",
        {NAN: NAN, INFINITY: INFINITY, 1e308: 1e308, -0.0: 0.0},
    )


def test_duration_matches_decimal_rounding(check):
    def to_minutes(seconds):
        return clock.duration_minutes(
            F.timestamp_seconds(F.lit(0)), F.timestamp_seconds(seconds)
        )

    durations = [*range(1, 400), 86_399, 1_451_606_401]
    check(
        to_minutes,
        "bigint",
        {seconds: float(round(Decimal(seconds) / 60, 2)) for seconds in durations},
    )


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([0.1, 0.2, None], 0.3),
        ([0.125, 1e308], 1e308),
        ([1.0, INFINITY], INFINITY),
        ([None], None),
    ],
)
def test_exact_sums(spark, amounts, total):
    df = inline_table(spark, zip(amounts), "x double")
    assert df.agg(values.exact_sum("x")).first()[0] == total


def test_cleans_passenger_counts(check):
    check(
        cleaning.clean_passenger_count,
        "int",
        {None: 1, 0: None, 1: 1, 6: 6, 7: None, -1: None},
    )


def test_nulls_negative_and_non_positive_values(check):
    check(
        cleaning.null_if_negative,
        "double",
        {-0.01: None, 0.0: 0.0, NAN: NAN, None: None},
    )
    check(
        cleaning.null_unless_positive, "double", {-1.0: None, 0.0: None, 0.004: 0.004}
    )


def test_normalizes_payment_types(check):
    known = {" credit ": 1, "Credit Card": 1, "CASH": 2, "No Charge": 3, "Dispute": 4}
    unknown = dict.fromkeys(["CRD", "1", "Cash\t", "Credit  Card", None], 5)
    check(cleaning.normalize_payment, "string", known | unknown)


def test_maps_boroughs_to_regions(check):
    known = {
        " Manhattan ": "Manhattan",
        "Staten Island": "Outer Boroughs",
        "EWR": "Airports",
    }
    unknown = dict.fromkeys(["manhattan", "Queens\t", "Unknown", None], "Desconocido")
    check(cleaning.region_group, "string", known | unknown)


def test_classifies_time_of_day_and_rush_hour(check):
    labels = ["madrugada"] * 6 + ["mañana"] * 6 + ["tarde"] * 6 + ["noche"] * 6
    check(clock.time_of_day, "int", dict(enumerate(labels)))
    check(
        clock.is_rush_hour, "int", {h: 7 <= h < 10 or 17 <= h < 20 for h in range(24)}
    )


def test_flags_weekends(check):
    week = [date(2019, 3, 4) + timedelta(days=offset) for offset in range(7)]
    check(clock.is_weekend, "date", dict(zip(week, [False] * 5 + [True] * 2)))


def test_minute_key_round_trip(check):
    expected_keys = {
        datetime(2016, 2, 29): 201602290000,
        datetime(2019, 12, 31, 23, 59): 201912312359,
    }
    check(
        keys.minute_key,
        "timestamp",
        {ts.replace(second=59): key for ts, key in expected_keys.items()},
    )
    check(keys.key_time, "bigint", {key: ts for ts, key in expected_keys.items()})


def test_counts_csv_fields_and_parses_headers(check):
    long_field = '"' + "x," * 50_000 + '"'
    counts = {"": 1, "a,b,,": 4, '"a,b",c': 2, 'a,"say ""x,y""",""': 3, long_field: 1}
    check(csv_text.field_count, "string", counts)
    check(
        csv_text.header_names, "string", {' A ,"b, c",,\td': ["A", "b, c", "", "\td"]}
    )
