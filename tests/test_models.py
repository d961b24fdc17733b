"""Test the models for holdout accuracy, data leakage, and sparse or anomalous training data."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, connect_duckdb, collect_rows
from tests.samples import create_zone_trips_df, zone_record
from tripmart.crosscheck import crosscheck_sql
from tripmart.models import anomalies, duration, forecast, queries, tips
from tripmart.plans import gold, silver
from tripmart.sources.dataset import Dataset
from tripmart.sources.scratch import checkpoint_dataframe


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    """Return the path to a dataset with enough trips to train on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def trips(spark, awkward_data):
    return checkpoint_dataframe(
        silver.clean_trips(Dataset(spark, awkward_data).zone_trips())
    )


def error_ratio(pairs: list[tuple[float, float]], baseline: float) -> float:
    actual, predicted = np.array(pairs).T
    return np.abs(actual - predicted).mean() / np.abs(actual - baseline).mean()


def test_duration_model_beats_mean_baseline(spark, folder):
    facts = connect_duckdb(folder).sql(crosscheck_sql("gold_fact_trips")).df()
    training = facts.query("year < 2019 and trip_duration_min <= 180")
    holdout = facts.query("year == 2019")
    rows = collect_rows(queries.trip_duration_model(spark, folder))
    expected = zip(holdout.fact_id, holdout.trip_duration_min)
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    valid_pairs = [row[1:] for row in rows if row[1] <= 180]
    assert error_ratio(valid_pairs, training.trip_duration_min.mean()) < 0.5


def test_tip_model_beats_mean_baseline(spark, folder):
    finite_fare_trips = (
        connect_duckdb(folder)
        .sql(crosscheck_sql("silver_trips"))
        .filter("isfinite(fare_amount)")
    )
    training = finite_fare_trips.filter(
        "year(pickup_datetime) < 2019 AND payment_type = 1"
    ).df()
    holdout = finite_fare_trips.filter(
        "year(pickup_datetime) = 2019 AND payment_type IN (1, 2)"
    ).df()
    rows = collect_rows(queries.card_tip_model(spark, folder))
    assert sorted(row[0] for row in rows) == sorted(holdout.trip_id)
    assert all(0 <= predicted < math.inf for *_, predicted in rows)
    valid_pairs = [
        row[2:]
        for row in rows
        if row[1] == 1 and row[2] is not None and row[2] < math.inf
    ]
    assert error_ratio(valid_pairs, training.tip_amount.mean()) < 0.6


def test_forecast_beats_seasonal_naive_baseline(spark, folder):
    facts = connect_duckdb(folder).sql(crosscheck_sql("wide_facts"))
    daily_rows = facts.aggregate("pu_location_id, date_only, count(*)").fetchall()
    counts = {(zone, day): count for zone, day, count in daily_rows}
    zones = sorted({zone for zone, day in counts if day < date(2019, 12, 1)})
    rows = sorted(collect_rows(queries.zone_demand_forecast(spark, folder)))
    assert [row[:4] for row in rows] == [
        (
            zone,
            date(2019, 12, day),
            counts.get((zone, date(2019, 12, day)), 0),
            counts.get((zone, date(2019, 11, 24 + (day - 1) % 7)), 0),
        )
        for zone in zones
        for day in range(1, 32)
    ]
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    assert predicted.min() >= 0
    assert ((actual - predicted) ** 2).mean() < ((actual - baseline) ** 2).mean()


def test_holdout_scores_cover_all_models(spark, awkward_data):
    scores = queries.model_holdout_scores(spark, awkward_data).collect()
    assert [score.model for score in scores] == [
        "trip_duration",
        "card_tip",
        "zone_demand",
    ]
    assert all(
        score.scored_rows > 0 and score.error < score.baseline_error for score in scores
    )


def test_holdout_labels_do_not_leak_into_predictions(trips):
    def collect_predictions(df) -> list[list[tuple]]:
        facts = gold.fact_trips(df)
        return [
            collect_rows(
                duration.predict_durations(facts, 2019).predictions.drop("actual_min")
            ),
            collect_rows(tips.predict_tips(df, 2019).predictions.drop("recorded_tip")),
        ]

    factor = F.when(F.year("pickup_datetime") == 2019, 3).otherwise(1)
    scaled_labels = {
        name: F.col(name) * factor for name in ("trip_duration_min", "tip_amount")
    }
    for actual, expected in zip(
        collect_predictions(trips.withColumns(scaled_labels)),
        collect_predictions(trips),
    ):
        assert_rows_equal(actual, expected)


def test_holdout_month_does_not_leak_into_forecast(trips):
    def collect_predictions(facts) -> list[tuple]:
        return collect_rows(
            forecast.forecast_demand(facts, 2019, 12).predictions.drop("actual_trips")
        )

    facts = gold.unnumbered_facts(trips)
    assert_rows_equal(
        collect_predictions(facts.filter("datetime_id < 201912010000")),
        collect_predictions(facts),
    )


@pytest.mark.parametrize(
    ("training_rows", "minutes", "tip"), [(0, 0.0, 0.0), (1, 12.5, 2.0)]
)
def test_models_handle_zero_or_one_training_row(spark, training_rows, minutes, tip):
    unseen_record = zone_record(pulocationid="999", dolocationid=None, ratecodeid=None)
    raw = create_zone_trips_df(
        spark, unseen_record, *[zone_record("2018-01-01 00:00:00")] * training_rows
    )
    cleaned_trips = checkpoint_dataframe(silver.clean_trips(raw))
    (duration_row,) = duration.predict_durations(
        gold.fact_trips(cleaned_trips), 2019
    ).predictions.collect()
    (tip_row,) = tips.predict_tips(cleaned_trips, 2019).predictions.collect()
    assert (duration_row.predicted_min, tip_row.predicted_tip) == pytest.approx(
        (minutes, tip)
    )


def test_flags_injected_anomalies_with_few_false_positives(spark, folder):
    trips = silver.clean_trips(Dataset(spark, folder).zone_trips())
    # Synthetic anomalies, each identified by its own vendor ID.
    overrides_by_reason = {
        "too_fast": {"start": "2019-03-09 17:05:10", "minutes": 0.1},
        "too_slow": {"start": "2019-03-09 17:05:10", "minutes": 1400},
        "fare_too_high": {"fare_amount": "312.5", "total_amount": "318.3"},
        "tip_too_high": {"tip_amount": "202", "total_amount": "218.3"},
        "total_above_charges": {"total_amount": "118.3"},
        "amount_not_a_number": {"extra": "NaN"},
        None: {},
    }
    records = [
        zone_record(vendorid=str(100 + n), **overrides)
        for n, overrides in enumerate(overrides_by_reason.values())
    ]
    all_trips = checkpoint_dataframe(
        trips.union(silver.clean_trips(create_zone_trips_df(spark, *records)))
    )
    scored = anomalies.score_trips(
        all_trips, anomalies.compute_peer_stats(all_trips)
    ).collect()
    injected = sorted(
        (row.vendor_id, row.reason) for row in scored if row.vendor_id >= 100
    )
    assert [reason for _, reason in injected] == list(overrides_by_reason)
    assert len(scored) == all_trips.count()
    # Files from early 2016 are parsed with the wrong schema, so those trips are anomalous too.
    misparsed_flags = [
        row.is_anomaly
        for row in scored
        if row.pickup_datetime.date() < date(2016, 6, 1)
    ]
    normal_flags = [row.is_anomaly for row in scored if row.pickup_datetime.year > 2016]
    assert np.mean(misparsed_flags) > 0.9 and np.mean(normal_flags) < 0.02
    assert all(0 <= row.anomaly_score <= anomalies.MAX_SCORE for row in scored)
