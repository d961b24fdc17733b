"""Train and apply the models on a dataset directory, holding out its last year or month."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.models import anomalies, duration, forecast, tips
from tripmart.plans import gold, silver
from tripmart.session import run_concurrently
from tripmart.sources.dataset import Dataset
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import materialize, scratch_scope

HOLDOUT_YEAR = 2019
HOLDOUT_MONTH = 12


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration for every fact row in the holdout year."""
    trips = silver.clean_trips(Dataset(spark, data_dir).zone_trips(), itemized=False)
    return duration.predict_durations(gold.fact_trips(trips), HOLDOUT_YEAR).predictions


def card_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded and predicted tip for every card and cash trip in the holdout year."""
    trips = silver.clean_trips(Dataset(spark, data_dir).zone_trips())
    model_inputs = materialize(trips.select(*tips.INPUT_COLUMNS))
    return tips.predict_tips(model_inputs, HOLDOUT_YEAR).predictions


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual, baseline and forecast pickups per zone and day of the holdout month."""
    trips = silver.clean_trips(Dataset(spark, data_dir).zone_trips(), itemized=False)
    facts = gold.unnumbered_facts(trips)
    return forecast.forecast_demand(facts, HOLDOUT_YEAR, HOLDOUT_MONTH).predictions


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every silver trip with its peer-group anomaly score and any alert reason."""
    trips = materialize(silver.clean_trips(Dataset(spark, data_dir).zone_trips()))
    return anomalies.score_trips(trips, anomalies.compute_peer_stats(trips))


def model_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout and baseline errors of the duration, tip and demand models."""
    with scratch_scope():
        trips = materialize(silver.clean_trips(Dataset(spark, data_dir).zone_trips()))
        facts = gold.fact_trips(trips)
        holdouts = run_concurrently(
            spark,
            partial(duration.predict_durations, facts, HOLDOUT_YEAR),
            partial(tips.predict_tips, trips, HOLDOUT_YEAR),
            partial(forecast.forecast_demand, facts, HOLDOUT_YEAR, HOLDOUT_MONTH),
        )
    schema = "model string, metric string, scored_rows bigint, error double, baseline_error double"
    return inline_table(spark, [holdout.score for holdout in holdouts], schema)
