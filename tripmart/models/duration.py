"""Predict trip duration from distance, pickup and dropoff zones, and hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.analytics import star
from tripmart.models.regression import FeatureSpec, Holdout, LinearModel, score_holdout

# Longer durations are treated as outliers caused by a meter left running.
MAX_PLAUSIBLE_MINUTES = 180.0


def _build_features() -> FeatureSpec:
    log_miles = F.log(F.col("trip_distance") + 0.1)
    hour_of_week = (F.dayofweek(star.pickup_date()) - 1) * 24 + star.pickup_hour() + 1
    return FeatureSpec(
        numbers={"log_miles": log_miles, "log_miles_squared": log_miles * log_miles},
        codes={
            "pickup_zone": (F.col("pu_location_id"), codes.LAST_PLACE),
            "dropoff_zone": (F.col("do_location_id"), codes.LAST_PLACE),
            "hour_of_week": (hour_of_week, 7 * 24),
        },
    )


def predict_durations(
    facts: DataFrame, holdout_year: int, max_minutes: float = MAX_PLAUSIBLE_MINUTES
) -> Holdout:
    """Train on materialized facts before ``holdout_year`` and predict every trip in that year.

    The model is linear in log duration because traffic has a multiplicative effect. This also puts
    predictions near the median, which keeps the absolute error low.
    """
    minutes = F.col("trip_duration_min")
    train_df = facts.filter((F.col("year") < holdout_year) & (minutes <= max_minutes))
    holdout_df = facts.filter(F.col("year") == holdout_year)
    n_rows, mean = train_df.agg(F.count("*"), F.avg(minutes)).first()
    predicted = F.lit(0.0)
    if n_rows:
        holdout_df = LinearModel.fit(
            train_df, n_rows, F.log(minutes), _build_features()
        ).predict(holdout_df)
        predicted = F.least(F.exp("prediction"), F.lit(max_minutes))

    predictions = holdout_df.select(
        "fact_id", minutes.alias("actual_min"), predicted.alias("predicted_min")
    )
    eval_df = predictions.filter(F.col("actual_min") <= max_minutes)
    score = score_holdout(
        "trip_duration", eval_df, "actual_min", "predicted_min", F.lit(mean or 0.0)
    )
    return Holdout(predictions, score)
