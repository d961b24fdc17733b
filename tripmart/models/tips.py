"""Train a tip model on card payments to estimate the unrecorded tips of cash trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.functions.values import is_finite
from tripmart.models.regression import FeatureSpec, Holdout, LinearModel, score_holdout

# Cap on the tip-to-fare ratio, which limits the influence of data entry errors on training.
MAX_TIP_SHARE = 1.0
# The silver columns that the model reads.
INPUT_COLUMNS = (
    "trip_id",
    "pickup_datetime",
    "ratecode_id",
    "payment_type",
    "pu_location_id",
    "fare_amount",
    "tip_amount",
)
_MAX_RATE_CODE = 6


def _build_features() -> FeatureSpec:
    return FeatureSpec(
        numbers={"log_fare": F.log1p("fare_amount")},
        codes={
            "pickup_zone": (F.col("pu_location_id"), codes.LAST_PLACE),
            "rate_code": (F.col("ratecode_id"), _MAX_RATE_CODE),
            "hour": (F.hour("pickup_datetime") + 1, 24),
        },
    )


def predict_tips(
    trips: DataFrame, holdout_year: int, max_share: float = MAX_TIP_SHARE
) -> Holdout:
    """Train on card trips before ``holdout_year`` and predict that year's card and cash tips.

    ``trips`` should be materialized. The target is the tip-to-fare ratio, because passengers choose
    tips as a percentage of the fare.
    """
    year = F.year("pickup_datetime")
    payment = F.col("payment_type")
    fare = F.col("fare_amount")
    tip = F.col("tip_amount")
    valid_trips = trips.select(*INPUT_COLUMNS).filter(is_finite(fare))
    train_df = valid_trips.filter(
        (year < holdout_year) & (payment == codes.CARD) & is_finite(tip)
    )
    holdout_df = valid_trips.filter(
        (year == holdout_year) & payment.isin(codes.CARD, codes.CASH)
    )
    n_rows, mean = train_df.agg(F.count("*"), F.avg(tip)).first()
    predicted = F.lit(0.0)
    if n_rows:
        clamped_fare = F.greatest(fare, F.lit(1.0))
        tip_share = F.least(tip / clamped_fare, F.lit(max_share))
        holdout_df = LinearModel.fit(
            train_df, n_rows, tip_share, _build_features()
        ).predict(holdout_df)
        predicted = clamped_fare * F.least(
            F.greatest("prediction", F.lit(0.0)), F.lit(max_share)
        )

    predictions = holdout_df.select(
        "trip_id", payment, tip.alias("recorded_tip"), predicted.alias("predicted_tip")
    )
    eval_df = predictions.filter(
        (payment == codes.CARD) & is_finite(F.col("recorded_tip"))
    )
    score = score_holdout(
        "card_tip", eval_df, "recorded_tip", "predicted_tip", F.lit(mean or 0.0)
    )
    return Holdout(predictions, score)
