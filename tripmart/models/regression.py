"""Linear regression on numeric and categorical features, and evaluation against a baseline."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

# L2 regularization strength as a pseudo-count of rows. Limits overfitting on rare categories.
_PRIOR_ROWS = 10.0


@dataclass(frozen=True)
class FeatureSpec:
    """Finite numeric features (``numbers``) and integer categorical features (``codes``).

    Each categorical feature declares its maximum code. Codes that are null or outside 1 to that
    maximum share one level, so the model size is fixed and no scan is needed to find the levels.
    """

    numbers: Mapping[str, Column]
    codes: Mapping[str, tuple[Column, int]]

    def prepare(self, df: DataFrame) -> DataFrame:
        levels = []
        for name, (code, max_code) in self.codes.items():
            level = F.when(code.between(1, max_code), code).otherwise(0)
            metadata = {"ml_attr": {"type": "nominal", "num_vals": max_code + 1}}
            levels.append(level.alias(f"{name}_level", metadata=metadata))
        return df.select("*", *levels).withColumns(dict(self.numbers))


@dataclass(frozen=True)
class LinearModel:
    features: FeatureSpec
    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_rows: int, label: Column, features: FeatureSpec
    ) -> LinearModel:
        """Solve the normal equations, aggregated on executors over all ``n_rows`` training rows."""
        one_hot_cols = [f"{name}_indicators" for name in features.codes]
        stages = [
            OneHotEncoder(
                inputCols=[f"{name}_level" for name in features.codes],
                outputCols=one_hot_cols,
                dropLast=False,
            ),
            VectorAssembler(
                inputCols=[*features.numbers, *one_hot_cols], outputCol="features"
            ),
            LinearRegression(
                solver="normal", regParam=_PRIOR_ROWS / n_rows, standardization=False
            ),
        ]
        labelled = features.prepare(train_df).withColumn("label", label)
        return cls(features, Pipeline(stages=stages).fit(labelled))

    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``prediction`` column added."""
        scored = self.pipeline.transform(self.features.prepare(df))
        return scored.select(*df.columns, "prediction")


class HoldoutScore(NamedTuple):
    """Holdout errors of a model and its naive baseline."""

    model: str
    metric: str
    scored_rows: int
    error: float | None
    baseline_error: float | None


class Holdout(NamedTuple):
    predictions: DataFrame
    score: HoldoutScore


def score_holdout(
    model_name: str,
    df: DataFrame,
    actual_col: str,
    predicted_col: str,
    baseline: Column,
    metric: Literal["mae", "rmse"] = "mae",
) -> HoldoutScore:
    """Compute and log the MAE or RMSE of a model and its baseline."""

    def compute_error(prediction: Column) -> Column:
        residual = (prediction - F.col(actual_col)).cast("double")
        return (
            F.avg(F.abs(residual))
            if metric == "mae"
            else F.sqrt(F.avg(residual * residual))
        )

    stats = df.agg(
        F.count("*"), compute_error(F.col(predicted_col)), compute_error(baseline)
    ).first()
    score = HoldoutScore(model_name, metric, *stats)
    logger.info("%s: held-out %s over %d rows is %s, against a baseline of %s", *score)
    return score
