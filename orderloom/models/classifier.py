"""Logistic regression shared by the binary classification models."""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def fit_classifier(
    df: DataFrame, features: Mapping[str, Column], label_col: str, penalty: float = 1e-3
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return the predicted probability as an expression.

    The expression works on any DataFrame with the features' input columns. Null features are imputed with 0, so the
    probability is never null. It defaults to 0.5 if the training set is empty.
    """
    feature_cols = [
        F.zeroifnull(feature.cast("double")) for feature in features.values()
    ]
    training_df = df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    if training_df.isEmpty():
        return F.lit(0.5)
    model = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-4).fit(training_df)
    weights = model.coefficients.toArray().tolist()
    log.info("Weights for %s: %s", label_col, dict(zip(features, weights, strict=True)))
    margin = sum(
        (weight * value for weight, value in zip(weights, feature_cols, strict=True)),
        F.lit(model.intercept),
    )
    return 1 / (1 + F.exp(-margin))
