"""Logistic regression that returns the fitted model as a column expression."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Spark combines partial sums in nondeterministic order. Rounding the coefficients keeps scores reproducible.
_COEFFICIENT_DECIMALS = 5


def fit_logistic_regression(
    train_df: DataFrame, features: Mapping[str, str], label_col: str
) -> Column:
    """Fit on ``train_df`` and return an expression for the probability of ``label_col``, given the same columns.

    ``features`` maps names to SQL expressions, with nulls treated as 0. The fitted coefficients are logged.
    Unless the training data contains both classes, every row gets the smoothed base rate.
    """
    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    feature_columns = [
        F.expr(f"coalesce(double({expr}), 0)") for expr in features.values()
    ]
    assembled_df = train_df.select(
        array_to_vector(F.array(*feature_columns)).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / num_rows).fit(assembled_df)
    intercept, *weights = (
        round(float(weight), _COEFFICIENT_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    log.info(
        "learned %s from %d examples: %s",
        label_col,
        num_rows,
        dict(zip(features, weights)),
    )
    log_odds = sum(
        (feature * weight for feature, weight in zip(feature_columns, weights)),
        F.lit(intercept),
    )
    return 1 / (1 + F.exp(-log_odds))
