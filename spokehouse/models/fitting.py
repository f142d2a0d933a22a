"""Linear models fitted with MLlib and returned as column expressions, so scoring does not need a model object."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import add

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.scratch import materialize

# First day of the default holdout quarter.
DEFAULT_CUTOFF = date(2024, 10, 1)

# A negligible ridge penalty that keeps the fit solvable when a feature is constant.
MIN_REGULARIZATION = 1e-6

# Keeps predicted rates finite for feature values far outside the training range.
MAX_LOG_RATE = 50.0


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble non-null feature columns into an MLlib ``features`` vector."""
    return array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    ).alias("features")


def fit_linear(
    df: DataFrame, features: Sequence[Column], target: Column, weight: Column
) -> Column:
    """Fit weighted least squares in a single pass and return the prediction column. ``df`` must not be empty."""
    train_df = df.select(
        assemble_features(features),
        target.cast("double").alias("label"),
        weight.alias("weight"),
    )
    model = LinearRegression(
        solver="normal", regParam=MIN_REGULARIZATION, weightCol="weight"
    ).fit(train_df)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_poisson(
    df: DataFrame,
    features: Sequence[Column],
    events: Column,
    exposure: Column,
    penalty: float = 1e-3,
) -> Column:
    """Fit a Poisson regression and return the expected ``events`` per unit of ``exposure``.

    Only rows with positive exposure are used, and the rate is 0 if there are no events. Regularisation is
    stronger when few rows have events, shrinking predictions towards the overall rate.
    """
    train_df = materialize(
        df.filter(exposure > 0).select(
            assemble_features(features),
            (events / exposure).alias("label"),
            exposure.alias("weight"),
        )
    )
    positive_count = train_df.filter(F.col("label") > 0).count()
    if not positive_count:
        return F.lit(0.0)
    penalty += 1 / positive_count**2
    model = GeneralizedLinearRegression(
        family="poisson", regParam=penalty, weightCol="weight", tol=1e-3
    ).fit(train_df)
    return F.exp(
        F.least(
            _linear_predictor(features, model.coefficients, model.intercept),
            F.lit(MAX_LOG_RATE),
        )
    )


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: float = 0.01
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true.

    Falls back to the Laplace-smoothed base rate if the training data does not contain both classes.
    """
    positive_count, row_count = df.agg(F.count_if(label), F.count("*")).first()
    if positive_count in (0, row_count):
        return F.lit((positive_count + 1) / (row_count + 2))
    train_df = df.select(
        assemble_features(features), label.cast("double").alias("label")
    )
    model = LogisticRegression(regParam=penalty, tol=1e-4).fit(train_df)
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _linear_predictor(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(coefficient)
        for feature, coefficient in zip(features, coefficients)
    )
    return reduce(add, terms, F.lit(intercept))
