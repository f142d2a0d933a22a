"""Grouped ordinary least squares regression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature is collinear if the preceding features explain all but this fraction of its variance, and constant
# if its variance is this small relative to its squared mean. Both thresholds only absorb floating-point noise.
COLLINEARITY_THRESHOLD = 1e-10
ZERO_VARIANCE_THRESHOLD = 1e-24


def fit_least_squares(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Regress ``target`` on ``features`` with an intercept, per group. Input values must not be null.

    Returns ``row_count``, ``target_mean``, ``intercept``, the array ``slopes`` and ``r_squared``. The
    last three are null if the fit has no unique solution; ``r_squared`` is also null for a constant
    target. One aggregation reduces a group of any size to its covariance matrix, from which the fit is solved.
    """
    variables = [F.col(name).cast("double") for name in (*features, target)]
    n_features = len(features)
    moments = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.array(*map(F.avg, variables)).alias("means"),
        F.array(*(F.covar_pop(x, x) for x in variables)).alias("variances"),
        F.array(
            *(F.array(*(F.covar_pop(x, y) for y in variables)) for x in variables)
        ).alias("matrix"),
    )
    solved_df = reduce(
        lambda acc, i: acc.withColumn("matrix", _gauss_jordan_step(i)),
        range(n_features),
        moments,
    )

    matrix, means = F.col("matrix"), F.col("means")
    slopes = [matrix[i][n_features] for i in range(n_features)]
    return solved_df.select(
        *keys,
        "row_count",
        means[n_features].alias("target_mean"),
        (
            means[n_features]
            - reduce(add, (slope * means[i] for i, slope in enumerate(slopes)))
        ).alias("intercept"),
        F.when(matrix.isNotNull(), F.array(*slopes)).alias("slopes"),
        (
            1
            - F.try_divide(
                matrix[n_features][n_features], F.col("variances")[n_features]
            )
        ).alias("r_squared"),
    )


def _gauss_jordan_step(pivot_index: int) -> Column:
    """Apply one Gauss-Jordan elimination step to ``matrix``; null if the feature is constant or collinear."""
    matrix = F.col("matrix")
    variance = F.col("variances")[pivot_index]
    mean = F.col("means")[pivot_index]
    pivot_row = matrix[pivot_index]
    pivot = pivot_row[pivot_index]

    def reduce_row(row: Column, row_index: Column) -> Column:
        eliminated_row = F.zip_with(
            row, pivot_row, lambda x, y: x - row[pivot_index] * y / pivot
        )
        return F.when(
            row_index == pivot_index, F.transform(row, lambda x: x / pivot)
        ).otherwise(eliminated_row)

    is_valid_pivot = (variance > ZERO_VARIANCE_THRESHOLD * mean * mean) & (
        pivot > COLLINEARITY_THRESHOLD * variance
    )
    return F.when(is_valid_pivot, F.transform(matrix, reduce_row))
