"""Trip duration prediction."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.analytics.trips import ROUTE_KEYS, with_distance_km
from spokehouse.functions.numeric import finite_or_null
from spokehouse.functions.temporal import date_of, is_weekend
from spokehouse.models.behaviour import NIGHT_HOURS, RUSH_HOURS
from spokehouse.models.fitting import DEFAULT_CUTOFF, fit_linear
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.silver import MIN_TRIP_DURATION, Silver, Source, load_silver
from spokehouse.sources.scratch import ScratchDir, materialize

# The Huber loss is linear beyond this log-duration residual, so outliers such as unreturned bikes cannot
# skew a route's estimate. It is minimised with iteratively reweighted least squares (IRLS).
HUBER_THRESHOLD = 0.5
IRLS_ITERATIONS = 2

# Distance features saturate around these scales, which limits the leverage of bad station coordinates.
DISTANCE_SCALES_KM = (1, 5, 50)

CONTEXT_FEATURES = ["is_electric", "is_weekend", "is_rush", "is_night"]

# Trip counts at which the route and rider biases are shrunk to half of their mean residual.
ROUTE_SHRINKAGE_TRIPS = 10
RIDER_SHRINKAGE_TRIPS = 2

# Spelling variants of the electric bike type that remain after normalisation in the Silver layer.
ELECTRIC_TYPE_PATTERN = r"(?iu)[eé]lectrique|e-?bike"


def trip_duration_model(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the duration of each trip on or after ``cutoff``, using only its route and data known at departure.

    A robust regression of log duration on distance, bike type and time gives the baseline. Per-route and
    then per-rider bias corrections are added, shrunk towards zero for groups with few trips.
    The regression is fitted on one weighted row per route and context rather than on individual trips.
    """
    silver = load_silver(spark, source)
    trips = _build_trip_features(silver)
    is_train = date_of("start_time") < F.lit(cutoff)
    min_minutes = F.lit(MIN_TRIP_DURATION.total_seconds() / 60)

    def join_bias(df: DataFrame, bias_df: DataFrame) -> DataFrame:
        return lookup_join(
            df, bias_df, bias_df.columns[:-1], "left", profile=silver.trip_profile
        )

    def select_predictions(df: DataFrame, minutes: Column) -> DataFrame:
        return df.select(
            "id", "start_time", "duration_minutes", minutes.alias("predicted_minutes")
        )

    with ScratchDir(spark) as scratch:
        target = F.log("duration_minutes").alias("target")
        train_df = scratch.store(
            trips.filter(is_train).select(
                *ROUTE_KEYS, "distance_km", *CONTEXT_FEATURES, "user_id", target
            )
        )
        if train_df.isEmpty():
            return select_predictions(trips, min_minutes)
        weighted_df = train_df.withColumn("weight", F.lit(1.0))
        for _ in range(1 + IRLS_ITERATIONS):
            agg_df = scratch.store(_aggregate_training_rows(weighted_df))
            prediction = fit_linear(
                agg_df, _feature_columns(), F.col("target"), F.col("weight")
            )
            route_bias = _estimate_group_bias(
                agg_df, ROUTE_KEYS, prediction, ROUTE_SHRINKAGE_TRIPS, "route_error"
            )
            prediction += F.zeroifnull("route_error")
            huber_weight = HUBER_THRESHOLD / F.greatest(
                F.abs(F.col("target") - prediction), F.lit(HUBER_THRESHOLD)
            )
            weighted_df = join_bias(train_df, route_bias).withColumn(
                "weight", huber_weight
            )
        rider_bias = _estimate_group_bias(
            weighted_df, ["user_id"], prediction, RIDER_SHRINKAGE_TRIPS, "rider_error"
        )
    test_df = join_bias(join_bias(trips.filter(~is_train), route_bias), rider_bias)
    return select_predictions(
        test_df,
        F.greatest(F.exp(prediction + F.zeroifnull("rider_error")), min_minutes),
    )


def _aggregate_training_rows(weighted_df: DataFrame) -> DataFrame:
    weighted_mean = F.sum(F.col("target") * F.col("weight")) / F.sum("weight")
    return weighted_df.groupBy(*ROUTE_KEYS, "distance_km", *CONTEXT_FEATURES).agg(
        weighted_mean.alias("target"), F.sum("weight").alias("weight")
    )


def _estimate_group_bias(
    df: DataFrame, keys: list[str], prediction: Column, shrinkage: int, out_col: str
) -> DataFrame:
    bias = F.sum((F.col("target") - prediction) * F.col("weight")) / (
        F.sum("weight") + shrinkage
    )
    return materialize(df.groupBy(*keys).agg(bias.alias(out_col)))


def _build_trip_features(silver: Silver) -> DataFrame:
    is_electric = F.bool_or(F.col("bike_type").rlike(ELECTRIC_TYPE_PATTERN))
    bikes = silver.bikes.groupBy("bike_id").agg(is_electric.alias("is_electric"))
    trips = with_distance_km(silver.trips, silver)
    hour = F.hour("start_time")
    return lookup_join(
        trips, bikes, ["bike_id"], "left", profile=silver.trip_profile
    ).withColumns(
        {
            "is_electric": F.col("is_electric").eqNullSafe(True),
            "is_weekend": is_weekend("start_time"),
            "is_rush": hour.isin(*RUSH_HOURS),
            "is_night": hour.isin(*NIGHT_HOURS),
        }
    )


def _feature_columns() -> list[Column]:
    distance = F.zeroifnull(finite_or_null(F.col("distance_km")))
    distance_features = [distance / (distance + scale) for scale in DISTANCE_SCALES_KM]
    is_round_trip = (F.col(ROUTE_KEYS[0]) == F.col(ROUTE_KEYS[1])).eqNullSafe(True)
    return [
        *distance_features,
        F.col("distance_km").isNull(),
        is_round_trip,
        *map(F.col, CONTEXT_FEATURES),
    ]
