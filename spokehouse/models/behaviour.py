"""Rider segmentation and churn prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of, is_weekend
from spokehouse.models.fitting import DEFAULT_CUTOFF, assemble_features, fit_logistic
from spokehouse.plans.silver import Source, load_silver
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize

RUSH_HOURS = (7, 8, 17, 18)
NIGHT_HOURS = (21, 22, 23, 0, 1, 2, 3, 4)
LONG_TRIP_MINUTES = 20

# K-means converges to a local optimum, so run it with several seeds and keep the lowest-cost model.
KMEANS_SEEDS = (1, 2, 3)


def rider_segments(
    spark: SparkSession, source: Source, segments: int = 4, min_trips: int = 10
) -> DataFrame:
    """Cluster regular riders into segments by their shares of weekend, rush-hour, night and long trips.

    Segment ids follow the sorted centroids, so segment 0 has the lowest weekend share.
    """
    hour = F.hour("start_time")
    flags = {
        "weekend_share": is_weekend("start_time"),
        "rush_share": hour.isin(*RUSH_HOURS),
        "night_share": hour.isin(*NIGHT_HOURS),
        "long_share": F.col("duration_minutes") >= LONG_TRIP_MINUTES,
    }
    riders = materialize(
        load_silver(spark, source)
        .trips.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("trips"),
            *((F.count_if(flag) / F.count("*")).alias(n) for n, flag in flags.items()),
        )
        .filter(F.col("trips") >= min_trips)
        .drop("trips")
    )
    features = [F.col(name) for name in flags]
    distances = _squared_distances(
        features, _fit_cluster_centres(riders, features, segments)
    )
    return riders.withColumn(
        "segment", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def rider_churn_risk(
    spark: SparkSession,
    source: Source,
    cutoff: date = DEFAULT_CUTOFF,
    recent_days: int = 180,
    horizon_days: int = 90,
) -> DataFrame:
    """Predict the probability that each recently active rider takes no trips in the ``horizon_days`` from ``cutoff``.

    The model is trained on a snapshot from one horizon earlier, so its labels are fully observed by the cutoff.
    """
    trips = load_silver(spark, source).trips.filter(F.col("user_id").isNotNull())
    train_cutoff = cutoff - timedelta(days=horizon_days)
    trip_dates = trips.select("user_id", date_of("start_time").alias("day"))
    riders = materialize(
        trip_dates.groupBy("user_id").agg(
            _rider_activity_agg(train_cutoff, recent_days, horizon_days).alias("then"),
            _rider_activity_agg(cutoff, recent_days, horizon_days).alias("now"),
        )
    )

    def get_active_riders(snapshot_col: str) -> DataFrame:
        return riders.select("user_id", f"{snapshot_col}.*").filter(
            F.col("recent_trips") > 0
        )

    recency = F.col("days_silent")
    recent_trips = F.col("recent_trips")
    missed_trips = (
        recency * F.col("all_trips") / (F.col("days_known") - recency + recent_days)
    )
    features = [
        recent_trips,
        F.col("latest_trips"),
        F.col("all_trips"),
        recency,
        F.col("days_known"),
        missed_trips,
    ]
    risk = fit_logistic(
        get_active_riders("then"),
        [F.log1p(feature) for feature in features],
        F.col("churned"),
    )
    return get_active_riders("now").select("user_id", "churned", risk.alias("risk"))


def _rider_activity_agg(
    as_of_date: date, recent_days: int, horizon_days: int
) -> Column:
    """Aggregate a rider's activity features before ``as_of_date`` and the churn label for the following horizon."""
    days_ago = F.datediff(F.lit(as_of_date), "day")
    trip_age_days = F.when(days_ago > 0, days_ago)
    return F.struct(
        F.count(trip_age_days).alias("all_trips"),
        F.count_if(trip_age_days <= recent_days).alias("recent_trips"),
        F.count_if(trip_age_days <= recent_days // 4).alias("latest_trips"),
        F.min(trip_age_days).alias("days_silent"),
        F.max(trip_age_days).alias("days_known"),
        (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
    )


def _fit_cluster_centres(
    riders: DataFrame, features: list[Column], k: int
) -> list[list[float]]:
    """Return the sorted cluster centres, or the distinct feature vectors if there are at most ``k`` of them."""
    distinct_points = riders.select(*features).distinct().limit(k + 1).collect()
    if len(distinct_points) <= k:
        return sorted(map(list, distinct_points))
    points = riders.select(assemble_features(features))
    models = run_concurrently(
        riders.sparkSession,
        lambda seed: KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit(points),
        KMEANS_SEEDS,
    )
    best = min(models.values(), key=lambda model: model.summary.trainingCost)
    centres = [
        centre.tolist()
        for centre, size in zip(best.clusterCenters(), best.summary.clusterSizes)
        if size
    ]
    # K-means can produce empty clusters. Reseed each with the point farthest from its nearest centre.
    while len(centres) < k:
        farthest = F.max(
            F.struct(
                F.array_min(_squared_distances(features, centres)),
                F.array(*features).alias("profile"),
            )
        )
        centres.append(riders.select(farthest["profile"]).first()[0])
    return sorted(centres)


def _squared_distances(features: list[Column], centres: list[list[float]]) -> Column:
    distances = [
        sum((feature - value) ** 2 for feature, value in zip(features, centre))
        for centre in centres
    ]
    return F.array(*distances).cast("array<double>")
