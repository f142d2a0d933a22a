"""Approximate metrics with stated error bounds, for cases where sketches are much cheaper than exact aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.analytics.trips import city_trips, route_counts
from spokehouse.functions.temporal import date_of, month_of
from spokehouse.plans.silver import Silver, Source, load_silver
from spokehouse.plans.star import get_weighted_trips
from spokehouse.sources.catalog import Database
from spokehouse.sources.scratch import materialize

RIDER_SKETCH_TABLE = "daily_rider_sketches"

# A sketch keeps the 2^14 smallest hashes: exact up to that many riders, with 0.8% standard error beyond.
SKETCH_LG_ENTRIES = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000
PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def approx_unique_riders(
    spark: SparkSession, source: Source, database: Database | None = None
) -> DataFrame:
    """Write one sketch per city and day, then merge them to estimate distinct riders by month, city and overall."""
    sketches = daily_rider_sketches(load_silver(spark, source))
    return riders_from_sketches(
        (database or Database.scratch(spark)).write(RIDER_SKETCH_TABLE, sketches)
    )


def daily_rider_sketches(silver: Silver) -> DataFrame:
    """Return the trip count and a Theta sketch of riders per city and day.

    Unlike HyperLogLog, a Theta sketch gives an estimate that is independent of row order.
    """
    return (
        get_weighted_trips(silver, ["city_name"])
        .groupBy("city_name", date_of("start_time").alias("rental_date"))
        .agg(
            F.sum("copies").alias("trips"),
            F.theta_sketch_agg("user_id", SKETCH_LG_ENTRIES).alias("riders"),
        )
    )


def riders_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches per month, per city and in total. Filter the input first for a custom date range."""
    grain = F.when(F.grouping("city_name") == 1, "total").when(
        F.grouping("rental_month") == 1, "city"
    )
    return (
        sketches.withColumn("rental_month", month_of("rental_date"))
        .rollup("city_name", "rental_month")
        .agg(
            grain.otherwise("month").alias("grain"),
            F.sum("trips").alias("trips"),
            F.theta_sketch_estimate(
                F.theta_union_agg("riders", SKETCH_LG_ENTRIES)
            ).alias("approx_riders"),
        )
        .select("grain", "city_name", "rental_month", "trips", "approx_riders")
    )


def approx_duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate duration percentiles per city and month, which are robust to outliers such as forgotten bikes."""
    estimates = F.percentile_approx(
        "duration_minutes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        city_trips(load_silver(spark, source))
        .groupBy("city_id", month_of("start_time").alias("rental_month"))
        .agg(
            F.count("*").alias("trips"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def approx_frequent_routes(
    spark: SparkSession, source: Source, min_share: float = 0.0005
) -> DataFrame:
    """Return the routes that account for more than ``min_share`` of all trips with a route.

    Despite the name, counts are exact. Route cardinality is low relative to trips, so each task's partial
    aggregates are about as small as a sketch would be, and no single task has to merge them all.
    """
    routes = materialize(route_counts(load_silver(spark, source)))
    total_trips = routes.select(F.sum("trips")).scalar()
    return routes.filter(F.col("trips") > min_share * total_trips).withColumnRenamed(
        "trips", "approx_trips"
    )
