"""Queries for the marketing dashboard's charts, all of which report Gold metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.numeric import quotient_to_hundredths
from spokehouse.functions.temporal import date_of
from spokehouse.operators.frames import preview
from spokehouse.plans.gold import GOLD_KEYS, GoldSource, load_gold
from spokehouse.plans.silver import load_silver
from spokehouse.plans.star import get_weighted_trips


def rentals_per_day(spark: SparkSession, source: GoldSource) -> DataFrame:
    """Return the total rentals per day."""
    return _aggregate_rentals_by(spark, source, "rental_date")


def top_cities(spark: SparkSession, source: GoldSource, k: int = 3) -> DataFrame:
    """Return the ``k`` cities with the most rentals, breaking ties by ascending city name."""
    sort_order = [F.desc("total_rentals"), F.asc_nulls_last("city_name")]
    totals = _aggregate_rentals_by(spark, source, "city_name")
    return (
        totals.orderBy(*sort_order)
        .limit(k)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("city_rank"), "*"
        )
    )


def avg_duration_by_city(spark: SparkSession, source: GoldSource) -> DataFrame:
    """Return the unweighted and rental-weighted means of Gold's average durations for each city."""
    duration_hundredths = F.round(F.col("average_duration_minutes") * 100).cast(
        "decimal(14,0)"
    )
    rentals = F.col("total_rentals")
    return (
        load_gold(spark, source)
        .groupBy("city_name")
        .agg(
            F.sum(rentals).alias("total_rentals"),
            quotient_to_hundredths(
                F.sum(duration_hundredths), F.count("*") * 100
            ).alias("mean_of_averages"),
            quotient_to_hundredths(
                F.sum(duration_hundredths * rentals), F.sum(rentals) * 100
            ).alias("weighted_average"),
        )
    )


def gold_preview(spark: SparkSession, source: GoldSource, n: int = 10) -> DataFrame:
    """Return the first ``n`` Gold rows in key order, as a deterministic check after a build."""
    return preview(load_gold(spark, source), n, GOLD_KEYS)


def _aggregate_rentals_by(
    spark: SparkSession, source: GoldSource, key: str
) -> DataFrame:
    """Sum rentals by one Gold key. If ``source`` is not a prebuilt Gold table, aggregate the trips directly."""
    if isinstance(source, DataFrame):
        return source.groupBy(key).agg(F.sum("total_rentals").alias("total_rentals"))
    trips = get_weighted_trips(load_silver(spark, source), [key]).withColumn(
        "rental_date", date_of("start_time")
    )
    rental_count = F.when(F.col("id").isNotNull(), F.col("copies")).otherwise(0)
    return trips.groupBy(key).agg(F.sum(rental_count).alias("total_rentals"))
