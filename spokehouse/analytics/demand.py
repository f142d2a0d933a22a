"""Demand drivers: weather, campaigns and market trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.analytics.trips import city_trips, daily_history, trip_history
from spokehouse.functions.numeric import floor_to_multiple, is_finite
from spokehouse.functions.temporal import date_of, is_weekend, month_of, time_slot
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import date_range_join
from spokehouse.plans.silver import Silver, Source, load_silver

CAMPAIGN_DATES = ["start_date", "end_date"]


def city_daily_demand(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily trip counts and weather averages per city, for every day with trips or a forecast."""
    silver = load_silver(spark, source)
    trips = city_trips(silver).select(
        "city_id", date_of("start_time").alias("rental_date"), F.lit(1).alias("trip")
    )
    forecasts = _valid_forecasts(silver).withColumn("rental_date", date_of("date_time"))
    daily_demand = (
        union_all([trips, forecasts])
        .groupBy("city_id", "rental_date")
        .agg(
            F.count("trip").alias("trips"),
            F.avg("temperature_celsius").alias("mean_temperature"),
            F.avg("precipitation_mm").alias("mean_precipitation"),
            is_weekend("rental_date").alias("is_weekend"),
        )
    )
    return (
        date_range_join(
            daily_demand,
            _campaign_periods(silver),
            "rental_date",
            *CAMPAIGN_DATES,
            how="left",
        )
        .groupBy(*daily_demand.columns)
        .agg((F.count("start_date") > 0).alias("in_campaign"))
    )


def weather_impact(
    spark: SparkSession, source: Source, band_celsius: int = 5
) -> DataFrame:
    """Return each city's trips per hour and mean trip duration, by temperature band and rain.

    An hour with multiple forecasts is counted once, using the maximum values. Hours without trips are
    included; trips in hours without a forecast are excluded.
    """
    silver = load_silver(spark, source)
    one_hour = timedelta(hours=1)
    forecasts = _valid_forecasts(silver).withColumn(
        "hour", time_slot(F.col("date_time"), one_hour)
    )
    trips = city_trips(silver).select(
        "city_id",
        time_slot(F.col("start_time"), one_hour).alias("hour"),
        "duration_minutes",
    )
    return (
        union_all([forecasts, trips])
        .groupBy("city_id", "hour")
        .agg(
            floor_to_multiple(F.max("temperature_celsius"), band_celsius).alias(
                "temperature_band"
            ),
            (F.max("precipitation_mm") > 0).alias("rainy"),
            F.count("duration_minutes").alias("trips"),
            F.sum("duration_minutes").alias("minutes"),
        )
        .filter(F.col("rainy").isNotNull())
        .groupBy("city_id", "temperature_band", "rainy")
        .agg(
            F.count("*").alias("hours"),
            F.sum("trips").alias("trips"),
            F.avg("trips").alias("trips_per_hour"),
            F.try_divide(F.sum("minutes"), F.sum("trips")).alias("mean_minutes"),
        )
    )


def campaign_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Compare trips during each campaign with an equal-length baseline period immediately before it.

    Metrics are null if a campaign's end date is missing or precedes its start date.
    """
    silver = load_silver(spark, source)
    duration_days = F.datediff("end_date", "start_date") + 1
    periods = _campaign_periods(silver).withColumn(
        "baseline_start", F.date_sub("start_date", duration_days)
    )
    in_campaign = F.col("day") >= F.col("start_date")
    trip_counts = (
        date_range_join(
            daily_history(silver), periods, "day", "baseline_start", "end_date"
        )
        .groupBy(*CAMPAIGN_DATES)
        .agg(
            F.sum(F.when(in_campaign, F.col("trips"))).alias("trips_during"),
            F.sum(F.when(~in_campaign, F.col("trips"))).alias("trips_before"),
        )
    )
    metrics = [
        F.when(duration_days > 0, F.zeroifnull(name)).alias(name)
        for name in ("trips_during", "trips_before")
    ]
    incremental_trips = F.col("trips_during") - F.col("trips_before")
    return (
        silver.campaigns.join(trip_counts, CAMPAIGN_DATES, "left")
        .select("campaign_id", *CAMPAIGN_DATES, "budget_eur", *metrics)
        .withColumn("uplift_pct", F.try_divide(100 * incremental_trips, "trips_before"))
        .withColumn(
            "cost_per_extra_trip",
            F.when(
                incremental_trips > 0,
                F.col("budget_eur").cast("double") / incremental_trips,
            ),
        )
    )


def year_over_year_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly metrics and year-over-year growth across current and archived trips."""
    prior_year_window = (
        Window.partitionBy(F.month("rental_month"))
        .orderBy(F.year("rental_month"))
        .rangeBetween(-1, -1)
    )
    return (
        trip_history(load_silver(spark, source))
        .groupBy(month_of("start_time").alias("rental_month"))
        .agg(
            F.count("*").alias("trips"),
            F.count_distinct("bike_id").alias("bikes_used"),
            F.avg("duration_minutes").alias("mean_minutes"),
        )
        .withColumn("prior_year_trips", F.max("trips").over(prior_year_window))
        .withColumn(
            "growth_pct",
            100
            * (F.col("trips") - F.col("prior_year_trips"))
            / F.col("prior_year_trips"),
        )
    )


def _valid_forecasts(silver: Silver) -> DataFrame:
    has_finite_values = is_finite(F.col("temperature_celsius")) & is_finite(
        F.col("precipitation_mm")
    )
    return silver.weather.filter(F.col("city_id").isNotNull() & has_finite_values)


def _campaign_periods(silver: Silver) -> DataFrame:
    return (
        silver.campaigns.select(*CAMPAIGN_DATES)
        .filter(F.col("start_date") <= F.col("end_date"))
        .distinct()
    )
