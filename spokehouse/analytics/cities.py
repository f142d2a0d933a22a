"""Trip volume and usage patterns by city."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.analytics.trips import city_trips
from spokehouse.functions.temporal import date_of, month_of, time_slot
from spokehouse.operators.cleaning import dedupe_by_key
from spokehouse.operators.ordered import aggregate_running_sum_by_chunk
from spokehouse.plans.silver import Source, load_silver
from spokehouse.plans.star import weighted_minutes, get_weighted_trips


def city_riding_habits(spark: SparkSession, source: Source) -> DataFrame:
    """Return each city's trips by ISO weekday (Monday is 1) and hour, with their share of the city's trips."""
    weekday = F.weekday(date_of("start_time")) + 1
    return (
        city_trips(load_silver(spark, source))
        .groupBy(
            "city_id",
            weekday.alias("iso_weekday"),
            F.hour("start_time").alias("start_hour"),
        )
        .agg(
            F.count("*").alias("trips"), F.avg("duration_minutes").alias("mean_minutes")
        )
        .withColumn(
            "city_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy("city_id")),
        )
    )


def city_peak_bikes_in_use(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent trips per city and day, and the time the peak was first reached.

    Concurrency is measured at each departure. A trip is active over ``[start_time, end_time)``, even across midnight.
    """
    events = [
        F.struct(F.col(time_col).alias("time"), F.lit(delta).alias("step"))
        for time_col, delta in (("start_time", 1), ("end_time", -1))
    ]
    deltas = (
        city_trips(load_silver(spark, source))
        .select("city_id", F.inline(F.array(*events)))
        .groupBy("city_id", "time", "step")
        .agg(F.sum("step").alias("change"))
    )
    peak_sort_key = F.when(
        F.col("step") > 0, F.struct((-F.col("balance")).alias("negated"), "time")
    )
    hourly_stats = aggregate_running_sum_by_chunk(
        deltas,
        F.col("change"),
        [F.min(peak_sort_key).alias("peak")],
        keys=["city_id"],
        order_by=["time", "step"],
        chunk=time_slot(F.col("time"), timedelta(hours=1)),
    )
    hourly_peaks = hourly_stats.filter(F.col("peak").isNotNull()).select(
        "city_id",
        date_of("peak.time").alias("rental_date"),
        (F.col("opening") - F.col("peak.negated")).alias("peak_trips"),
        F.col("peak.time").alias("peak_time"),
    )
    return dedupe_by_key(
        hourly_peaks, ["city_id", "rental_date"], [F.desc("peak_trips"), "peak_time"]
    )


def regional_activity_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up trips, mean duration and exact distinct riders at each ``grain``: month, city, region and total.

    Trips are pre-aggregated by rider, city and month before the rollup expands them for each grain.
    """
    silver = load_silver(spark, source)
    rollup_cols = ["region", "city_name", "rental_month"]
    grain = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("city_name") == 1, "region")
        .when(F.grouping("rental_month") == 1, "city")
        .otherwise("month")
    )
    return (
        get_weighted_trips(silver, ["region", "city_name"])
        .withColumn("rental_month", month_of("start_time"))
        .groupBy(*rollup_cols, "user_id")
        .agg(F.sum("copies").alias("trips"), weighted_minutes().alias("minutes"))
        .rollup(*rollup_cols)
        .agg(
            grain.alias("grain"),
            F.sum("trips").alias("trips"),
            (F.sum("minutes") / F.sum("trips")).alias("mean_minutes"),
            F.count_distinct("user_id").alias("riders"),
        )
        .select("grain", *rollup_cols, "trips", "mean_minutes", "riders")
    )
