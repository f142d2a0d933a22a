"""Traffic at and between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.analytics.trips import ROUTE_KEYS, with_distance_km
from spokehouse.functions.temporal import date_of
from spokehouse.operators.ordered import aggregate_running_sum_by_chunk, exact_median
from spokehouse.plans.silver import Silver, Source, load_silver


def station_use_against_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Return each station's departures, arrivals and movements per dock, ranked by departures within its city."""
    silver = load_silver(spark, source)
    traffic = _count_movements(silver, ["station_id"])
    total_movements = F.col("departures") + F.col("arrivals")
    return (
        silver.stations.join(traffic, "station_id", "left")
        .fillna(0, ["departures", "arrivals"])
        .select(
            "city_id",
            "station_name",
            "station_id",
            "capacity",
            "departures",
            "arrivals",
            F.when(F.col("capacity") > 0, total_movements / F.col("capacity")).alias(
                "moves_per_dock"
            ),
            F.rank()
            .over(Window.partitionBy("city_id").orderBy(F.desc("departures")))
            .alias("city_rank"),
        )
    )


def station_flows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the origin-destination matrix, with trips, exact median duration and distance per route."""
    silver = load_silver(spark, source)
    routes = exact_median(silver.trips, ROUTE_KEYS, "duration_minutes").toDF(
        *ROUTE_KEYS, "trips", "median_minutes"
    )
    return with_distance_km(routes, silver)


def station_daily_imbalance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the bikes and free docks that each station needed at midnight to serve that day's trips.

    These are the largest deficit and surplus in the running sum of arrivals minus departures. Movements
    with the same timestamp are netted together.
    """
    station_day_keys = ["station_id", "activity_date"]
    movement_counts = _count_movements(
        load_silver(spark, source), ["station_id", "time"]
    )
    totals = [F.sum(name).alias(name) for name in ("departures", "arrivals")]
    hourly_stats = aggregate_running_sum_by_chunk(
        movement_counts.withColumn("activity_date", date_of("time")),
        F.col("arrivals") - F.col("departures"),
        [*totals, F.min("balance").alias("lowest"), F.max("balance").alias("highest")],
        keys=station_day_keys,
        order_by=["time"],
        chunk=F.hour("time"),
    )
    return hourly_stats.groupBy(*station_day_keys).agg(
        *totals,
        F.greatest(-F.min(F.col("opening") + F.col("lowest")), F.lit(0)).alias(
            "bikes_needed"
        ),
        F.greatest(F.max(F.col("opening") + F.col("highest")), F.lit(0)).alias(
            "docks_needed"
        ),
    )


def _count_movements(silver: Silver, keys: list[str]) -> DataFrame:
    """Count departures and arrivals by ``station_id`` and optionally ``time``, in one scan of the trips."""
    endpoints = [
        ("station_start_id", "start_time", False),
        ("station_end_id", "end_time", True),
    ]
    movements = [
        F.struct(
            F.col(station_col).alias("station_id"),
            F.col(time_col).alias("time"),
            F.lit(is_arrival).alias("arrives"),
        )
        for station_col, time_col, is_arrival in endpoints
    ]
    return (
        silver.trips.select(F.inline(F.array(*movements)))
        .filter(F.col("station_id").isNotNull())
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
    )
