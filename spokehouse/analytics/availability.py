"""Station departures, arrivals and availability by bike type."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of, interval
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import lookup_join, date_range_join
from spokehouse.plans.silver import Silver, Source, load_silver
from spokehouse.sources.scratch import materialize

STOCK_KEYS = ["station_id", "bike_type"]


def station_bike_type_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Count departures and arrivals per station and bike type, with station and city shares of departures.

    A trip is counted once for each distinct type of its bike. Trips with unknown bikes are excluded.
    """
    silver = load_silver(spark, source)
    endpoints = F.posexplode(F.array("station_start_id", "station_end_id")).alias(
        "arrives", "station_id"
    )
    traffic = (
        _with_bike_types(silver.trips, silver, silver.trip_profile)
        .select("bike_type", endpoints)
        .groupBy(*STOCK_KEYS)
        .agg(
            F.sum(1 - F.col("arrives")).alias("departures"),
            F.sum("arrives").alias("arrivals"),
        )
    )

    def sum_departures_by(*partition_cols: str) -> Column:
        return F.sum("departures").over(Window.partitionBy(*partition_cols))

    return silver.stations.join(traffic, "station_id").select(
        "city_id",
        "station_name",
        "bike_type",
        "station_id",
        "departures",
        "arrivals",
        F.try_divide("departures", sum_departures_by("city_id", "station_name")).alias(
            "station_share"
        ),
        F.try_divide(
            sum_departures_by("city_id", "bike_type"), sum_departures_by("city_id")
        ).alias("city_share"),
    )


def station_bike_availability(spark: SparkSession, source: Source) -> DataFrame:
    """Count bikes available at midnight and that day's departures, per station and bike type.

    A bike is located at the end station of its most recently started trip, however old, and is unavailable during it.
    Only dates with at least one trip start are included. Each location interval is modelled as two stock deltas
    rather than one row per day.
    """
    silver = load_silver(spark, source)
    last_trip = F.max(F.struct("start_time", "end_time", "station_end_id")).alias(
        "last_trip"
    )
    bike_days = materialize(
        silver.trips.groupBy(
            "bike_id", date_of("start_time").alias("activity_date"), "station_start_id"
        ).agg(F.count("*").alias("departures"), last_trip)
    )
    activity_dates = materialize(bike_days.select("activity_date").distinct())
    max_date = activity_dates.select(F.max("activity_date").cast("string")).first()[0]

    availability = date_range_join(
        activity_dates,
        _stock_periods(_bike_location_intervals(bike_days), silver, max_date),
        "activity_date",
        "first",
        "last",
    )
    departures = _with_bike_types(bike_days, silver).withColumnRenamed(
        "station_start_id", "station_id"
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in ("bikes_available", "departures")
    ]
    return (
        union_all([availability, departures.dropna(subset="station_id")])
        .groupBy("activity_date", *STOCK_KEYS)
        .agg(*totals)
    )


def _with_bike_types(
    df: DataFrame, silver: Silver, profile: DataFrame | None = None
) -> DataFrame:
    return lookup_join(
        df,
        silver.bikes.select("bike_id", "bike_type").distinct(),
        ["bike_id"],
        profile=profile,
    )


def _bike_location_intervals(bike_days: DataFrame) -> DataFrame:
    """Return each bike's start-of-day station as ``[since, gone)`` date intervals, open-ended if ``gone`` is null."""
    next_trip_date = F.lead("activity_date").over(
        Window.partitionBy("bike_id").orderBy("activity_date")
    )
    available_from = F.date_add(
        date_of(F.col("last_trip.end_time") - interval(timedelta(microseconds=1))), 1
    )
    return (
        bike_days.groupBy("bike_id", "activity_date")
        .agg(F.max("last_trip").alias("last_trip"))
        .withColumns({"since": available_from, "gone": F.date_add(next_trip_date, 1)})
        .select(
            "bike_id",
            F.col("last_trip.station_end_id").alias("station_id"),
            "since",
            "gone",
        )
        .filter(
            F.col("station_id").isNotNull()
            & ~(F.col("gone") <= F.col("since")).eqNullSafe(True)
        )
    )


def _stock_periods(
    location_intervals: DataFrame, silver: Silver, max_date: str | None
) -> DataFrame:
    """Return the ``[first, last]`` date ranges of constant, positive stock per station and bike type."""
    deltas = F.array(
        *(
            F.struct(F.col(date_col).alias("first"), F.lit(delta).alias("step"))
            for date_col, delta in [("since", 1), ("gone", -1)]
        )
    )
    stock_window = Window.partitionBy(*STOCK_KEYS).orderBy("first")
    period_end = F.least(
        F.date_sub(F.lead("first").over(stock_window), 1), F.lit(max_date).cast("date")
    )
    return (
        _with_bike_types(location_intervals, silver)
        .select(*STOCK_KEYS, F.inline(deltas))
        .dropna(subset="first")
        .groupBy(*STOCK_KEYS, "first")
        .agg(F.sum("step").alias("step"))
        .select(
            *STOCK_KEYS,
            "first",
            period_end.alias("last"),
            F.sum("step").over(stock_window).alias("bikes_available"),
        )
        .filter(F.col("bikes_available") > 0)
    )
