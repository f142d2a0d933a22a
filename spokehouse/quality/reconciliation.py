"""Reconcile Gold totals with raw row counts and measure the trips lost to source data quality issues."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.analytics.trips import city_trips
from spokehouse.functions.temporal import date_of, slot_start, time_slot
from spokehouse.operators.frames import count_by_group, union_all
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.loads import gold_daily_activity
from spokehouse.plans.silver import Source, is_valid_trip, load_silver
from spokehouse.plans.star import get_matched_trips
from spokehouse.quality.quarantine import with_rejection_reason
from spokehouse.sources.raw import read_raw


def gold_reconciliation(
    spark: SparkSession, raw_dir: str, gold: DataFrame | None = None
) -> DataFrame:
    """Reconcile a stored Gold table's ``total_rentals`` with daily raw rental counts to validate a load.

    The expected total is ``raw_rows - invalid - unmatched - without_id + inflated``, where ``inflated`` counts the
    join fan-out from duplicate dimension keys. ``unexplained`` is the actual minus the expected total and must be 0.
    Rentals with an unparseable start time have a null date. If ``gold`` is omitted, a trial load is stored and checked.
    """
    silver = load_silver(spark, raw_dir)
    rental_date = date_of("start_time").alias("rental_date")
    is_accepted = F.col("reason").isNull()
    raw_counts_df = (
        with_rejection_reason(read_raw(spark, raw_dir, "bike_rentals"), silver)
        .groupBy(rental_date)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(~is_valid_trip()).alias("invalid"),
            F.count_if(is_valid_trip() & ~is_accepted).alias("unmatched"),
            F.count_if(is_accepted & F.col("rental_id").isNull()).alias("without_id"),
        )
    )
    matched_trips_df = get_matched_trips(silver).filter(F.col("id").isNotNull())
    gold_df = gold_daily_activity(spark, silver) if gold is None else gold
    counts_df = union_all(
        [
            raw_counts_df,
            matched_trips_df.select(
                rental_date, (F.col("copies") - 1).alias("inflated")
            ),
            gold_df.select("rental_date", F.col("total_rentals").alias("gold_rentals")),
        ]
    )
    daily_df = counts_df.groupBy("rental_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    )
    return daily_df.withColumn(
        "unexplained",
        F.expr(
            "gold_rentals - (raw_rows - invalid - unmatched - without_id + inflated)"
        ),
    )


def station_id_aliases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Map each station id dropped during cleaning to the retained id with the same name and city.

    Rentals still reference the dropped ids, so ``lost_trips`` is an upper bound on the trips remapping would add to Gold.
    """
    silver = load_silver(spark, raw_dir)
    natural_key = ["station_name", "city_id"]
    raw_stations_df = (
        read_raw(spark, raw_dir, "bike_stations")
        .select("station_id", *natural_key)
        .dropna()
        .distinct()
    )
    dropped_df = lookup_join(
        raw_stations_df,
        silver.stations.select("station_id").distinct(),
        ["station_id"],
        "left_anti",
    )
    departures_df = count_by_group(silver.trips, ["station_start_id"]).toDF(
        "station_id", "lost_trips"
    )
    return (
        lookup_join(
            dropped_df,
            silver.stations.select(
                *natural_key, F.col("station_id").alias("kept_station_id")
            ),
            natural_key,
        )
        .join(departures_df, "station_id", "left")
        .select(
            "station_id",
            "kept_station_id",
            *natural_key,
            F.zeroifnull("lost_trips").alias("lost_trips"),
        )
    )


def forecast_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """List the gaps in each city's hourly forecasts, with the number of trips they exclude from weather analyses.

    Each city is checked from the hour of its first trip to the hour of its last. A city with no forecasts has one gap.
    """
    silver = load_silver(spark, source)
    slot_width = timedelta(hours=1)
    trips_df = city_trips(silver).select(
        "city_id",
        time_slot(F.col("start_time"), slot_width).alias("hour"),
        F.lit(1).alias("trip"),
    )
    forecasts_df = silver.weather.select(
        "city_id", time_slot(F.col("date_time"), slot_width).alias("hour")
    )
    hourly_df = (
        union_all([trips_df, forecasts_df])
        .groupBy("city_id", "hour")
        .agg(
            F.count("trip").alias("trips"),
            F.bool_or(F.col("trip").isNull()).alias("is_forecast"),
        )
    )

    # Group each forecast hour with the hours up to the next forecast. Hours before the first one form their own group.
    city_window = Window.partitionBy("city_id")
    forecast_hour = F.when(F.col("is_forecast"), F.col("hour"))
    trip_hour = F.when(F.col("trips") > 0, F.col("hour"))
    lookahead_window = city_window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    gap_start = F.greatest(
        F.max(forecast_hour).over(city_window.orderBy("hour")) + 1,
        F.min(trip_hour).over(city_window),
    )
    gap_end = F.least(
        F.min(forecast_hour).over(lookahead_window) - 1,
        F.max(trip_hour).over(city_window),
    )
    return (
        hourly_df.withColumns(
            {
                "first": gap_start,
                "last": gap_end,
                "has_trips": F.max("trips").over(city_window) > 0,
            }
        )
        .filter(F.col("has_trips") & (F.col("first") <= F.col("last")))
        .groupBy("city_id", "first", "last")
        .agg(
            F.sum(F.when(F.col("is_forecast"), 0).otherwise(F.col("trips"))).alias(
                "trips_missed"
            )
        )
        .select(
            "city_id",
            slot_start(F.col("first"), slot_width).alias("first_hour"),
            slot_start(F.col("last"), slot_width).alias("last_hour"),
            (F.col("last") - F.col("first") + 1).alias("missing_hours"),
            "trips_missed",
        )
    )
