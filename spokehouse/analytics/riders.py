"""Rider analytics: subscriptions, age groups, retention and devices."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.analytics.trips import trip_history
from spokehouse.functions.temporal import completed_years, date_of, month_of
from spokehouse.operators.frames import count_by_group
from spokehouse.operators.joins import asof_join, lookup_join
from spokehouse.plans.silver import Source, load_silver
from spokehouse.plans.star import weighted_minutes, get_weighted_trips

# Attribution window: the maximum time from a login to the start of a trip attributed to it.
LOGIN_TO_TRIP_WINDOW = timedelta(minutes=15)


def subscription_popularity(spark: SparkSession, source: Source) -> DataFrame:
    """Count subscribers, subscribers who ride, and trips per subscription type. Unsold types have zero counts."""
    silver = load_silver(spark, source)
    plans = silver.subscriptions.select("sub_id", "sub_type").distinct()
    subscribers = (
        lookup_join(silver.users, plans, ["sub_id"])
        .select("user_id", "sub_type")
        .distinct()
        .join(count_by_group(silver.trips, ["user_id"], "trips"), "user_id", "left")
    )
    return (
        subscribers.unionByName(plans.select("sub_type"), allowMissingColumns=True)
        .groupBy("sub_type")
        .agg(
            F.count("user_id").alias("holders"),
            F.count("trips").alias("riding_holders"),
            F.zeroifnull(F.sum("trips")).alias("trips"),
        )
        .withColumn(
            "holder_share",
            F.try_divide("holders", F.sum("holders").over(Window.partitionBy())),
        )
    )


def subscriptions_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Rank subscription types by rider count within each city and region, with the level given by ``grain``.

    Accounts have no address, so riders are counted wherever they start a trip. Each trip is counted once per group.
    """
    silver = load_silver(spark, source)
    area_cols = ["grain", "region", "city_name"]
    grain = F.explode(F.lit(["city", "region"])).alias("grain")
    areas = (
        silver.stations.join(silver.cities, "city_id")
        .select(
            F.col("station_id").alias("station_start_id"), grain, "region", "city_name"
        )
        .withColumn("city_name", F.when(F.col("grain") == "city", F.col("city_name")))
        .distinct()
    )
    plans = silver.subscriptions.select("sub_id", "sub_type").distinct()
    subscribers = (
        lookup_join(silver.users, plans, ["sub_id"])
        .select("user_id", "sub_type")
        .distinct()
    )
    trip_counts = count_by_group(
        silver.trips, ["station_start_id", "user_id"], "trips"
    ).join(subscribers, "user_id")
    area_window = Window.partitionBy(*area_cols)
    return (
        lookup_join(
            trip_counts, areas, ["station_start_id"], profile=silver.trip_profile
        )
        .groupBy(*area_cols, "sub_type")
        .agg(F.sum("trips").alias("trips"), F.count_distinct("user_id").alias("riders"))
        .withColumn("rider_share", F.col("riders") / F.sum("riders").over(area_window))
        .withColumn(
            "popularity_rank", F.rank().over(area_window.orderBy(F.desc("riders")))
        )
    )


def rider_age_preferences(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate trips by the rider's 10-year age band on the trip date, subscription type and bike type.

    The band is null for riders whose birthdate is missing or after the trip.
    """
    silver = load_silver(spark, source)
    age = completed_years(F.col("birthdate"), date_of("start_time"))
    return (
        get_weighted_trips(silver, ["birthdate", "subscription_type", "bike_type"])
        .groupBy(
            (F.floor(age / 10) * 10).cast("int").alias("age_band"),
            "subscription_type",
            "bike_type",
        )
        .agg(
            F.sum("copies").alias("trips"),
            F.count_distinct("user_id").alias("riders"),
            (weighted_minutes() / F.sum("copies")).alias("mean_minutes"),
        )
        .withColumn(
            "band_share",
            F.col("trips") / F.sum("trips").over(Window.partitionBy("age_band")),
        )
    )


def rider_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active riders and retention per first-registration cohort, from the cohort month onwards."""
    silver = load_silver(spark, source)
    cohorts = (
        silver.users.groupBy("user_id")
        .agg(month_of(F.min("registration_date")).alias("cohort_month"))
        .filter(F.col("cohort_month").isNotNull())
    )
    return (
        trip_history(silver)
        .select("user_id", month_of("start_time").alias("month"))
        .distinct()
        .join(cohorts, "user_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy(
            "cohort_month",
            F.round(F.months_between("month", "cohort_month"))
            .cast("int")
            .alias("months_since"),
        )
        .agg(F.count("*").alias("active_riders"))
        .join(count_by_group(cohorts, ["cohort_month"], "cohort_size"), "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_riders")
        .withColumn("retention", F.col("active_riders") / F.col("cohort_size"))
    )


def device_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly session metrics by device type. Negative session durations are excluded from the mean."""
    seconds = F.col("duration_seconds")
    return (
        load_silver(spark, source)
        .sessions.groupBy(month_of("start_time").alias("session_month"), "device_type")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_id").alias("unique_users"),
            F.avg(F.when(seconds >= 0, seconds)).alias("mean_seconds"),
        )
        .withColumn(
            "month_share",
            F.col("sessions")
            / F.sum("sessions").over(Window.partitionBy("session_month")),
        )
    )


def trip_device_attribution(
    spark: SparkSession, source: Source, within: timedelta = LOGIN_TO_TRIP_WINDOW
) -> DataFrame:
    """As-of join each trip to the rider's latest login at most ``within`` before it. Unmatched trips get nulls.

    Ties on login time are broken by highest session ID, then highest device type.
    """
    silver = load_silver(spark, source)
    trips = silver.trips.select("id", "user_id", "start_time")
    logins = silver.sessions.select(
        "user_id", "session_id", "device_type", F.col("start_time").alias("login_time")
    )
    return asof_join(
        trips,
        logins,
        ["user_id"],
        "start_time",
        "login_time",
        within,
        profile=silver.trip_profile,
    )
