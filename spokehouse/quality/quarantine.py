"""Quarantine the rentals that are silently dropped by cleaning or by the Gold joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.joins import flag_known, lookup_join
from spokehouse.plans.silver import Silver, is_valid_trip, load_silver, with_trip_times
from spokehouse.sources.catalog import Database
from spokehouse.sources.raw import read_raw
from spokehouse.sources.scratch import materialize

QUARANTINE_TABLE = "rental_quarantine"


def rental_quarantine(
    spark: SparkSession, raw_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the raw rentals excluded from Gold, with their rejection reasons, and return the stored table."""
    rentals_df = read_raw(spark, raw_dir, "bike_rentals")
    validated_df = with_rejection_reason(rentals_df, load_silver(spark, raw_dir))
    rejected_df = validated_df.filter(F.col("reason").isNotNull()).select(
        *rentals_df.columns, "reason"
    )
    return (database or Database.scratch(spark)).write(QUARANTINE_TABLE, rejected_df)


def with_rejection_reason(rentals_df: DataFrame, silver: Silver) -> DataFrame:
    """Add parsed timestamps and the first applicable rejection ``reason``, which is null for rentals that reach Gold."""
    stations_df = silver.stations.select(F.col("station_id").alias("start_station_id"))
    riders_df = (
        flag_known(
            silver.users.select("user_id", "sub_id"),
            silver.subscriptions,
            "sub_id",
            "has_plan",
        )
        .groupBy("user_id")
        .agg(F.bool_or("has_plan").alias("has_plan"))
    )
    flagged_df = (
        with_trip_times(rentals_df)
        .transform(flag_known, silver.bikes, "bike_id", "has_bike", profile=rentals_df)
        .transform(
            flag_known,
            stations_df,
            "start_station_id",
            "has_station",
            profile=rentals_df,
        )
        .transform(
            lookup_join, materialize(riders_df), ["user_id"], "left", profile=rentals_df
        )
    )
    reason = (
        F.when(F.col("start_t").isNull() | F.col("end_t").isNull(), "missing_time")
        .when(
            F.col("start_time").isNull() | F.col("end_time").isNull(), "unreadable_time"
        )
        .when(F.col("end_time") <= F.col("start_time"), "not_after_start")
        .when(~is_valid_trip(), "too_short")
        .when(~F.col("has_bike"), "no_bike")
        .when(~F.col("has_station"), "no_station")
        .when(F.col("has_plan").isNull(), "no_user")
        .when(~F.col("has_plan"), "no_subscription")
    )
    return flagged_df.select(
        *rentals_df.columns, "start_time", "end_time", reason.alias("reason")
    )
