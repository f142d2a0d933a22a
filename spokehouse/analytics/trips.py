"""Trip DataFrames shared by several analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import great_circle_km, is_on_earth
from spokehouse.functions.temporal import date_of
from spokehouse.operators.cleaning import dedupe_by_key, require_not_null
from spokehouse.operators.frames import count_by_group
from spokehouse.operators.joins import lookup_join
from spokehouse.plans.silver import Silver

ROUTE_KEYS = ["station_start_id", "station_end_id"]


def city_trips(silver: Silver) -> DataFrame:
    """Join each trip to every distinct ``city_id`` of its start station, dropping unmatched trips."""
    station_cities_df = silver.stations.select(
        F.col("station_id").alias("station_start_id"), "city_id"
    ).distinct()
    return lookup_join(
        silver.trips,
        station_cities_df,
        ["station_start_id"],
        profile=silver.trip_profile,
    )


def trip_history(silver: Silver) -> DataFrame:
    """Union current and archived trips on their common columns."""
    common_columns = [
        "bike_id",
        "user_id",
        "start_time",
        "end_time",
        "duration_minutes",
    ]
    return silver.trips.select(*common_columns).union(
        silver.archived_trips.select(*common_columns)
    )


def daily_history(silver: Silver) -> DataFrame:
    """Count current and archived ``trips`` per ``day``. Days without trips are omitted."""
    return (
        trip_history(silver)
        .groupBy(date_of("start_time").alias("day"))
        .agg(F.count("*").alias("trips"))
    )


def route_counts(silver: Silver) -> DataFrame:
    """Count ``trips`` per (start, end) station pair, excluding null station ids."""
    return count_by_group(
        require_not_null(silver.trips, ROUTE_KEYS), ROUTE_KEYS, "trips"
    )


def station_positions(silver: Silver) -> DataFrame:
    """Deduplicate stations with valid coordinates by id, keeping the lowest latitude, then longitude."""
    valid_df = silver.stations.filter(
        is_on_earth(F.col("latitude"), F.col("longitude"))
    )
    return dedupe_by_key(valid_df, ["station_id"], ["latitude", "longitude"]).select(
        "station_id",
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
    )


def with_distance_km(routes_df: DataFrame, silver: Silver) -> DataFrame:
    """Add the great-circle distance between the start and end stations; null if either lacks valid coordinates."""
    positions_df = station_positions(silver)
    coordinate_columns = ["_start_lat", "_start_lon", "_end_lat", "_end_lon"]
    joined_df = lookup_join(
        routes_df,
        positions_df.toDF(ROUTE_KEYS[0], *coordinate_columns[:2]),
        ROUTE_KEYS[:1],
        "left",
    )
    joined_df = lookup_join(
        joined_df,
        positions_df.toDF(ROUTE_KEYS[1], *coordinate_columns[2:]),
        ROUTE_KEYS[1:],
        "left",
        profile=routes_df,
    )
    return joined_df.select(
        *routes_df.columns,
        great_circle_km(*map(F.col, coordinate_columns)).alias("distance_km"),
    )
