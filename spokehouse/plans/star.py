"""The star schema: trips joined to the bike, start station, city, user and subscription dimensions.

Trips with a null or unmatched key in any of these joins are dropped. Dimension keys are not unique, so
a trip fans out to one row per combination of matching dimension rows. The end station is not joined.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.frames import count_by_group
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.skew import HotKeyProfile, SkewProfile
from spokehouse.plans.silver import Silver, Source, load_silver

ATTRIBUTES = [
    "bike_type",
    "station_name",
    "city_id",
    "city_name",
    "region",
    "birthdate",
    "subscription_type",
]

# Maps each join key to its dimension table, in join order.
Dimensions = Mapping[str, DataFrame]


def enrich_rentals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the wide table for analysts: one row per trip and combination of matching dimension rows."""
    silver = load_silver(spark, source)
    return _join_dimensions(
        silver.trips, _dimensions(silver), silver.hot_trip_keys
    ).select(*silver.trips.columns, *ATTRIBUTES)


def get_weighted_trips(silver: Silver, attributes: Sequence[str]) -> DataFrame:
    """Return trips with the requested ``ATTRIBUTES``, weighted by their wide table row count (``copies``).

    Prefer this to :func:`enrich_rentals` for aggregations. Dimensions are pre-aggregated before the
    join, so rows with the same keys and attributes increase the weight instead of causing fan-out.
    """
    return join_weighted_dimensions(
        silver.trips, aggregate_dimensions(silver, attributes), silver.hot_trip_keys
    )


def get_matched_trips(silver: Silver) -> DataFrame:
    """Return one row per trip that matches every dimension, with its wide table row count as ``copies``."""
    dim_counts = dict(aggregate_dimensions(silver, []))
    for key, parent_key in (("station_start_id", "city_id"), ("user_id", "sub_id")):
        row_count = F.sum(F.col(f"{key}_rows") * F.col(f"{parent_key}_rows")).alias(
            f"{key}_rows"
        )
        dim_counts[key] = (
            lookup_join(dim_counts[key], dim_counts.pop(parent_key), [parent_key])
            .groupBy(key)
            .agg(row_count)
        )
    return join_weighted_dimensions(silver.trips, dim_counts, silver.hot_trip_keys)


def aggregate_dimensions(silver: Silver, attributes: Sequence[str]) -> Dimensions:
    """Group each dimension by its join keys and the requested attributes, and count the rows per group."""
    dimensions = _dimensions(silver)
    group_columns = {*dimensions, *attributes}
    return {
        key: count_by_group(
            dim_df,
            [name for name in dim_df.columns if name in group_columns],
            f"{key}_rows",
        )
        for key, dim_df in dimensions.items()
    }


def join_weighted_dimensions(
    trips: DataFrame, dim_counts: Dimensions, profile: SkewProfile
) -> DataFrame:
    """Join batch or streaming trips to the output of :func:`aggregate_dimensions`, using ``profile`` for hot keys."""
    count_columns = [f"{key}_rows" for key in dim_counts]
    return (
        _join_dimensions(trips, dim_counts, profile)
        .withColumn("copies", F.expr(" * ".join(count_columns)))
        .drop(*count_columns)
    )


def weighted_minutes() -> Column:
    """Return the sum of trip durations weighted by ``copies``, for use with :func:`get_weighted_trips`."""
    return F.sum(F.col("duration_minutes") * F.col("copies"))


def _dimensions(silver: Silver) -> Dimensions:
    stations = silver.stations.withColumnRenamed("station_id", "station_start_id")
    return {
        "station_start_id": stations.select(
            "station_start_id", "station_name", "city_id"
        ),
        "city_id": silver.cities.select("city_id", "city_name", "region"),
        "bike_id": silver.bikes.select("bike_id", "bike_type"),
        "user_id": silver.users.select("user_id", "birthdate", "sub_id"),
        "sub_id": silver.subscriptions.select(
            "sub_id", F.col("sub_type").alias("subscription_type")
        ),
    }


def _join_dimensions(
    trips: DataFrame, dimensions: Dimensions, profile: SkewProfile
) -> DataFrame:
    if isinstance(profile, DataFrame):
        profile = HotKeyProfile(
            profile, [key for key in dimensions if key in profile.columns]
        )
    for key, dim_df in dimensions.items():
        trips = lookup_join(
            trips, dim_df, [key], profile=profile if key in profile.columns else None
        )
    return trips
