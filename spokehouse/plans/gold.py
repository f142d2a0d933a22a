"""The Gold layer: daily activity per city, station, bike type and subscription."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.numeric import quotient_to_hundredths
from spokehouse.functions.temporal import MICROS_PER_MINUTE, date_of, micros_between
from spokehouse.operators.skew import SkewProfile
from spokehouse.plans.silver import Silver, Source, load_silver
from spokehouse.plans.star import (
    Dimensions,
    aggregate_dimensions,
    join_weighted_dimensions,
)

GOLD_TABLE = "gold_daily_activity"
GOLD_LABELS = ["city_name", "station_name", "bike_type", "subscription_type"]
GOLD_KEYS = ["rental_date", *GOLD_LABELS]
GOLD_SCHEMA = (
    "rental_date date, city_name string, station_name string, bike_type string, subscription_type string, "
    "total_rentals bigint, average_duration_minutes double, unique_users bigint"
)

# Input to dashboard queries: a prebuilt Gold table, or a source to build one from.
GoldSource = Source | DataFrame


def load_gold(spark: SparkSession, source: GoldSource) -> DataFrame:
    """Return the Gold table for ``source``, building it if needed."""
    if isinstance(source, DataFrame):
        return source.select(*StructType.fromDDL(GOLD_SCHEMA).names)
    return build_gold(load_silver(spark, source))


def build_gold(silver: Silver, trips: DataFrame | None = None) -> DataFrame:
    """Aggregate ``trips`` (by default the Silver trips) into Gold.

    Rows are grouped by name rather than id, and null names form their own group. ``unique_users`` is an
    exact distinct count and is not additive across rows.
    """
    trips, profile = (
        (silver.trips, silver.hot_trip_keys) if trips is None else (trips, trips)
    )
    return aggregate_facts(
        build_gold_facts(trips, aggregate_dimensions(silver, GOLD_LABELS), profile)
    )


def aggregate_facts(facts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_gold_facts` into Gold rows."""
    return facts.groupBy(*GOLD_KEYS).agg(
        *rental_measures(), F.count_distinct("user_id").alias("unique_users")
    )


def build_gold_facts(
    trips: DataFrame, dimensions: Dimensions, profile: SkewProfile
) -> DataFrame:
    """Project trips to the columns Gold needs, join the dimensions and return the matched rows."""
    projected_trips = trips.select(
        "bike_id",
        "user_id",
        "station_start_id",
        date_of("start_time").alias("rental_date"),
        F.col("id").isNotNull().alias("has_id"),
        micros_between(F.col("start_time"), F.col("end_time")).alias("micros"),
    )
    return join_weighted_dimensions(projected_trips, dimensions, profile)


def rental_measures() -> list[Column]:
    """Return the aggregate expressions for rental count and mean duration over :func:`build_gold_facts` output.

    Trips with a null id are excluded from the count but included in the mean. Durations are summed as
    integer microseconds, so the mean does not depend on row order.
    """
    weight = F.col("copies")
    total_micros = F.sum(
        F.col("micros").cast("decimal(18,0)") * weight.cast("decimal(15,0)")
    )
    mean_minutes = quotient_to_hundredths(
        total_micros, F.sum(weight).cast("decimal(20,0)") * MICROS_PER_MINUTE
    )
    return [
        F.sum(F.when(F.col("has_id"), weight).otherwise(0)).alias("total_rentals"),
        mean_minutes.alias("average_duration_minutes"),
    ]
