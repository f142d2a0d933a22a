"""Incremental table updates between full refreshes, one delivery of rentals at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of, month_of
from spokehouse.operators.cleaning import dedupe_by_key
from spokehouse.plans.gold import GOLD_SCHEMA, build_gold
from spokehouse.plans.silver import (
    TRIP_SCHEMA,
    Silver,
    clean_rentals,
    build_rental_skew_profile,
)
from spokehouse.sources import files
from spokehouse.sources.deliveries import DeliveryLog
from spokehouse.sources.versioned import (
    VersionedTable,
    partition_by_id_range,
    partition_by_period,
)

# Deduplication keeps the rental version with the latest end time; the other columns are deterministic tie-breakers.
VERSION_ORDER = [
    "end_time",
    "start_time",
    "bike_id",
    "user_id",
    "station_start_id",
    "station_end_id",
]


class IncrementalGold:
    """An incrementally updated Gold table. Each delivery rebuilds only the days on which its trips start.

    An affected day is rebuilt from all its trips so far, because ``unique_users`` is not additive.
    Gold is partitioned by day, so other days' files are not rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str, dimensions: Silver):
        self.dimensions = dimensions
        self.log = DeliveryLog(
            spark,
            files.join_path(folder, "trips"),
            f"{TRIP_SCHEMA}, month date",
            ["month"],
        )
        self.table = VersionedTable(
            spark,
            files.join_path(folder, "gold"),
            f"{GOLD_SCHEMA}, last_delivery int",
            partition_by_period("rental_date", "day"),
        )

    def apply(self, delivery: int, trips: DataFrame) -> None:
        """Apply a numbered delivery of Silver trips. Idempotent: a retry completes an interrupted delivery."""
        trips_by_month = trips.withColumn("month", month_of("start_time")).hint(
            "rebalance", "month"
        )
        self.log.add(
            delivery, trips_by_month.sortWithinPartitions("month", "start_time")
        )
        all_trips = self.log.read().withColumn("rental_date", date_of("start_time"))
        delivery_trips = all_trips.filter(F.col("delivery") == delivery)
        days = sorted(
            day
            for (day,) in delivery_trips.select(F.col("rental_date").cast("string"))
            .distinct()
            .collect()
        )
        if not days:
            return
        months = {day[:-2] + "01" for day in days}
        is_affected_day = F.col("rental_date").cast("string").isin(days)

        # Filter on month for partition pruning, and on the earliest day for row group skipping.
        pruning_filter = F.col("month").cast("string").isin(months) & (
            F.col("start_time") >= days[0]
        )
        affected_trips = all_trips.filter(pruning_filter & is_affected_day)
        latest_deliveries = affected_trips.groupBy("rental_date").agg(
            F.max("delivery").alias("last_delivery")
        )
        rebuilt_gold = build_gold(self.dimensions, affected_trips).join(
            latest_deliveries, "rental_date"
        )
        self.table.replace(set(days), rebuilt_gold)

    def read(self) -> DataFrame:
        """Return Gold with the number of the last delivery that affected each day."""
        return self.table.read()


class CurrentRentals:
    """A stored table with the latest version of each rental by ``VERSION_ORDER``, regardless of delivery order."""

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_partition: int = 1_000_000
    ):
        self.spark = spark
        self.without_id = DeliveryLog(
            spark, files.join_path(folder, "without_id"), TRIP_SCHEMA
        )
        self.table = VersionedTable(
            spark,
            files.join_path(folder, "rentals"),
            TRIP_SCHEMA,
            partition_by_id_range("id", ids_per_partition),
        )

    def apply(self, delivery: int, rentals: DataFrame) -> None:
        """Clean and merge a numbered delivery of raw rentals, quarantining trips with a null id."""
        trips = clean_rentals(rentals)
        has_id = F.col("id").isNotNull()
        self.without_id.add(delivery, trips.filter(~has_id))
        affected_partitions = self.table.partitions_of(
            build_rental_skew_profile(rentals).filter(has_id)
        )
        versions = self.table.read(affected_partitions).unionByName(
            trips.filter(has_id)
        )
        self.table.replace(
            affected_partitions,
            dedupe_by_key(
                versions, ["id"], list(map(F.desc_nulls_last, VERSION_ORDER))
            ),
        )

    def read(self) -> DataFrame:
        """Return one trip per rental id."""
        return self.table.read()
