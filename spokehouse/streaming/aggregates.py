"""Streaming aggregates persisted to tables. Running totals are kept in Spark's state store or in the table itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.functions.temporal import MICROS_PER_MINUTE
from spokehouse.operators.frames import union_all
from spokehouse.operators.skew import estimate_shuffle_partitions
from spokehouse.plans.gold import (
    GOLD_KEYS,
    GOLD_LABELS,
    GOLD_SCHEMA,
    build_gold_facts,
    rental_measures,
)
from spokehouse.plans.silver import Silver, clean_rentals
from spokehouse.plans.star import aggregate_dimensions
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import ScratchDir, materialize
from spokehouse.sources.versioned import (
    VersionedTable,
    partition_by_id_range,
    partition_by_period,
)
from spokehouse.streaming.live import LiveTable, is_first_occurrence, with_batch_time


class LiveGold(LiveTable):
    """The gold table, with exact aggregates over all rentals processed so far.

    A single stateful aggregation tracks each group's totals and distinct users, so earlier trips are never
    reread, however late the data in a batch. ``silver`` supplies the dimensions, which are snapshotted at
    each start so that a warehouse refresh cannot affect the stream. Its trips are used only to detect
    skewed user and bike keys.
    """

    def __init__(
        self, spark: SparkSession, folder: str, silver: Silver, period: str = "day"
    ):
        super().__init__(spark, folder)
        self.silver = silver
        self.table = VersionedTable(
            spark,
            self.path("gold"),
            GOLD_SCHEMA,
            partition_by_period("rental_date", period),
        )

    def writers(self, rentals_df: DataFrame) -> dict[str, DataStreamWriter]:
        dimensions = aggregate_dimensions(self.silver, GOLD_LABELS)
        dimension_snapshots = run_concurrently(
            self.spark, lambda key: materialize(dimensions[key]), dimensions
        )
        user_keys = [*GOLD_KEYS, "user_id"]
        changes = (
            with_batch_time(
                build_gold_facts(
                    clean_rentals(rentals_df),
                    dimension_snapshots,
                    self.silver.hot_trip_keys,
                )
            )
            .groupingSets([GOLD_KEYS, user_keys], *user_keys)
            .agg(*rental_measures(), is_first_occurrence().alias("is_first"))
        )
        return {
            "gold": changes.writeStream.outputMode("update").foreachBatch(self._merge)
        }

    def _merge(self, changes: DataFrame, batch_id: int) -> None:
        self.table.upsert(changes, GOLD_KEYS, str(batch_id), _merge_gold_updates)

    def read(self) -> DataFrame:
        return self.table.read()


def _merge_gold_updates(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace each changed group's totals, and add its newly seen users to the stored distinct user count."""
    is_user_row = F.col("user_id").isNotNull()
    measures = ["total_rentals", "average_duration_minutes"]
    updates_df = changes.select(
        *GOLD_KEYS,
        *(F.when(~is_user_row, F.col(name)).alias(f"new_{name}") for name in measures),
        (is_user_row & F.col("is_first")).cast("bigint").alias("unique_users"),
    )
    latest_measures = [
        F.coalesce(F.max(f"new_{name}"), F.max(name)).alias(name) for name in measures
    ]
    return (
        union_all([stored, updates_df])
        .groupBy(*GOLD_KEYS)
        .agg(*latest_measures, F.sum("unique_users").alias("unique_users"))
    )


class LiveStationDepartures(LiveTable):
    """Departures per station over sliding windows.

    Windows never close, so a state store would duplicate the whole table and be read and written key by key. Instead,
    each batch is merged into the stored windows exactly once. The table grows with stations and time, not trips.
    """

    SCHEMA = (
        "station_start_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, "
        "departures bigint, mean_minutes double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
        period: str = "day",
    ):
        super().__init__(spark, folder)
        self.length, self.slide = length, slide
        self.table = VersionedTable(
            spark,
            self.path("departures"),
            self.SCHEMA,
            partition_by_period("window_start", period),
        )

    def writers(self, rentals_df: DataFrame) -> dict[str, DataStreamWriter]:
        trips_df = clean_rentals(rentals_df).filter(
            F.col("station_start_id").isNotNull()
        )
        departures_df = trips_df.select(
            "station_start_id",
            "start_time",
            F.lit(1).alias("departures"),
            F.col("duration_minutes").alias("mean_minutes"),
        )
        return {"departures": departures_df.writeStream.foreachBatch(self._merge)}

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds_batch(str(batch_id)):
            return
        keys = ["station_start_id", "window_start", "window_end"]
        with ScratchDir(self.spark) as scratch:
            windows_df = (
                scratch.store(self._folded(batch_df))
                .withColumn("window", F.window("start_time", self.length, self.slide))
                .withColumns(
                    {
                        "window_start": F.col("window.start"),
                        "window_end": F.col("window.end"),
                    }
                )
                .drop("window", "start_time")
            )
            affected_partitions = self.table.partitions_of(windows_df)
            combined_df = self.table.read(affected_partitions).unionByName(windows_df)
            totals_df = (
                combined_df.repartition(estimate_shuffle_partitions(combined_df), *keys)
                .groupBy(*keys)
                .agg(*_departure_totals())
            )
            self.table.replace(affected_partitions, totals_df, str(batch_id))

    def _folded(self, departures_df: DataFrame) -> DataFrame:
        """Pre-aggregate each station's departures between window boundaries, before expanding them into windows."""
        shifted_start_time = F.col("start_time") - F.lit(self.length).cast("interval")
        return (
            departures_df.withColumn(
                "last_started", F.window("start_time", self.slide)["start"]
            )
            .withColumn("last_ended", F.window(shifted_start_time, self.slide)["start"])
            .groupBy("station_start_id", "last_started", "last_ended")
            .agg(F.min("start_time").alias("start_time"), *_departure_totals())
            .drop("last_started", "last_ended")
        )


def _departure_totals() -> list[Column]:
    """Return aggregate expressions for the total departure count and the weighted mean duration.

    Durations are summed as whole microseconds, so rounding errors do not accumulate across batches.
    """
    weight = F.col("departures").cast("double") * MICROS_PER_MINUTE
    weighted_mean = F.sum(F.rint(F.col("mean_minutes") * weight)) / F.sum(weight)
    return [
        F.sum("departures").alias("departures"),
        weighted_mean.alias("mean_minutes"),
    ]


class LiveBikePositions(LiveTable):
    """Each bike's latest return station and usage totals. A late-arriving older trip updates only the totals."""

    SCHEMA = "bike_id bigint, last_seen timestamp_ntz, station_id bigint, trips bigint, minutes_used double"

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_partition: int = 1_000_000
    ):
        super().__init__(spark, folder)
        self.table = VersionedTable(
            spark,
            self.path("bikes"),
            self.SCHEMA,
            partition_by_id_range("bike_id", ids_per_partition),
        )

    def writers(self, rentals_df: DataFrame) -> dict[str, DataStreamWriter]:
        last_return = F.max(F.struct("end_time", "station_end_id"))
        bikes_df = (
            clean_rentals(rentals_df)
            .filter(F.col("bike_id").isNotNull())
            .groupBy("bike_id")
            .agg(
                last_return["end_time"].alias("last_seen"),
                last_return["station_end_id"].alias("station_id"),
                F.count("*").alias("trips"),
                F.sum("duration_minutes").alias("minutes_used"),
            )
        )
        return {"bikes": _upsert_into(self.table, bikes_df, ["bike_id"])}

    def read(self) -> DataFrame:
        return self.table.read()


def _upsert_into(
    table: VersionedTable, aggregated_df: DataFrame, keys: list[str]
) -> DataStreamWriter:
    writer = aggregated_df.writeStream.outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: table.upsert(batch_df, keys, str(batch_id))
    )
