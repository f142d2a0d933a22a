"""Streaming tables for trip sessionization and login-to-trip conversions.

Spark's session windows and stream-stream joins would send all of an account's rows to one task, and the
shared kiosk account is a hot key. These tables use the stored data as state instead: each batch looks up
the existing rows that are close in time and rewrites only the affected date partitions.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.analytics.riders import LOGIN_TO_TRIP_WINDOW
from spokehouse.functions.temporal import date_of, interval, month_of, time_slot
from spokehouse.operators.cleaning import require_not_null
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import asof_join, lookup_join
from spokehouse.plans.silver import clean_rentals, clean_sessions
from spokehouse.sources.scratch import ScratchDir
from spokehouse.sources.versioned import (
    Partitioning,
    VersionedTable,
    partition_by_period,
)
from spokehouse.streaming.live import LiveTable

# Maximum gap between consecutive trips in the same journey.
JOURNEY_SESSION_GAP = timedelta(minutes=15)

# Longer journeys are rare and partitioned separately, so lookups for the rest only need to scan this far ahead.
LONG_JOURNEY_THRESHOLD = timedelta(days=1)
LONG_JOURNEY_PREFIX = "long-"


class LiveJourneys(LiveTable):
    """Each rider's consecutive trips, sessionized into journeys. A late-arriving trip can merge two journeys.

    Journeys are partitioned by end date, and long journeys by end month.
    """

    SCHEMA = "user_id bigint, journey_start timestamp_ntz, journey_end timestamp_ntz, trips bigint, riding_minutes double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_break: timedelta = JOURNEY_SESSION_GAP,
        period: str = "day",
    ):
        super().__init__(spark, folder)
        self.max_break = max_break
        self._period_of = date_of if period == "day" else month_of
        base_partitioning = partition_by_period("journey_end", period)
        is_long = F.col("journey_end") - F.col("journey_start") > interval(
            LONG_JOURNEY_THRESHOLD
        )
        long_partition = F.concat(
            F.lit(LONG_JOURNEY_PREFIX), month_of("journey_end").cast("string")
        )
        partition = F.when(is_long, long_partition).otherwise(
            base_partitioning.value.cast("string")
        )
        self.table = VersionedTable(
            spark,
            self.path("journeys"),
            self.SCHEMA,
            Partitioning(base_partitioning.label, partition),
        )

    def writers(self, rentals: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "journeys": single_trip_journeys(
                clean_rentals(rentals)
            ).writeStream.foreachBatch(self._merge)
        }

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds_batch(str(batch_id)):
            return
        with ScratchDir(self.spark) as scratch:
            new_df = scratch.store(chain_journeys(batch_df, self.max_break))
            candidates_df = scratch.store(self._stored_near(new_df))
            merged_df = scratch.store(
                chain_journeys(union_all([new_df, candidates_df]), self.max_break)
            )
            affected_partitions = self.table.partitions_of(
                union_all([merged_df, candidates_df])
            )
            unchanged_df = self.table.read(affected_partitions).join(
                candidates_df, ["user_id", "journey_start"], "left_anti"
            )
            self.table.replace(
                affected_partitions, union_all([unchanged_df, merged_df]), str(batch_id)
            )

    def _stored_near(self, new_df: DataFrame) -> DataFrame:
        """Return the stored journeys, of any duration, that could merge with the same rider's new journeys."""
        gap = interval(self.max_break)
        earliest = F.col("journey_start") - gap
        latest = F.col("journey_end") + gap
        bounds_df = new_df.groupBy("user_id").agg(
            F.min(earliest).alias("earliest"), F.max(latest).alias("latest")
        )
        return (
            lookup_join(
                self.table.read(self._partitions_between(new_df, earliest, latest)),
                bounds_df,
                ["user_id"],
            )
            .filter(
                (F.col("journey_end") >= F.col("earliest"))
                & (F.col("journey_start") <= F.col("latest"))
            )
            .select(*new_df.columns)
        )

    def _partitions_between(
        self, new_df: DataFrame, earliest: Column, latest: Column
    ) -> set[str]:
        """Return the partitions that may contain journeys overlapping the range ``[earliest, latest]``."""
        first_period, last_period = (
            self._period_of(time).cast("string")
            for time in (earliest, latest + interval(LONG_JOURNEY_THRESHOLD))
        )
        ranges = new_df.groupBy(first_period).agg(F.max(last_period)).collect()
        names = sorted(self.table.version().slots)
        regular_partitions = {
            name
            for start, end in ranges
            for name in names[bisect_left(names, start) : bisect_right(names, end)]
        }
        long_partitions = (
            names[bisect_left(names, LONG_JOURNEY_PREFIX + min(ranges)[0][:-3]) :]
            if ranges
            else []
        )
        return regular_partitions.union(long_partitions)


def single_trip_journeys(trips: DataFrame) -> DataFrame:
    """Convert each trip with a non-null ``user_id`` to a single-trip journey."""
    return trips.filter(F.col("user_id").isNotNull()).select(
        "user_id",
        F.col("start_time").alias("journey_start"),
        F.col("end_time").alias("journey_end"),
        F.lit(1).cast("bigint").alias("trips"),
        F.col("duration_minutes").alias("riding_minutes"),
    )


def chain_journeys(
    journeys: DataFrame, max_break: timedelta = JOURNEY_SESSION_GAP
) -> DataFrame:
    """Merge a rider's journeys that overlap or are at most ``max_break`` apart.

    Journeys that start in the same time slot of that length always merge. Pre-aggregating them to one row
    per slot bounds the per-rider sort by the time range rather than the number of trips.
    """

    def aggregate_journeys(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.withColumn("_group", group_key)
            .groupBy("user_id", "_group")
            .agg(
                F.min("journey_start").alias("journey_start"),
                F.max("journey_end").alias("journey_end"),
                F.sum("trips").alias("trips"),
                F.sum("riding_minutes").alias("riding_minutes"),
            )
            .drop("_group")
        )

    user_window = Window.partitionBy("user_id").orderBy("journey_start")
    max_previous_end = F.max("journey_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    slots_df = aggregate_journeys(
        journeys,
        time_slot(F.col("journey_start"), max(max_break, timedelta(seconds=1))),
    )
    flagged_df = slots_df.withColumn(
        "_after_break", F.col("journey_start") > max_previous_end + interval(max_break)
    )
    return aggregate_journeys(flagged_df, F.count_if("_after_break").over(user_window))


class LiveConversions(LiveTable):
    """Converted logins, each matched to the first trip that starts at most ``within`` after it.

    The table stores every distinct login and trip start, so events may arrive out of order.
    """

    FEEDS = ("user_session_logs", "bike_rentals")

    # Rows with a null device_type are trip starts.
    SCHEMA = "user_id bigint, time timestamp_ntz, device_type string, first_trip_start timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = LOGIN_TO_TRIP_WINDOW,
        period: str = "day",
    ):
        super().__init__(spark, folder)
        if not timedelta(seconds=1) <= within <= timedelta(days=1):
            raise ValueError("a login can convert for between a second and a day")
        self.within = within
        self.table = VersionedTable(
            spark, self.path("events"), self.SCHEMA, partition_by_period("time", period)
        )

    def writers(
        self, logins: DataFrame, rentals: DataFrame
    ) -> dict[str, DataStreamWriter]:
        events = (
            union_all([clean_sessions(logins), clean_rentals(rentals)])
            .filter(F.col("user_id").isNotNull())
            .select("user_id", F.col("start_time").alias("time"), "device_type")
        )
        return {"events": events.writeStream.foreachBatch(self._merge)}

    def read(self) -> DataFrame:
        logins = require_not_null(
            self.table.read(), ["device_type", "first_trip_start"]
        )
        return logins.withColumnRenamed("time", "login_time")

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds_batch(str(batch_id)):
            return
        with ScratchDir(self.spark) as scratch:
            new_df = scratch.store(batch_df)
            events = union_all([new_df, scratch.store(self._stored_near(new_df))])
            is_login = F.col("device_type").isNotNull()
            trip_starts = events.filter(~is_login).select(
                "user_id", F.col("time").alias("first_trip_start")
            )
            matched_df = asof_join(
                events.filter(is_login),
                trip_starts,
                ["user_id"],
                "time",
                "first_trip_start",
                self.within,
                forward=True,
            )
            changes_df = union_all(
                [new_df, matched_df.filter(F.col("first_trip_start").isNotNull())]
            )
            upserts_df = changes_df.groupBy(*new_df.columns).agg(
                F.min("first_trip_start").alias("first_trip_start")
            )
            self.table.upsert(upserts_df, new_df.columns, str(batch_id))

    def _stored_near(self, new_df: DataFrame) -> DataFrame:
        """Return the stored events in time slots that may contain a match for the same rider's new events."""
        time = F.col("time")
        tolerance = interval(self.within)
        window_bound = F.when(
            F.col("device_type").isNotNull(), time + tolerance
        ).otherwise(time - tolerance)
        bounds_df = new_df.select(
            "user_id", F.explode(F.array(time, window_bound)).alias("time")
        )
        slot = time_slot(time, 2 * self.within).alias("slot")
        stored_df = self.table.read(self.table.partitions_of(bounds_df)).select(
            *new_df.columns, slot
        )
        join_keys_df = bounds_df.select("user_id", slot).distinct()
        return lookup_join(
            stored_df, join_keys_df, ["user_id", "slot"], "left_semi"
        ).drop("slot")
