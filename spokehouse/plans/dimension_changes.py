"""Change data capture (CDC) for bikes, stations and accounts, recomputing only the affected Gold groups."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.temporal import date_of
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import flag_known, lookup_join
from spokehouse.operators.skew import estimate_shuffle_partitions, hint_shuffle_if_large
from spokehouse.plans.gold import (
    GOLD_KEYS,
    GOLD_LABELS,
    GOLD_SCHEMA,
    aggregate_facts,
    build_gold,
    build_gold_facts,
)
from spokehouse.plans.silver import TRIP_SCHEMA, Silver, clean_rentals
from spokehouse.plans.star import Dimensions, aggregate_dimensions
from spokehouse.session import run_concurrently, temporary_settings
from spokehouse.sources import files
from spokehouse.sources.deliveries import DeliveryLog
from spokehouse.sources.raw import RAW_SCHEMAS, RawTables, raw_path
from spokehouse.sources.scratch import ScratchDir, get_output_or_scratch_dir
from spokehouse.sources.versioned import VersionedTable, partition_by_period

# Maps each mutable raw table to its change feed and key column. Feeds prepend three metadata columns to the table schema.
CHANGE_FEEDS = {
    "bikes": ("bike_changes", "bike_id"),
    "bike_stations": ("station_changes", "station_id"),
    "user_accounts": ("account_changes", "user_id"),
}
STATIC_TABLES = ("cities", "subscriptions")
GOLD_MEASURES = ["total_rentals", "average_duration_minutes", "unique_users"]

# Few trips are affected, so shuffle them rather than broadcast (via the driver) a dimension whose files exceed this size.
SMALL_DIMENSION_BYTES = 256 << 10


def apply_changes(df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Replace each changed key's rows with the deduplicated upserts from its latest ``change_id``, if any.

    Changes with a null key or ``change_id``, or an operation other than ``upsert`` or ``delete``, are ignored.
    """
    changes = changes.dropna(subset=[key, "change_id"]).filter(
        F.col("operation").isin("upsert", "delete")
    )
    latest_change_ids = changes.groupBy(key).agg(F.max("change_id").alias("change_id"))
    upserts = lookup_join(
        changes.filter(F.col("operation") == "upsert"),
        latest_change_ids,
        [key, "change_id"],
        "left_semi",
    )
    unchanged_df = lookup_join(df, latest_change_ids.select(key), [key], "left_anti")
    return unchanged_df.unionByName(upserts.select(*df.columns).distinct())


class CdcGoldTable:
    """A Gold table stored with its source trips and dimensions, and updated by numbered CDC deliveries.

    Cleaning is rerun on the changed tables, so deleting a station can promote its duplicate. Changes apply
    retroactively to all history, so Gold is partitioned by month here.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.trips = DeliveryLog(spark, files.join_path(folder, "trips"), TRIP_SCHEMA)
        self.tables = {
            table: DeliveryLog(
                spark, files.join_path(folder, table), RAW_SCHEMAS[table]
            )
            for table in (*CHANGE_FEEDS, *STATIC_TABLES)
        }
        self.changes = {
            table: DeliveryLog(
                spark,
                files.join_path(folder, feed),
                f"change_id bigint, operation string, {RAW_SCHEMAS[table]}",
            )
            for table, (feed, _) in CHANGE_FEEDS.items()
        }
        self.gold = VersionedTable(
            spark,
            files.join_path(folder, "gold"),
            f"{GOLD_SCHEMA}, last_delivery int",
            partition_by_period("rental_date", "month"),
        )

    def load(self, raw: Mapping[str, DataFrame]) -> None:
        """Run the initial load of trips, base dimensions and Gold. Idempotent: a retry completes an interrupted load."""
        dfs_by_log = {self.trips: clean_rentals(raw["bike_rentals"])}
        dfs_by_log |= {log: raw[name] for name, log in self.tables.items()}
        run_concurrently(
            self.spark, lambda log: log.add(0, dfs_by_log[log]), dfs_by_log
        )
        if self.gold.version().number == 0:
            gold = build_gold(Silver.from_raw(self._unchanged()), self.trips.read())
            self.gold.upsert(
                gold.withColumn("last_delivery", F.lit(None).cast("int")), GOLD_KEYS
            )

    def apply(self, delivery: int, changes: Mapping[str, DataFrame]) -> None:
        """Apply one delivery of changes, keyed by raw table. Delivery numbers must increase; retries are idempotent."""
        last_applied = self.gold.version().batch
        if last_applied is not None and delivery <= int(last_applied):
            if not all(self.changes[table].holds(delivery) for table in changes):
                raise ValueError(
                    f"delivery {delivery} comes after delivery {last_applied}"
                )
            return
        run_concurrently(
            self.spark,
            lambda table: self.changes[table].add(
                delivery, changes[table].drop("delivery")
            ),
            changes,
        )

        trips = self.trips.read()
        # The group count grows with trip volume and groups are hash-joined, so scale the shuffle partitions to match.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(estimate_shuffle_partitions(trips))
        }
        with ScratchDir(self.spark) as scratch, temporary_settings(
            self.spark, shuffle_conf
        ):
            before, after = (
                self._dimensions(number, scratch) for number in (delivery - 1, delivery)
            )
            affected_trips = scratch.store(
                _find_affected_trips(trips, before, after, scratch)
            )
            groups = _write_affected_groups(affected_trips, before, after, scratch)

            group_key = F.struct(*GOLD_KEYS).alias("group")
            facts = build_gold_facts(
                _filter_candidate_trips(trips, groups, after["station_start_id"]),
                after,
                trips,
            )
            candidates = facts.select("*", group_key).drop(*GOLD_KEYS)
            matched_facts = candidates.join(
                hint_shuffle_if_large(groups, "shuffle_hash"), "group", "left_semi"
            )
            aggregates = aggregate_facts(matched_facts.select("*", "group.*")).select(
                group_key, *GOLD_MEASURES
            )
            rebuilt_groups = groups.join(
                aggregates.hint("shuffle_hash"), "group", "left"
            )
            updates = rebuilt_groups.select(
                "group.*", *GOLD_MEASURES, F.lit(delivery).alias("last_delivery")
            )
            self.gold.upsert(updates, GOLD_KEYS, str(delivery), _resolve_group_versions)

    def read(self) -> DataFrame:
        """Return Gold with the last delivery that inserted or updated each row, or null if none did."""
        return self.gold.read()

    def _unchanged(self) -> dict[str, DataFrame]:
        return {
            table: log.read().drop("delivery") for table, log in self.tables.items()
        }

    def _dimensions(self, delivery: int, scratch: ScratchDir) -> Dimensions:
        """Return the aggregated dimensions for Gold, with all changes up to and including ``delivery`` applied."""
        raw = self._unchanged()
        for table, (_, key) in CHANGE_FEEDS.items():
            raw[table] = apply_changes(
                raw[table],
                self.changes[table].read().filter(F.col("delivery") <= delivery),
                key,
            )
        dimensions = aggregate_dimensions(Silver.from_raw(raw), GOLD_LABELS)
        return run_concurrently(
            self.spark, lambda key: scratch.store(dimensions[key]), dimensions
        )


def refresh_gold_dimensions(
    spark: SparkSession, raw_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the initial Gold load, then apply the three change feeds' deliveries in order, skipping those already applied."""
    gold = CdcGoldTable(spark, get_output_or_scratch_dir(spark, folder))
    gold.load(RawTables(spark, raw_dir))
    feeds = {}
    for table, (feed, _) in CHANGE_FEEDS.items():
        schema = (
            f"change_id bigint, delivery int, operation string, {RAW_SCHEMAS[table]}"
        )
        feeds[table] = spark.read.schema(schema).parquet(raw_path(raw_dir, feed))
    deliveries = (
        union_all(feed.select("delivery") for feed in feeds.values())
        .dropna()
        .distinct()
    )
    for (delivery,) in sorted(deliveries.collect()):
        gold.apply(
            delivery,
            {
                table: feed.filter(F.col("delivery") == delivery)
                for table, feed in feeds.items()
            },
        )
    return gold.read()


def _find_affected_trips(
    trips: DataFrame, before: Dimensions, after: Dimensions, scratch: ScratchDir
) -> DataFrame:
    """Return the trips whose bike, start station or rider changed in a way that affects Gold."""

    def find_changed_ids(key: str) -> DataFrame:
        snapshots = union_all([before[key], after[key]])
        return scratch.store(
            snapshots.groupBy(*snapshots.columns)
            .count()
            .filter(F.col("count") == 1)
            .select(key)
        )

    flagged_trips = trips
    join_keys = [key for key in after if key in trips.columns]
    for key, changed_ids in run_concurrently(
        scratch.spark, find_changed_ids, join_keys
    ).items():
        flagged_trips = flag_known(
            flagged_trips, changed_ids, key, f"{key}_altered", profile=trips
        )
    return flagged_trips.filter(
        " OR ".join(f"{key}_altered" for key in join_keys)
    ).select(*trips.columns)


def _write_affected_groups(
    affected_trips: DataFrame,
    before: Dimensions,
    after: Dimensions,
    scratch: ScratchDir,
) -> DataFrame:
    """Write and return the key of each Gold ``group`` that contains an affected trip before or after the change."""
    threshold = min(
        scratch.spark._jconf.autoBroadcastJoinThreshold(), SMALL_DIMENSION_BYTES
    )
    with temporary_settings(
        scratch.spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        facts = union_all(
            build_gold_facts(affected_trips, dimensions, affected_trips)
            for dimensions in (before, after)
        )
        return scratch.store(
            facts.select(F.struct(*GOLD_KEYS).alias("group")).distinct()
        )


def _filter_candidate_trips(
    trips: DataFrame, groups: DataFrame, stations: DataFrame
) -> DataFrame:
    """Prefilter trips to those that could belong to ``groups``, reducing the input to the dimension joins."""
    join_keys = ["rental_date", "station_start_id"]
    candidate_keys = (
        lookup_join(groups.select("group.*"), stations, ["station_name"])
        .select(*join_keys)
        .distinct()
    )
    return lookup_join(
        trips.withColumn("rental_date", date_of("start_time")),
        candidate_keys,
        join_keys,
        "left_semi",
    )


def _resolve_group_versions(stored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Drop groups that are now empty and preserve ``last_delivery`` for unchanged groups."""
    row = F.struct(*GOLD_KEYS, *GOLD_MEASURES).alias("row")
    existing_groups = stored.select(row, F.struct("last_delivery").alias("earlier"))
    non_empty_groups = outcomes.dropna(subset="total_rentals").select(
        row, F.struct("last_delivery").alias("now")
    )
    last_delivery = F.coalesce("earlier", "now")["last_delivery"].alias("last_delivery")
    return non_empty_groups.join(
        existing_groups.hint("shuffle_hash"), "row", "left"
    ).select("row.*", last_delivery)
