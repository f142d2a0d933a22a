"""A partitioned Parquet table that supports atomic merges.

Overwriting a partition in place deletes it before its new files are committed, so an interrupted merge would lose
the rows it needs for a retry. Instead, each partition rotates through a few slot directories. A merge overwrites
the next slot, then publishes a small versioned manifest that records each partition's active slot. Readers see the
table either before or after a merge. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.functions.temporal import date_of, month_of
from spokehouse.operators.frames import create_empty_df
from spokehouse.operators.skew import hint_shuffle_if_large
from spokehouse.session import PARTITIONED_WRITE_SETTINGS, temporary_settings
from spokehouse.sources import files
from spokehouse.sources.scratch import ScratchDir

# Slots per partition, which caps its copies on disk. A running query can survive NUM_VERSION_SLOTS - 1 merges.
NUM_VERSION_SLOTS = 3

# ID ranges wrap around after this many partitions, so that sparse IDs cannot create unlimited directories.
MAX_ID_PARTITIONS = 1 << 20

# By default Spark lists each directory in a separate task, whose overhead far exceeds the cost of the listing.
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class Partitioning(NamedTuple):
    """A partition spec: a label stored with the table, and an expression that yields path-safe partition values."""

    label: str
    value: Column


def partition_by_id_range(col_name: str, ids_per_partition: int) -> Partitioning:
    """Partition by ranges of consecutive IDs, so that a batch of recent IDs affects few partitions."""
    range_index = F.call_function("div", F.col(col_name), F.lit(ids_per_partition))
    return Partitioning(
        f"{col_name} in runs of {ids_per_partition}",
        F.pmod(range_index, F.lit(MAX_ID_PARTITIONS)),
    )


def partition_by_period(col_name: str, period: str) -> Partitioning:
    """Partition by ``day`` (less data read and rewritten per batch) or by ``month`` (fewer files)."""
    if period not in ("day", "month"):
        raise ValueError(f"period must be day or month, not {period!r}")
    return Partitioning(
        f"{col_name} by {period}",
        date_of(col_name) if period == "day" else month_of(col_name),
    )


@dataclass
class TableVersion:
    """A committed table snapshot: each partition's active slot, and the ID of the batch that produced it."""

    partitioning: str
    number: int = 0
    batch: str | None = None
    slots: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A versioned table under ``path``. It must always be opened with the partitioning it was created with."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partitioning: Partitioning
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._label = partitioning.label
        self._partition = partitioning.value.cast("string")
        self._latest: TableVersion | None = None

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        slots = self.version().slots
        names = sorted(slots if partitions is None else slots.keys() & set(partitions))
        if not names:
            return create_empty_df(self.spark, self.schema)
        paths = [
            files.join_path(
                self.path, "data", f"partition={name}", f"slot={slots[name]}"
            )
            for name in names
        ]
        with temporary_settings(
            self.spark,
            {LISTING_TASKS_SETTING: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return self.spark.read.schema(self.schema).parquet(
                *paths, recursiveFileLookup=True
            )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in ``df``."""
        return {name for (name,) in df.select(self._partition).distinct().collect()}

    def holds_batch(self, batch_id: str | None) -> bool:
        """Return whether ``batch_id`` is the last committed batch, as when a stream replays it after a crash."""
        return batch_id is not None and self.version().batch == batch_id

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        batch_id: str | None = None,
        merge_fn: Callable[
            [DataFrame, DataFrame], DataFrame
        ] = lambda _matched_df, changes_df: changes_df,
    ) -> None:
        """Upsert ``changes_df`` on ``keys``, replacing the matched rows with ``merge_fn(matched_df, changes_df)``.

        The keys must determine the partition. Key comparison is null-safe.
        """
        with ScratchDir(self.spark) as scratch:
            # Materialize replayed batches too: a stateful stream commits its state only when the batch is consumed.
            changes_df = scratch.store(changes_df)
            if self.holds_batch(batch_id):
                return
            affected_partitions = self.partitions_of(changes_df)
            # Use the hash as the first join key, because a number sorts much faster than a struct.
            key = F.struct(*keys)
            key_hash = F.xxhash64(
                *(F.col(name).cast(self.schema[name].dataType) for name in keys)
            )
            changed_keys_df = hint_shuffle_if_large(
                changes_df.select(key_hash.alias("_hash"), key.alias("_key"))
            )
            target_df = self.read(affected_partitions)
            condition = (key_hash == F.col("_hash")) & (key == F.col("_key"))
            unmatched_df, matched_df = (
                target_df.join(changed_keys_df, condition, how)
                for how in ("anti", "semi")
            )
            self.replace(
                affected_partitions,
                unmatched_df.unionByName(merge_fn(matched_df, changes_df)),
                batch_id,
            )

    def replace(
        self, partitions: Collection[str], df: DataFrame, batch_id: str | None = None
    ) -> None:
        """Atomically overwrite ``partitions`` with ``df``, leaving other partitions unchanged."""
        if not partitions:
            return
        current = self.version()
        next_slots = {
            name: (slot + 1) % NUM_VERSION_SLOTS for name, slot in current.slots.items()
        }
        written_partitions = self._write(df, next_slots)
        if unexpected_partitions := written_partitions - set(partitions):
            raise ValueError(
                f"rows fall outside the partitions being replaced: {sorted(unexpected_partitions)}"
            )
        slots = {
            name: slot for name, slot in current.slots.items() if name not in partitions
        }
        version = TableVersion(
            self._label,
            current.number + 1,
            batch_id,
            slots | {name: next_slots.get(name, 0) for name in written_partitions},
        )
        files.publish_text(
            self.spark, self._version_path(version.number), json.dumps(asdict(version))
        )

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        if self._latest is None:
            file_names = files.list_dir(
                self.spark, files.join_path(self.path, "versions")
            )
            version_numbers = [
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ]
            self._latest = (
                self._load(max(version_numbers))
                if version_numbers
                else TableVersion(self._label)
            )
        while files.exists(self.spark, self._version_path(self._latest.number + 1)):
            self._latest = self._load(self._latest.number + 1)
        if self._latest.partitioning != self._label:
            raise ValueError(
                f"{self.path} is partitioned as '{self._latest.partitioning}', not as '{self._label}'"
            )
        return self._latest

    def _write(self, df: DataFrame, slots: Mapping[str, int]) -> set[str]:
        """Overwrite the given slot (0 if new) of each partition in ``df``, and return the partitions written."""
        slot_col = F.lit(0)
        for slot in set(slots.values()) - {0}:
            quoted_names = ", ".join(
                f"'{name}'"
                for name, target_slot in slots.items()
                if target_slot == slot
            )
            slot_col = F.when(
                F.expr(f"`partition` IN ({quoted_names})"), slot
            ).otherwise(slot_col)
        observation = Observation()
        output_df = (
            df.select(*self.schema.names, self._partition.alias("partition"))
            .hint("rebalance", "partition")
            .observe(observation, F.collect_set("partition").alias("partitions"))
            .withColumn("slot", slot_col)
        )
        with temporary_settings(df.sparkSession, PARTITIONED_WRITE_SETTINGS):
            writer = output_df.write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.partitionBy("partition", "slot").parquet(
                files.join_path(self.path, "data")
            )
        return set(observation.get["partitions"])

    def _load(self, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(
                files.read_text(self.spark, self._version_path(version_number))
            )
        )

    def _version_path(self, version_number: int) -> str:
        return files.join_path(self.path, "versions", f"{version_number:010d}.json")
