"""Tests for incremental delivery merges: arbitrary batching and ordering, replays and crash recovery."""

from __future__ import annotations

from datetime import date

import pytest
from spokehouse.sources.deliveries import DeliveryLog
from spokehouse.sources.versioned import (
    NUM_VERSION_SLOTS,
    VersionedTable,
    partition_by_id_range,
)
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_on_publish,
    create_df,
    collect_rows,
)

SCHEMA = "id bigint, label string"


def open_table(spark, path):
    return VersionedTable(spark, str(path), SCHEMA, partition_by_id_range("id", 10))


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = open_table(spark, tmp_path)
    assert collect_rows(table.read()) == []
    table.upsert(
        create_df(spark, [(1, "a"), (2, None), (15, "c"), (-15, "d")], SCHEMA), ["id"]
    )
    previous_slots = table.version().slots
    table.upsert(create_df(spark, [(1, "new"), (3, "e")], SCHEMA), ["id"])
    assert {
        partition
        for partition, slot in table.version().slots.items()
        if slot != previous_slots[partition]
    } == {"0"}
    assert_same_rows(
        open_table(spark, tmp_path).read(),
        [(1, "new"), (2, None), (3, "e"), (15, "c"), (-15, "d")],
    )


def test_read_rejects_mismatched_partitioning(spark, tmp_path):
    open_table(spark, tmp_path).replace({"1"}, create_df(spark, [(15, "a")], SCHEMA))
    with pytest.raises(ValueError, match="partitioned as 'id in runs of 10'"):
        VersionedTable(
            spark, str(tmp_path), SCHEMA, partition_by_id_range("id", 20)
        ).read()


def test_upsert_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in ("0", "0", "1"):
        updates_df = create_df(spark, [(1, batch_id)], SCHEMA)
        open_table(spark, tmp_path).upsert(
            updates_df, ["id"], batch_id, lambda old, new: old.union(new)
        )
    assert_same_rows(open_table(spark, tmp_path).read(), [(1, "0"), (1, "1")])


def test_replace_can_empty_partition_but_rejects_rows_outside_target_partitions(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    table.replace({"0", "1"}, create_df(spark, [(1, "a"), (15, "b")], SCHEMA))
    with pytest.raises(ValueError, match="outside"):
        table.replace({"0"}, create_df(spark, [(16, "stray")], SCHEMA))
    table.replace({"0"}, create_df(spark, [], SCHEMA))
    assert collect_rows(table.read()) == [(15, "b")]


def test_repeated_replace_retains_bounded_number_of_versions(spark, tmp_path):
    for run in range(30):
        open_table(spark, tmp_path).replace(
            {"0"}, create_df(spark, [(1, str(run))], SCHEMA)
        )
    assert collect_rows(open_table(spark, tmp_path).read()) == [(1, "29")]
    assert (
        spark.read.parquet(str(tmp_path / "data"), recursiveFileLookup=True).count()
        == NUM_VERSION_SLOTS
    )


def test_partition_listing_uses_at_most_one_task_per_core(spark, tmp_path):
    table = open_table(spark, tmp_path)
    tracker = spark.sparkContext.statusTracker()
    table.upsert(
        create_df(spark, [(10 * partition, "a") for partition in range(100)], SCHEMA),
        ["id"],
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    assert table.read().count() == 100
    listing_job = tracker.getJobInfo(
        min(set(tracker.getJobIdsForGroup()) - previous_job_ids)
    )
    assert (
        tracker.getStageInfo(listing_job.stageIds[0]).numTasks
        <= spark.sparkContext.defaultParallelism
    )


def test_uncommitted_delivery_is_invisible_and_can_be_retried(spark, tmp_path):
    log = DeliveryLog(spark, str(tmp_path), SCHEMA)
    with pytest.raises(InjectedFailure), crash_on_publish():
        log.add(4, create_df(spark, [(1, "lost")], SCHEMA))
    assert collect_rows(log.read()) == []
    assert [
        log.add(4, create_df(spark, [(1, label)], SCHEMA))
        for label in ("kept", "ignored")
    ] == [True, False]
    assert collect_rows(log.read()) == [(1, "kept", 4)]
