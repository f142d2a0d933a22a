"""Tests for the correctness and skew handling of lookup, as-of and date range joins."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spokehouse.operators.joins import (
    asof_join,
    flag_known,
    lookup_join,
    date_range_join,
)
from spokehouse.operators.skew import estimate_salt_buckets
from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    get_largest_task_share,
    collect_rows,
)

ROWS = 30_000


def create_skewed_facts_df(spark, hot_key=7):
    """Return a fact DataFrame in which half the rows are duplicates with key ``hot_key``."""
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id") % 1000)
    return spark.range(ROWS, numPartitions=16).select(key.alias("key"))


def create_lookup_df(spark):
    return create_df(
        spark,
        [(key, "first") for key in range(600)] + [(7, "second"), (None, "null")],
        "key int, tag string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_huge, how):
    facts_df = create_skewed_facts_df(spark)
    lookup_df = create_lookup_df(spark)
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how)
    assert "_salt" in get_final_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(facts_df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("hot_key", [8, None])
def test_salted_lookup_join_distributes_hot_key_across_tasks(
    spark, as_if_huge, hot_key
):
    facts_df = create_skewed_facts_df(spark, hot_key)
    lookup_df = create_lookup_df(spark)
    assert get_largest_task_share(facts_df.join(lookup_df, "key", "left")) > 0.5
    assert (
        get_largest_task_share(lookup_join(facts_df, lookup_df, ["key"], "left")) < 0.25
    )


def test_lookup_join_broadcasts_only_small_tables(spark):
    assert "BroadcastHashJoin" in get_final_plan(
        lookup_join(create_skewed_facts_df(spark), create_lookup_df(spark), ["key"])
    )
    large_lookup_df = spark.range(10**10).select(F.col("id").alias("key"))
    plan = (
        lookup_join(create_skewed_facts_df(spark), large_lookup_df, ["key"], "left")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Broadcast" not in plan


def test_uniform_keys_are_not_salted(spark):
    assert estimate_salt_buckets(spark.range(ROWS), ["id"]) is None


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        lookup_join(
            create_skewed_facts_df(spark), create_lookup_df(spark), ["key"], "full"
        )


def test_flag_known(spark):
    facts_df = create_df(spark, [(7,), (900,), (None,)], "key int")
    assert_same_rows(
        flag_known(facts_df, create_lookup_df(spark), "key", "known"),
        [(7, True), (900, False), (None, False)],
    )


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("minutes", [0, 15])
def test_asof_join_matches_brute_force(spark, forward, minutes):
    rng = random.Random(1)
    tolerance = timedelta(minutes=minutes)

    def generate_key_and_time():
        offset = timedelta(
            minutes=5 * rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1, -1])
        )
        return rng.choice([1, 1, 2, None]), rng.choice(
            [datetime(2023, 3, 25, 20) + offset] * 20 + [None]
        )

    rows = [generate_key_and_time() for _ in range(400)]
    events = [(*generate_key_and_time(), rng.randrange(9)) for _ in range(150)]

    def find_nearest_event(key, time):
        sign = 1 if forward else -1
        candidates = [
            (sign * (event_time - time), -tag, event_time)
            for event_key, event_time, tag in events
            if None not in (key, time, event_time) and event_key == key
        ]
        matches = [
            candidate
            for candidate in candidates
            if timedelta(0) <= candidate[0] <= tolerance
        ]
        return (min(matches)[2], -min(matches)[1]) if matches else (None, None)

    joined_df = asof_join(
        create_df(spark, rows, "key int, time timestamp_ntz"),
        create_df(spark, events, "key int, at timestamp_ntz, tag int"),
        ["key"],
        "time",
        "at",
        tolerance,
        forward,
    )
    assert_same_rows(joined_df, [(*row, *find_nearest_event(*row)) for row in rows])


def test_asof_join_distributes_duplicate_rows_across_tasks(spark, as_if_huge):
    noon = F.expr("TIMESTAMP_NTZ '2024-01-01 12:00:00'")
    facts_df = create_skewed_facts_df(spark, hot_key=8).withColumn("time", noon)
    events_df = create_df(
        spark, [(8, datetime(2024, 1, 1, 11, 50))], "key bigint, at timestamp_ntz"
    )
    joined_df = asof_join(
        facts_df, events_df, ["key"], "time", "at", timedelta(minutes=15)
    )
    assert get_largest_task_share(joined_df) < 0.25
    assert collect_rows(joined_df.select(F.count("*"), F.count("at"))) == [
        (ROWS, ROWS // 2)
    ]


def test_date_range_join_is_inclusive_and_skips_invalid_ranges(spark):
    days = [(date(2024, 1, 1) + timedelta(days=offset),) for offset in range(0, 400, 3)]
    date_ranges = [
        (date(2024, 1, 4), date(2024, 1, 4)),
        (date(2024, 1, 1), date(2024, 9, 30)),
        (date(2024, 5, 1), date(2024, 4, 1)),
        (date(2024, 5, 1), None),
    ]
    joined_df = date_range_join(
        create_df(spark, days, "day date"),
        create_df(spark, date_ranges, "a date, b date"),
        "day",
        "a",
        "b",
    )
    assert_same_rows(
        joined_df,
        [
            (day, start, end)
            for (day,) in days
            for start, end in date_ranges
            if end and start <= day <= end
        ],
    )
    assert "NestedLoop" not in get_final_plan(joined_df)
