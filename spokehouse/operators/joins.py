"""Skew-resistant joins that keep partitions balanced when a key is hot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, unique_column_name
from spokehouse.functions.temporal import interval, time_slot
from spokehouse.operators.frames import union_all
from spokehouse.operators.skew import (
    SALT_COLUMN,
    SkewProfile,
    fits_broadcast,
    salt_hot_keys,
)

# As-of bucket width as a multiple of the tolerance. About one event in four is replicated to a second bucket.
TOLERANCES_PER_BUCKET = 4

DAYS_PER_BUCKET = 64


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    profile: SkewProfile | None = None,
) -> DataFrame:
    """Join a fact table to a lookup table that has few rows per key.

    The lookup is broadcast if it is small enough. Otherwise hot keys are salted, because adaptive query
    execution does not split a skewed join whose other side is an aggregate on the same key, or
    whose output partitioning is reused downstream.

    Pass a ``profile`` when ``facts`` is a streaming DataFrame or is expensive to compute twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    salt_col = unique_column_name(facts, SALT_COLUMN)
    facts, lookup, join_keys = salt_hot_keys(
        facts, lookup, on, facts if profile is None else profile, salt_col
    )
    return facts.join(lookup, join_keys, how).drop(salt_col)


def flag_known(
    facts: DataFrame,
    parent: DataFrame,
    on: str,
    out: str,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Flag whether each row's join key exists in ``parent``, without duplicating rows. Null keys yield false."""
    parent_keys = parent.select(column(on)).distinct().withColumn(out, F.lit(True))
    return lookup_join(facts, parent_keys, [on], "left", profile).withColumn(
        out, column(out).isNotNull()
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    by: Sequence[str],
    row_time: str,
    event_time: str,
    tolerance: timedelta,
    forward: bool = False,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest event with the same key at most ``tolerance`` before it, inclusive.

    With ``forward``, match the earliest event at most ``tolerance`` after it. Each row is returned once with
    the event's non-key columns, which are null if unmatched. Null keys and timestamps never match. Ties
    on timestamp resolve to the greatest event, compared in column order.

    To avoid generating row-event pairs, both sides are unioned and sorted within short time buckets, and
    events near a boundary are replicated to the adjacent bucket. This splits a hot key into one window
    partition per bucket, and any bucket that is still hot is salted.
    """
    width = max(tolerance * TOLERANCES_PER_BUCKET, timedelta(minutes=1))
    offset = interval(-tolerance if forward else tolerance)
    payload_cols = [name for name in events.columns if name not in by]
    time = F.col("_time")

    valid_events = events.dropna(subset=[*by, event_time])
    bucketed_events = (
        valid_events.groupBy(*by, column(event_time).alias("_time"))
        .agg(F.max(F.struct(*map(column, payload_cols))).alias("_event"))
        .withColumn(
            "_slot",
            F.explode(
                F.sequence(time_slot(time, width), time_slot(time + offset, width))
            ),
        )
    )
    bucket_cols = {
        "_time": column(row_time),
        "_slot": time_slot(column(row_time), width),
    }
    bucketed_profile = (df if profile is None else profile).withColumns(bucket_cols)
    bucketed_df, bucketed_events, partition_keys = salt_hot_keys(
        df.withColumns(bucket_cols), bucketed_events, [*by, "_slot"], bucketed_profile
    )

    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(time.desc() if forward else time.asc(), "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nearest = F.col("_nearest")
    in_tolerance = F.abs(nearest[event_time] - time) <= interval(tolerance)
    return (
        union_all([bucketed_df, bucketed_events])
        .withColumn("_is_row", F.col("_event").isNull())
        .withColumn("_nearest", F.last("_event", ignorenulls=True).over(window))
        .filter("_is_row")
        .select(
            *map(column, df.columns),
            *(F.when(in_tolerance, nearest[name]).alias(name) for name in payload_cols),
        )
    )


def date_range_join(
    df: DataFrame,
    periods: DataFrame,
    day: str,
    start: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join each row to the periods where its ``day`` is between ``start`` and ``end``, inclusive.

    Periods are exploded into fixed-width date buckets, which turns the range join into an equi-join.
    Periods with null or reversed bounds never match.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a period join cannot be a {how} join")

    def to_bucket(date_col: str) -> Column:
        return F.floor(F.unix_date(column(date_col)) / DAYS_PER_BUCKET)

    bucketed_periods = periods.filter(column(start) <= column(end)).withColumn(
        "_block", F.explode(F.sequence(to_bucket(start), to_bucket(end)))
    )
    join_condition = (to_bucket(day) == F.col("_block")) & column(day).between(
        column(start), column(end)
    )
    return df.join(bucketed_periods, join_condition, how).drop("_block")
