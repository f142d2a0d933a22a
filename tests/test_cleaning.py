"""Tests for the cleaning operators and Silver rules on handwritten rows."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from spokehouse.operators import cleaning as ops
from spokehouse.operators.frames import count_by_group, preview
from spokehouse.plans import silver
from spokehouse.sources.raw import RAW_SCHEMAS
from tests.support import assert_same_rows, create_df, collect_rows


def test_null_handling_distinguishes_null_from_empty_string_and_nan(spark):
    df = create_df(
        spark, [("", math.nan), (None, 1.0), ("a", None)], "a.b string, x double"
    )
    assert_same_rows(ops.require_not_null(df, ["a.b", "x"]), [("", math.nan)])
    assert_same_rows(
        ops.fill_defaults(df, {"a.b": "?", "x": 0}),
        [("", math.nan), ("?", 1.0), ("a", 0.0)],
    )
    assert_same_rows(
        ops.empty_strings_to_null(df), [(None, math.nan), (None, 1.0), ("a", None)]
    )


def test_select_rename_accepts_pairs_or_mapping(spark):
    df = create_df(spark, [], "a int, b int, c int")
    assert ops.select_rename(df, ["c", ("a", "z")]).columns == ["c", "z"]
    assert ops.select_rename(df, {"b": "a", "a": "b"}).columns == ["a", "b"]


def test_select_by_type(spark):
    assert ops.select_by_type(
        create_df(spark, [], "d date, n double, t string, m int, u string")
    ).columns == ["t", "n"]
    for schema, missing_type in (("n int", "text"), ("t string, d date", "numeric")):
        with pytest.raises(ValueError, match=f"no {missing_type} column"):
            ops.select_by_type(create_df(spark, [], schema))


def test_drop_orphans_does_not_fan_out_on_duplicate_parent_keys(spark):
    child_df = create_df(
        spark, [("a", 1), ("a", 1), ("b", 2), ("c", None)], "name string, id int"
    )
    parent_df = create_df(spark, [(1,), (1,), (None,)], "id int")
    assert collect_rows(ops.drop_orphans(child_df, parent_df, "id")) == [
        ("a", 1),
        ("a", 1),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedupe_by_key_is_independent_of_partitioning(spark, partitions):
    df = create_df(
        spark,
        [(key, value) for value in (3, 1, 2) for key in ("a", None)],
        "key string, value int",
    )
    assert_same_rows(
        ops.dedupe_by_key(df.repartition(partitions), ["key"], ["value"]),
        [("a", 1), (None, 1)],
    )


def test_duration_is_never_negative_or_null(spark):
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 1, 0, 2, 30)
    df = create_df(
        spark,
        [(early, late), (late, early), (early, None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [
        row[-1] for row in collect_rows(ops.add_duration_minutes(df, "a", "b"))
    ] == [2.5, 0, 0]


def test_end_time_ignores_dst_transitions(spark):
    start = datetime(2024, 3, 31, 1, 59, 30, 5)
    df = create_df(
        spark,
        [(start, 90), (start, -7200), (start, None)],
        "start timestamp_ntz, seconds int",
    )
    end_times = [
        row[-1] for row in collect_rows(ops.add_end_time(df, "start", "seconds"))
    ]
    assert end_times == [
        datetime(2024, 3, 31, 2, 1, 0, 5),
        datetime(2024, 3, 30, 23, 59, 30, 5),
        None,
    ]


def test_preview_sorts_nulls_last_and_count_includes_null_group(spark):
    df = create_df(spark, [(None,), ("b",), ("a",), (None,)], "name string")
    assert collect_rows(preview(df, 3, ["name"])) == [("a",), ("b",), (None,)]
    assert_same_rows(count_by_group(df, ["name"]), [("a", 1), ("b", 1), (None, 2)])


def test_clean_stations_filters_before_deduplicating_by_lowest_id(spark):
    stations = [
        (1, "Gare", "45,7", "4.8", 10, 1),
        (3, "Gare", "45.7", "4.8", 10, 1),
        (2, "Gare", "45.9", "4.8", None, 1),
        (None, "Gare", "45.1", "4.8", 10, 1),
        (4, "", "1", "2", 5, 1),
        (5, None, "1", "2", 5, 1),
        (6, "Port", "1", "2", 5, 99),
        (7, "Port", "1", "2", 5, None),
    ]
    cities_df = create_df(
        spark,
        [(1, "Lyon", None), (1, "Lyon", None), (None, "X", None)],
        RAW_SCHEMAS["cities"],
    )
    cleaned_df = silver.clean_stations(
        create_df(spark, stations, RAW_SCHEMAS["bike_stations"]), cities_df
    )
    assert sorted(collect_rows(cleaned_df)) == [
        (2, "Gare", Decimal("45.9"), Decimal("4.8"), 0, 1),
        (4, "", 1, 2, 5, 1),
    ]


def test_clean_users_validates_birth_year_on_raw_string(spark):
    birthdates = [
        "1920-12-31",
        None,
        "01/01/1921",
        "1985/03/04",
        "31/02/1990",
        "3/4/1990",
    ]
    users = [
        (user_id, None, None, None, birthdate, None, None)
        for user_id, birthdate in enumerate(birthdates)
    ]
    cleaned_df = silver.clean_users(
        create_df(spark, users, RAW_SCHEMAS["user_accounts"])
    )
    assert collect_rows(cleaned_df.select("user_id", "birthdate")) == [
        (2, date(1921, 1, 1)),
        (3, None),
        (4, None),
    ]


def test_clean_rentals_enforces_two_minute_minimum_with_microsecond_precision(spark):
    end_times = [
        "10:01:59.999999",
        "10:02:00",
        "10:02:30",
        "10:00:00",
        "09:00:00",
        "25:00:00",
    ]
    rentals = [
        (rental_id, 1, 1, 1, 1, "2024-01-01 10:00:00", f"2024-01-01T{end}")
        for rental_id, end in enumerate(end_times)
    ]
    trips_df = silver.clean_rentals(
        create_df(spark, rentals, RAW_SCHEMAS["bike_rentals"])
    )
    assert collect_rows(trips_df.select("id", "duration_minutes")) == [
        (1, 2.0),
        (2, 2.5),
    ]


def test_clean_daily_summary(spark):
    rows = [
        (date(2022, 1, 7), None, Decimal("4.00")),
        (None, 3, None),
        (date(2022, 1, 8), 5, None),
    ]
    cleaned_df = silver.clean_daily_summary(
        create_df(spark, rows, RAW_SCHEMAS["daily_activity_summary_old"])
    )
    assert cleaned_df.columns == ["date", "total_rentals", "total_revenue_eur"]
    assert collect_rows(cleaned_df) == [
        (date(2022, 1, 7), 0, Decimal("4.00")),
        (date(2022, 1, 8), 5, None),
    ]
