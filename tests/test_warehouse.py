"""Tests for the gold layer, full refresh, catalog and row-level security policies."""

from __future__ import annotations

import uuid
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest

from spokehouse.analytics.fleet import most_used_bikes
from spokehouse.operators import skew
from spokehouse.plans import access, dashboard, loads
from spokehouse.plans.gold import GOLD_SCHEMA, GOLD_TABLE, load_gold
from spokehouse.plans.silver import Silver
from spokehouse.sources.catalog import Database, count_tables
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_rows,
    write_raw_tables,
)

DIMENSIONS = {
    "bikes": [(1, "e-bike", None, None, None)],
    "bike_stations": [(1, "Gare", "45", "4", 10, 1)],
    "cities": [(1, "Lyon", None)],
    "user_accounts": [(1, None, None, None, "1990-01-01", None, 1)],
    "subscriptions": [(1, None, None)],
}
GOLD_GROUP_KEY = (date(2024, 1, 1), "Lyon", "Gare", "Electrique", "Standard")


def make_rental(rental_id=1, bike_id=1, end="00:02:00"):
    return rental_id, bike_id, 1, 1, None, "2024-01-01", f"2024-01-01 {end}"


def create_city_gold_df(spark, *city_totals):
    return create_df(
        spark,
        [
            (date(2024, 1, 1), city, "", "", "", total, 2.0, 1)
            for city, total in city_totals
        ],
        GOLD_SCHEMA,
    )


@pytest.fixture
def database(spark, tmp_path):
    return Database(
        spark, f"warehouse_{uuid.uuid4().hex}", str(tmp_path / "the warehouse")
    )


def test_gold_mean_is_exact_and_counts_exclude_null_rental_ids(spark, tmp_path):
    rentals = [
        make_rental(),
        make_rental(),
        make_rental(rental_id=None),
        make_rental(end="00:02:06"),
        make_rental(bike_id=99),
    ]
    gold = load_gold(
        spark, write_raw_tables(tmp_path, DIMENSIONS | {"bike_rentals": rentals})
    )
    assert collect_rows(gold) == [(*GOLD_GROUP_KEY, 3, 2.03, 1)]


def test_duplicate_dimension_rows_multiply_counts_without_join_explosion(
    spark, tmp_path
):
    duplicated_dims = {table: rows * 1000 for table, rows in DIMENSIONS.items()}
    gold = load_gold(
        spark,
        write_raw_tables(
            tmp_path, duplicated_dims | {"bike_rentals": [make_rental()] * 1000}
        ),
    )
    assert collect_rows(gold) == [(*GOLD_GROUP_KEY, 1000**5, 2.0, 1)]


def test_gold_scans_rentals_once_and_parses_each_timestamp_once(spark, small_dir):
    plan = get_final_plan(load_gold(spark, small_dir))
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "start_t" in line
    ]
    assert "end_station_id" not in scan
    assert plan.count("RLIKE(start_time") == plan.count("RLIKE(end_time") == 1


def test_top_cities_breaks_ties_by_name_with_null_last(spark):
    gold = create_city_gold_df(
        spark, (None, 5), ("Évry", 5), ("Zed", 2), ("Zed", 3), ("Lyon", 9)
    )
    assert collect_rows(dashboard.top_cities(spark, gold)) == [
        (1, "Lyon", 9),
        (2, "Zed", 5),
        (3, "Évry", 5),
    ]


def test_reopened_catalog_has_no_stale_tables_after_failed_refresh(
    spark, database, tmp_path, monkeypatch
):
    def reopen_database():
        return Database(spark, f"warehouse_{uuid.uuid4().hex}", database.create())

    for table in ("stale", GOLD_TABLE):
        database.write(table, spark.range(7))
    assert Silver.stored(reopen_database()).table("stale").count() == 7
    monkeypatch.setattr(loads, "build_gold", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        loads.refresh_warehouse(
            spark, write_raw_tables(tmp_path / "raw", {}), reopen_database()
        )
    for table in ("stale", GOLD_TABLE):
        assert spark.read.parquet(f"{database.create()}/{table}").count() == 0
        for catalog in (database, reopen_database()):
            with pytest.raises(FileNotFoundError):
                Silver.stored(catalog).table(table)


def test_date_filters_prune_trip_and_gold_partitions(spark, database, tmp_path):
    next_day_rental = (2, 1, 1, 1, None, "2024-01-02", "2024-01-03")
    loads.refresh_warehouse(
        spark,
        write_raw_tables(
            tmp_path / "raw",
            DIMENSIONS | {"bike_rentals": [make_rental(), next_day_rental]},
        ),
        database,
    )
    trips = Silver.stored(database, days=(GOLD_GROUP_KEY[0], GOLD_GROUP_KEY[0])).trips
    gold = load_gold(spark, database.open(GOLD_TABLE)).filter(
        "rental_date = '2024-01-01'"
    )
    assert [trip.id for trip in trips.collect()] == [1]
    assert collect_rows(gold) == [(*GOLD_GROUP_KEY, 1, 2.0, 1)]
    assert all(
        "PartitionFilters: [isnotnull" in get_final_plan(df) for df in (trips, gold)
    )


def test_gold_detects_all_hot_keys_in_one_pass(spark, small_dir, as_if_huge):
    with mock.patch.object(
        skew, "_pieces_per_key", wraps=skew._pieces_per_key
    ) as profile_spy:
        load_gold(spark, small_dir)
    keys_per_pass = [
        call.args[1]
        for call in profile_spy.call_args_list
        if "start_time" in call.args[0].columns
    ]
    assert keys_per_pass == [[["bike_id"], ["user_id"], ["station_start_id"]]]


@pytest.mark.parametrize("chart", [dashboard.top_cities, dashboard.rentals_per_day])
def test_totals_from_raw_tables_do_not_shuffle_at_gold_grain(spark, small_dir, chart):
    shuffles = [
        line
        for line in get_final_plan(chart(spark, small_dir)).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("bike_type" in line for line in shuffles)


def test_full_refresh_validates_input_before_modifying_target(
    spark, database, tmp_path
):
    raw_dir = write_raw_tables(tmp_path / "raw", {})
    pq.write_table(
        create_arrow_table([], "city_id string, city_name string"),
        tmp_path / "raw" / "cities.parquet",
    )
    database.write("previous", spark.range(1))
    with pytest.raises(
        ValueError,
        match="city_id should be bigint but is string\ncities: region .* is missing",
    ):
        loads.refresh_warehouse(spark, raw_dir, database)
    with pytest.raises(ValueError, match="bikes: the table is missing"):
        loads.refresh_warehouse(spark, str(tmp_path / "elsewhere"), database)
    assert database.tables() == ["previous"]


def test_full_refresh_rejects_target_containing_raw_tables(spark, database, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        loads.refresh_warehouse(
            spark, write_raw_tables(tmp_path / "the warehouse" / "raw", {}), database
        )


def test_legacy_summary_is_loaded_when_present(spark, tmp_path):
    raw_dir = write_raw_tables(
        tmp_path,
        {
            "daily_activity_summary_old": [
                (date(2022, 1, 1), None, None),
                (None, 1, None),
            ]
        },
    )
    assert ("daily_activity_summary_old", "silver", 1) in collect_rows(
        loads.refresh_silver(spark, raw_dir)
    )


def test_single_table_load_overwrites_existing_rows(
    spark, awkward_dir, database, tmp_path
):
    loads.load_silver_cities(spark, awkward_dir, database)
    loads.load_silver_cities(
        spark, write_raw_tables(tmp_path / "raw", DIMENSIONS), database
    )
    assert collect_rows(database.read("cities")) == [(1, "Lyon", "Region Inconnue")]


def test_count_tables_excludes_views(spark, database):
    database.create()
    assert count_tables(spark, {"empty": database}).count() == 0
    database.write("b", spark.range(3))
    database.write("a", spark.range(0))
    spark.sql(f"CREATE VIEW {database.name}.a_view AS SELECT 1 AS one")
    spark.range(1).createOrReplaceTempView("a_temporary_view")
    assert_same_rows(
        count_tables(spark, {"raw": database}), [("raw", "a", 0, 1), ("raw", "b", 3, 2)]
    )


def test_row_policies_combine_with_or_and_deny_by_default(spark):
    tables = {
        GOLD_TABLE: create_city_gold_df(
            spark, ("Lyon", 9), ("lyon", 1), ("Évry", 5), (None, 2)
        )
    }
    grants = {
        **access.GOLD_GRANTS,
        "no_policy": {GOLD_TABLE: []},
        "two_policies": {GOLD_TABLE: ["city_name = 'Lyon'", "total_rentals >= 5"]},
    }
    views = {
        role: access.filter_rows_for_role(tables, GOLD_TABLE, role, grants)
        for role in grants
    }
    assert {
        role: [row.city_name for row in view.collect()] for role, view in views.items()
    } == {
        "marketing_user": ["Lyon", "lyon", "Évry", None],
        "manager_lyon": ["Lyon"],
        "no_policy": [],
        "two_policies": ["Lyon", "Évry"],
    }


def test_missing_grant_denies_access_and_publishes_nothing(spark, tmp_path):
    tables = {"user_accounts": spark.range(1)}
    for role in ("marketing_user", "stranger"):
        with pytest.raises(PermissionError):
            access.filter_rows_for_role(tables, "user_accounts", role)
    grants = {"owner": {"user_accounts": ["true"]}, **access.GOLD_GRANTS}
    with pytest.raises(PermissionError):
        access.publish_role_rows(tables, "user_accounts", str(tmp_path), grants)
    assert list(tmp_path.iterdir()) == []


def test_audit_fails_when_role_can_read_pii(spark):
    grants = {"marketing_user": {GOLD_TABLE: ["true"], "user_accounts": []}}
    with pytest.raises(ValueError, match="audit failed"):
        access.role_visibility_audit(spark, create_city_gold_df(spark), grants)


def test_republishing_clears_rows_for_revoked_grant(spark, tmp_path):
    gold = create_city_gold_df(spark, ("Lyon", 9), ("Évry", 5))
    access.publish_gold(spark, gold, str(tmp_path))
    grants = {"marketing_user": {GOLD_TABLE: ["city_name <> 'Lyon'"]}}
    access.publish_gold(spark, gold, str(tmp_path), grants)
    row_counts = {
        role: df.count()
        for role, df in access.read_published_datasets(
            spark, str(tmp_path), GOLD_TABLE
        ).items()
    }
    assert row_counts == {"marketing_user": 1, "manager_lyon": 0}
    with pytest.raises(PermissionError):
        access.read_as_role(spark, str(tmp_path), GOLD_TABLE, "manager_lyon", grants)
