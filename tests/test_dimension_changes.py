"""Tests for applying dimension changes (CDC) to the Gold table, with manually computed expected results."""

from __future__ import annotations

import re
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from spokehouse.plans.dimension_changes import CdcGoldTable, refresh_gold_dimensions
from spokehouse.session import temporary_settings
from spokehouse.sources.raw import RAW_SCHEMAS, RawTables
from spokehouse.sources.scratch import ScratchDir
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash_on_publish,
    create_df,
    write_raw_tables,
)


def test_station_delete_promotes_duplicate_exactly_once_across_crash_and_replay(
    spark, tmp_path
):
    tables = {
        "bikes": [(1, "ville", None, None, None)],
        "bike_stations": [
            (1, "Gare", "45", "4", 9, 1),
            (2, "Gare", "45", "4", 9, 1),
            (3, "Parc", "45", "4", 9, 1),
        ],
        "cities": [(1, "Lyon", None)],
        "user_accounts": [(1, None, None, None, "1990-01-01", None, 1)],
        "subscriptions": [(1, None, None)],
        "bike_rentals": [
            (1, 1, 1, station, None, f"2024-01-0{day}", f"2024-01-0{day} 00:10:00")
            for day, station in [(1, 1), (2, 2), (3, 1), (3, 2), (4, 3)]
        ],
    }
    cdc_table = CdcGoldTable(spark, str(tmp_path / "gold"))
    cdc_table.load(RawTables(spark, write_raw_tables(tmp_path / "raw", tables)))
    changes = [
        (5, "delete", 1, *[None] * 5),
        (4, "upsert", *tables["bike_stations"][0]),
        (6, "DELETE", 3, *[None] * 5),
    ]
    schema = f"change_id bigint, operation string, {RAW_SCHEMAS['bike_stations']}"
    change_batch = {"bike_stations": create_df(spark, changes, schema)}

    with pytest.raises(InjectedFailure), crash_on_publish("versions"):
        cdc_table.apply(2, change_batch)
    for _ in range(2):
        cdc_table.apply(2, change_batch)
    result_df = cdc_table.read().selectExpr(
        "day(rental_date)", "station_name", "total_rentals", "last_delivery"
    )
    assert_same_rows(
        result_df, [(2, "Gare", 1, 2), (3, "Gare", 1, None), (4, "Parc", 1, None)]
    )
    with pytest.raises(ValueError, match="comes after"):
        cdc_table.apply(1, change_batch)


def test_many_affected_groups_are_not_broadcast_despite_small_file_size(
    spark, tmp_path
):
    station_days = [
        (station, f"2024-01-{day:02d}")
        for station in range(100)
        for day in range(1, 31)
    ]
    tables = {
        "bikes": [(1, "ville", None, None, None)],
        "bike_stations": [
            (station, f"Quai {station}", "45", "4", 9, 1) for station in range(100)
        ],
        "cities": [(1, None, None)],
        "user_accounts": [(1, None, None, None, "1990-01-01", None, 1)],
        "subscriptions": [(1, None, None)],
        "bike_rentals": [
            (1, 1, 1, station, None, day, f"{day} 00:10:00")
            for station, day in station_days
        ],
    }
    cdc_table = CdcGoldTable(spark, str(tmp_path / "gold"))
    cdc_table.load(RawTables(spark, write_raw_tables(tmp_path / "raw", tables)))
    schema = f"change_id bigint, operation string, {RAW_SCHEMAS['bikes']}"
    with (
        temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}),
        mock.patch.object(
            ScratchDir, "store", autospec=True, side_effect=ScratchDir.store
        ) as store_spy,
        mock.patch.object(
            cdc_table.gold, "replace", wraps=cdc_table.gold.replace
        ) as replace_spy,
        mock.patch.object(ScratchDir, "discard"),
    ):
        cdc_table.apply(
            1,
            {
                "bikes": create_df(
                    spark, [(1, "upsert", 1, "cargo", None, None, None)], schema
                )
            },
        )
        written_dfs = [
            call.args[1]
            for call in store_spy.call_args_list + replace_spy.call_args_list
        ]
        plans = "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in written_dfs
        )
    assert re.findall(r"BroadcastHashJoin .*\b(group|_key|row)#\d+]", plans) == []
    result_df = (
        cdc_table.read()
        .groupBy("city_name", "bike_type", "total_rentals", "last_delivery")
        .count()
    )
    assert_same_rows(result_df, [(None, "Cargo", 1, 1, len(station_days))])
