"""Edge case tests for the analytics queries, using datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from spokehouse.analytics import cities, demand, fleet, riders, stations
from tests.support import assert_same_rows, get_final_plan, write_raw_tables

SINGLE_CITY_TABLES = {
    "cities": [(1, "Lyon", None)],
    "bike_stations": [(1, "Gare", "45", "4", 10, 1)],
}


def make_timestamp(hour, minute=0, day=1):
    return datetime(2024, 1, day, hour, minute)


def make_trip(start, end, origin=1, destination=2):
    return 1, 1, 1, origin, destination, str(start), str(end)


def test_overlap_is_measured_against_all_earlier_trips(spark, tmp_path):
    rentals = [
        make_trip(make_timestamp(8), make_timestamp(12)),
        *[make_trip(make_timestamp(9), make_timestamp(10))] * 2,
        make_trip(make_timestamp(11), make_timestamp(13)),
        make_trip(make_timestamp(13), make_timestamp(14)),
    ]
    overlaps_df = fleet.overlapping_bike_trips(
        spark, write_raw_tables(tmp_path, {"bike_rentals": rentals})
    )
    assert_same_rows(
        overlaps_df,
        [
            (1, make_timestamp(9), make_timestamp(10), make_timestamp(12), 60.0),
            (1, make_timestamp(11), make_timestamp(13), make_timestamp(12), 60.0),
        ],
    )


def test_no_relocation_after_trip_with_null_end_station(spark, tmp_path):
    rentals = [
        make_trip(make_timestamp(8), make_timestamp(9), 1, 2),
        make_trip(make_timestamp(9), make_timestamp(10), 3, None),
        make_trip(make_timestamp(11), make_timestamp(12), 4, 5),
    ]
    relocations_df = fleet.bike_relocations(
        spark, write_raw_tables(tmp_path, {"bike_rentals": rentals})
    )
    assert_same_rows(relocations_df, [(1, make_timestamp(9), make_timestamp(9), 2, 3)])


def test_trip_on_repair_day_counts_towards_that_repair(spark, tmp_path):
    tables = {
        "bike_rentals": [
            make_trip(make_timestamp(20, day=day), make_timestamp(21, day=day))
            for day in (1, 2, 3, 9)
        ],
        "bike_maintenance_logs": [
            (1, 1, None, f"2024-01-0{day} 08:00:00", None) for day in (2, 2, 5, 6)
        ],
    }
    assert_same_rows(
        fleet.usage_between_repairs(spark, write_raw_tables(tmp_path, tables)).drop(
            "bike_id"
        ),
        [
            (date(2024, 1, 2), 2, None, 2, 120.0),
            (date(2024, 1, 5), 1, date(2024, 1, 2), 1, 60.0),
            (date(2024, 1, 6), 1, date(2024, 1, 5), 0, 0.0),
        ],
    )


def test_peak_includes_overnight_trips_and_excludes_just_ended_trips(spark, tmp_path):
    rentals = [
        make_trip(make_timestamp(23), make_timestamp(9, day=2)),
        make_trip(make_timestamp(7, day=2), make_timestamp(8, day=2)),
        make_trip(make_timestamp(8, day=2), make_timestamp(10, day=2)),
    ]
    peaks_df = cities.city_peak_bikes_in_use(
        spark,
        write_raw_tables(tmp_path, SINGLE_CITY_TABLES | {"bike_rentals": rentals}),
    )
    assert_same_rows(
        peaks_df,
        [
            (1, date(2024, 1, 1), 1, make_timestamp(23)),
            (1, date(2024, 1, 2), 2, make_timestamp(7, day=2)),
        ],
    )


def test_arrival_offsets_departure_at_same_timestamp(spark, tmp_path):
    rentals = [
        make_trip(make_timestamp(7), make_timestamp(8), None, 1),
        *[make_trip(make_timestamp(8), make_timestamp(9), 1, None)] * 2,
        *[make_trip(make_timestamp(9), make_timestamp(10), None, 1)] * 3,
    ]
    imbalance_df = stations.station_daily_imbalance(
        spark, write_raw_tables(tmp_path, {"bike_rentals": rentals})
    )
    assert_same_rows(imbalance_df, [(1, date(2024, 1, 1), 2, 4, 1, 2)])


def test_login_timestamp_ties_are_broken_by_session_then_device(spark, tmp_path):
    logins = [(None, "web"), (5, "borne"), (5, "mobile"), (4, "web")]
    tables = {
        "user_session_logs": [
            (session_id, 1, device, make_timestamp(8), None)
            for session_id, device in logins
        ],
        "bike_rentals": [
            make_trip(make_timestamp(8, minute), make_timestamp(9))
            for minute in (15, 16)
        ],
    }
    attributed_df = riders.trip_device_attribution(
        spark, write_raw_tables(tmp_path, tables)
    ).drop("id", "user_id")
    assert_same_rows(
        attributed_df,
        [
            (make_timestamp(8, 15), 5, "mobile", make_timestamp(8)),
            (make_timestamp(8, 16), None, None, None),
        ],
    )


def test_campaign_baseline_is_preceding_period_of_equal_length(spark, tmp_path):
    tables = {
        "bike_rentals": [
            make_trip(make_timestamp(8, day=day), make_timestamp(9, day=day))
            for day in (2, 3, 4, 5, 6, 6, 6, 6, 7)
        ],
        "marketing_campaigns": [
            (1, "A", date(2024, 1, 5), end, Decimal(30))
            for end in (date(2024, 1, 6), None)
        ],
    }
    impact_df = demand.campaign_impact(spark, write_raw_tables(tmp_path, tables))
    assert_same_rows(
        impact_df.select(impact_df.columns[4:]),
        [(5, 2, 150.0, 10.0), (None, None, None, None)],
    )


def test_multi_step_jobs_scan_rentals_once(spark, small_dir):
    for job in (
        stations.station_flows,
        stations.station_daily_imbalance,
        cities.city_peak_bikes_in_use,
    ):
        plan_lines = get_final_plan(job(spark, small_dir)).splitlines()
        assert (
            sum("FileScan" in line and "start_t" in line for line in plan_lines) == 1
        ), job.__name__
