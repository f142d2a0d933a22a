"""Tests for audits and analytics on small synthetic datasets with manually computed expected results."""

from __future__ import annotations

import hmac
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from spokehouse.analytics import availability, demand, fleet, riders
from spokehouse.plans import dashboard
from spokehouse.plans.gold import GOLD_SCHEMA, load_gold
from spokehouse.privacy import anonymity, insights, views
from spokehouse.quality import anomalies, keys, quarantine, reconciliation
from tests.support import assert_same_rows, create_df, collect_rows, write_raw_tables

DAY = date(2024, 1, 1)
STATION = (1, "Gare", "45", "4", 10, 1)
ACCOUNT = (1, None, None, "a@mail.example", "1990-01-01", "2023-12-31", 1)
NETWORK_TABLES = {
    "bikes": [(1, "Ville", None, "available", None)],
    "bike_stations": [STATION],
    "cities": [(1, "Lyon", "Est")],
    "user_accounts": [ACCOUNT],
    "subscriptions": [(1, "Mensuel", None)],
}


def make_rental(
    start="2024-01-01 10:00:00",
    end="2024-01-01 10:10:00",
    number=1,
    bike=1,
    user=1,
    origin=1,
    destination=1,
):
    return number, bike, user, origin, destination, start, end


def make_customer(number, email=None, postal_code=None, amount=None):
    return number, None, None, email, None, postal_code, None, amount


def test_anomaly_report_counts_bad_rows_per_check(spark, tmp_path):
    tables = {
        "bike_stations": [
            STATION,
            (2, "Gare", "45,7", "4", None, 1),
            (3, None, None, "est", 5, 99),
        ],
        "bikes": [
            (1, "E-bike", None, None, None),
            (None, "Ville", None, "retired", None),
        ],
        "user_accounts": [ACCOUNT, (None, *ACCOUNT[1:4], "01/02/1920", "hier", 1)],
        "bike_rentals": [
            make_rental(),
            make_rental(end="2024-01-01 10:01:59"),
            make_rental(start=None),
            make_rental(end="inconnu"),
        ],
        "cities": [(1, "Lyon", None)],
        "weather_forecast_hourly": [(datetime(2024, 1, 1), 1, 3.0, None)],
        "bike_maintenance_logs": [(1, None, None, "31/01/2024", None)],
        "marketing_campaigns": [(1, "Hiver", DAY, None, None)],
        "subscriptions": [(1, None, None)],
        "user_session_logs": [(1, 1, None, None, 5)],
    }
    assert_same_rows(
        anomalies.anomaly_report(spark, write_raw_tables(tmp_path, tables)).filter(
            "bad_rows > 0"
        ),
        [
            *[
                ("bike_stations", check, 1, 3)
                for check in (
                    "bad_latitude",
                    "null_capacity",
                    "duplicate_station",
                    "null_station_name",
                    "null_latitude",
                    "bad_longitude",
                    "orphan_city",
                )
            ],
            *[
                ("bikes", check, 1, 2)
                for check in ("nonstandard_bike_type", "null_status", "null_bike_id")
            ],
            *[
                ("user_accounts", check, 1, 2)
                for check in ("null_user_id", "birth_year", "bad_registration_date")
            ],
            ("bike_rentals", "null_start_t", 1, 4),
            ("bike_rentals", "bad_end_t", 1, 4),
            ("bike_rentals", "invalid_trip", 3, 4),
            ("cities", "null_region", 1, 1),
            ("weather_forecast_hourly", "null_precipitation_mm", 1, 1),
            ("bike_maintenance_logs", "null_bike_id", 1, 1),
            ("bike_maintenance_logs", "bad_report_date", 1, 1),
            ("marketing_campaigns", "null_budget_eur", 1, 1),
            ("subscriptions", "null_subscription_type", 1, 1),
            ("user_session_logs", "null_login_time", 1, 1),
            ("user_session_logs", "null_device_type", 1, 1),
        ],
    )


def test_quarantine_reports_first_matching_reason(spark, tmp_path):
    rejected_by_reason = {
        "missing_time": make_rental(start="inconnu", end=None),
        "unreadable_time": make_rental(start="01/01/2024", bike=None),
        "not_after_start": make_rental(end="2024-01-01 10:00:00"),
        "too_short": make_rental(end="2024-01-01 10:01:59.9", user=9),
        "no_bike": make_rental(bike=9, origin=9),
        "no_station": make_rental(origin=None, user=9),
        "no_user": make_rental(user=9),
        "no_subscription": make_rental(user=2),
    }
    tables = {
        "bike_rentals": [
            make_rental(),
            make_rental(number=None),
            *rejected_by_reason.values(),
        ],
        "user_accounts": [ACCOUNT, (2, *ACCOUNT[1:6], 9)],
    }
    result_df = quarantine.rental_quarantine(
        spark, write_raw_tables(tmp_path, NETWORK_TABLES | tables)
    )
    assert_same_rows(
        result_df, [(*row, reason) for reason, row in rejected_by_reason.items()]
    )


def test_key_audits_detect_duplicates_and_orphans(spark, tmp_path):
    rentals = [
        make_rental(),
        make_rental(),
        make_rental(bike=8),
        make_rental(number=None, bike=8),
        make_rental(number=None, bike=None, user=7),
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        NETWORK_TABLES | {"bike_rentals": rentals, "cities": [(1, "Lyon", None)] * 2},
    )
    assert_same_rows(
        keys.duplicate_key_audit(spark, raw_dir),
        [("bike_rentals", 1, 3, 2), ("cities", 1, 2, 1)],
    )
    orphans = collect_rows(keys.orphan_reference_audit(spark, raw_dir))
    assert len(orphans) == 11
    assert sorted(row for row in orphans if any(row[3:])) == [
        ("bike_rentals", "bike_id", 5, 1, 2, 1),
        ("bike_rentals", "user_id", 5, 0, 1, 1),
    ]


def test_reconciliation_reports_tampered_gold_count_as_unexplained(spark, tmp_path):
    rentals = [
        make_rental(),
        make_rental(number=None),
        make_rental(bike=9),
        make_rental(end=None),
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        NETWORK_TABLES | {"bike_rentals": rentals, "user_accounts": [ACCOUNT] * 3},
    )
    assert collect_rows(reconciliation.gold_reconciliation(spark, raw_dir)) == [
        (DAY, 4, 1, 1, 1, 2, 3, 0)
    ]
    tampered_df = load_gold(spark, raw_dir).withColumn("total_rentals", F.lit(8))
    assert collect_rows(
        reconciliation.gold_reconciliation(spark, raw_dir, tampered_df)
    ) == [(DAY, 4, 1, 1, 1, 2, 8, 5)]


def test_forecast_gaps_include_leading_trailing_and_full_range_gaps(spark, tmp_path):
    def make_timestamp(hour):
        return datetime(2024, 1, 1, hour)

    tables = {
        "cities": [(1, "Lyon", None), (2, "Évry", None)],
        "bike_stations": [STATION, (2, *STATION[1:5], 2)],
        "bike_rentals": [
            make_rental(str(make_timestamp(hour)), "2024-01-02", origin=origin)
            for origin, hour in [(1, 3), (1, 3), (1, 5), (1, 12), (2, 7), (2, 9)]
        ],
        "weather_forecast_hourly": [
            (make_timestamp(hour), city, 1.0, 0.0)
            for city in (1, 99)
            for hour in (0, 5, 6, 9, 20)
        ],
    }
    assert_same_rows(
        reconciliation.forecast_gaps(spark, write_raw_tables(tmp_path, tables)),
        [
            (1, make_timestamp(3), make_timestamp(4), 2, 2),
            (1, make_timestamp(7), make_timestamp(8), 2, 0),
            (1, make_timestamp(10), make_timestamp(12), 3, 1),
            (2, make_timestamp(7), make_timestamp(9), 3, 2),
        ],
    )


def test_avg_duration_returns_unweighted_and_weighted_means(spark):
    groups = [("Lyon", 1, 10.0), ("Lyon", 3, 20.01), (None, 0, 5.0)]
    gold_df = create_df(
        spark,
        [(DAY, city, "", "", "", total, mean, 1) for city, total, mean in groups],
        GOLD_SCHEMA,
    )
    assert_same_rows(
        dashboard.avg_duration_by_city(spark, gold_df),
        [("Lyon", 4, 15.01, 17.51), (None, 0, 5.0, None)],
    )


def test_weather_impact_uses_max_values_per_hour(spark, tmp_path):
    forecasts = [
        (10, -1.0, 0.0),
        (10, -7.0, 0.2),
        (11, -4.0, 1.0),
        (12, 9.9, None),
        (13, float("nan"), 0.0),
    ]
    tables = {
        "weather_forecast_hourly": [
            (datetime(2024, 1, 1, hour), 1, *measures) for hour, *measures in forecasts
        ],
        "bike_rentals": [
            make_rental(),
            make_rental(),
            make_rental(end="2024-01-01 10:40:00"),
            make_rental("2024-01-01 13:00:00", "2024-01-02"),
        ],
    }
    result_df = demand.weather_impact(
        spark, write_raw_tables(tmp_path, NETWORK_TABLES | tables)
    )
    assert_same_rows(
        result_df, [(1, -5.0, True, 2, 3, 1.5, 20.0), (1, 5.0, False, 1, 0, 0.0, None)]
    )


def test_fleet_usage_maintenance_and_fault_metrics(spark, tmp_path):
    bikes = [
        (1, "Ville", "ok"),
        (1, "Ville", "retired"),
        (2, "Ville", "ok"),
        (3, "Ville", "ok"),
        (4, None, "ok"),
    ]
    maintenance_logs = [
        (1, " Freins : usés", 30),
        (1, "FREINS", -10),
        (2, "Chaîne", None),
        (2, ": ?", 5),
        (9, "Pneu", 1),
    ]
    tables = {
        "bikes": [
            (bike_id, bike_type, None, status, None)
            for bike_id, bike_type, status in bikes
        ],
        "bike_rentals": [make_rental(), make_rental("2024-01-02", "2024-01-03", bike=2)]
        + [make_rental("2024-02-01", "2024-02-02", bike=9)],
        "bike_maintenance_logs": [
            (1, bike_id, issue, None, cost and Decimal(cost))
            for bike_id, issue, cost in maintenance_logs
        ],
    }
    raw_dir = write_raw_tables(tmp_path, tables)
    assert_same_rows(
        fleet.fleet_status_usage(spark, raw_dir),
        [
            ("Ville", "ok", 3, 2, 1, 1, 1),
            ("Ville", "retired", 1, 1, 0, 1, 0),
            (None, "ok", 1, 0, 1, 0, 0),
        ],
    )
    assert_same_rows(
        fleet.maintenance_by_bike_type(spark, raw_dir),
        [
            ("Ville", 3, 4, 2, Decimal("25.00"), 2000.0, "freins"),
            (None, 1, 0, 0, Decimal("0.00"), None, None),
        ],
    )
    assert_same_rows(
        fleet.faults_by_bike_status(spark, raw_dir),
        [
            ("Ville", "ok", "freins", 3, 2, 1, Decimal("20.00"), 1 / 3),
            ("Ville", "ok", "chaîne", 3, 1, 1, Decimal("0.00"), 1 / 3),
            ("Ville", "ok", None, 3, 1, 1, Decimal("5.00"), 1 / 3),
            ("Ville", "retired", "freins", 1, 2, 1, Decimal("20.00"), 1.0),
            (None, "ok", None, 1, 0, 0, Decimal("0.00"), 0.0),
        ],
    )


def test_cohort_retention_counts_distinct_riders_per_month_since_registration(
    spark, tmp_path
):
    registrations = [
        (1, "2023-12-31"),
        (1, "2024-06-01"),
        (2, "01/12/2023"),
        (3, "2023-12-05"),
        (4, None),
    ]
    tables = {
        "user_accounts": [
            (user_id, *ACCOUNT[1:5], registration_date, 1)
            for user_id, registration_date in registrations
        ],
        "bike_rentals": [
            make_rental(),
            make_rental(),
            make_rental(user=2),
            make_rental(user=4),
            make_rental("2023-11-30", "2023-12-01"),
        ],
        "rentals_archive_2022": [(1, 1, 1, "2023-12-01", "2023-12-02")],
    }
    result_df = riders.rider_cohort_retention(spark, write_raw_tables(tmp_path, tables))
    assert_same_rows(
        result_df,
        [(date(2023, 12, 1), 0, 3, 1, 1 / 3), (date(2023, 12, 1), 1, 3, 2, 2 / 3)],
    )


def test_region_rollup_deduplicates_riders_across_cities(spark, tmp_path):
    tables = {
        "cities": [(1, "Lyon", "Est"), (2, "Dijon", "Est")],
        "bike_stations": [STATION, (2, *STATION[1:5], 2)],
        "user_accounts": [ACCOUNT, ACCOUNT, (2, *ACCOUNT[1:]), (3, *ACCOUNT[1:6], 2)],
        "subscriptions": [(1, "Mensuel", None), (2, "Annuel", None)],
        "bike_rentals": [
            make_rental(),
            make_rental(origin=2),
            make_rental(user=2),
            make_rental(user=3),
        ],
    }
    assert_same_rows(
        riders.subscriptions_by_area(spark, write_raw_tables(tmp_path, tables)),
        [
            ("city", "Est", "Lyon", "Mensuel", 2, 2, 2 / 3, 1),
            ("city", "Est", "Lyon", "Annuel", 1, 1, 1 / 3, 2),
            ("city", "Est", "Dijon", "Mensuel", 1, 1, 1.0, 1),
            ("region", "Est", None, "Mensuel", 3, 2, 2 / 3, 1),
            ("region", "Est", None, "Annuel", 1, 1, 1 / 3, 2),
        ],
    )


def test_bike_type_mix_compares_station_and_city_shares(spark, tmp_path):
    tables = {
        "bikes": [(1, "Ville", None, None, None), (2, None, None, None, None)] * 2,
        "bike_stations": [STATION, (2, "Parc", *STATION[2:])],
        "bike_rentals": [
            make_rental(),
            make_rental(bike=2, destination=2),
            make_rental(origin=2),
            make_rental(origin=2),
            make_rental(bike=9),
        ],
    }
    assert_same_rows(
        availability.station_bike_type_mix(
            spark, write_raw_tables(tmp_path, NETWORK_TABLES | tables)
        ),
        [
            (1, "Gare", "Ville", 1, 1, 3, 0.5, 0.75),
            (1, "Gare", None, 1, 1, 0, 0.5, 0.25),
            (1, "Parc", "Ville", 2, 2, 0, 1.0, 0.75),
            (1, "Parc", None, 2, 0, 1, 0.0, 0.25),
        ],
    )


def test_availability_uses_last_destination_and_excludes_active_rentals(
    spark, tmp_path
):
    rentals = [
        make_rental(destination=2),
        make_rental("2024-01-03 09:00:00", "2024-01-05", origin=2, destination=3),
    ]
    rentals += [
        make_rental(f"2024-01-0{day}", "2024-01-09", bike=9) for day in (2, 4, 5)
    ]
    result_df = availability.station_bike_availability(
        spark, write_raw_tables(tmp_path, NETWORK_TABLES | {"bike_rentals": rentals})
    )
    expected = [(1, 1, 0, 1), (2, 2, 1, 0), (3, 2, 1, 1), (5, 3, 1, 0)]
    assert_same_rows(
        result_df,
        [
            (date(2024, 1, day), station, "Ville", *counts)
            for day, station, *counts in expected
        ],
    )


def test_customers_match_riders_on_normalised_email(spark, tmp_path):
    purchases = [
        (" A@Mail.Example ", 5.0),
        ("a@mail.example", None),
        ("b@mail.example", 1.0),
        ("inconnu", 1.0),
    ]
    tables = {
        "customer_records": [
            make_customer("1", email, amount=amount) for email, amount in purchases
        ],
        "user_accounts": [
            ACCOUNT,
            ACCOUNT,
            (2, *ACCOUNT[1:]),
            (3, None, None, "inconnu", *ACCOUNT[4:]),
        ],
        "bike_rentals": [
            make_rental(),
            make_rental(),
            make_rental(user=2),
            make_rental(user=3),
        ],
    }
    result_df = insights.match_customers_to_riders(
        spark, write_raw_tables(tmp_path, tables), "made-up-key"
    )
    assert collect_rows(result_df) == [
        (hmac.digest(b"made-up-key", b"a@mail.example", "sha256").hex(), 2, 5.0, 2, 3)
    ]


def test_k_anonymity_suppresses_amount_band_then_area_for_small_groups(spark, tmp_path):
    purchases = [
        ("1", "69001", 11.0),
        ("2", "69002", 19.0),
        ("3", "69001", 25.0),
        ("4", "69001", 99.0),
    ]
    purchases += [("5", "75001", 11.0)] * 2
    raw_dir = write_raw_tables(
        tmp_path,
        {
            "customer_records": [
                make_customer(customer_id, None, *quasi_identifiers)
                for customer_id, *quasi_identifiers in purchases
            ]
        },
    )
    assert_same_rows(
        anonymity.anonymous_purchases(spark, raw_dir, min_customers=2),
        [("69", 10.0, "none"), ("69", None, "amount"), (None, None, "amount_and_area")]
        * 2,
    )


def test_masked_ids_exclude_plaintext_id(spark, tmp_path):
    masked_df = views.masked_ids(
        spark,
        write_raw_tables(tmp_path, {"customer_records": [make_customer("0012345")]}),
    )
    assert collect_rows(masked_df) == [("XXX2345",)]
