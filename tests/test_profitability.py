"""Tests for revenue and cost allocation, using a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from spokehouse.analytics.profitability import city_profitability
from tests.support import assert_same_rows, write_raw_tables

MONTHLY, YEARLY, KIOSK = 1, 2, 3
LYON, EVRY, IDLE = 1, 2, 3


def make_trip(user_id, city_id, month, bike=1):
    return (
        1,
        bike,
        user_id,
        city_id,
        None,
        f"2024-{month:02d}-01",
        f"2024-{month:02d}-02",
    )


def test_revenue_and_costs_are_allocated_by_trip_count(spark, tmp_path):
    plans = [
        (MONTHLY, "Mensuel", Decimal(12)),
        (YEARLY, "Annuel", Decimal(100)),
        (KIOSK, "Journée", Decimal(3)),
    ]
    tables = {
        "cities": [
            (LYON, "Lyon", "Est"),
            (LYON, "Lyon", "Est"),
            (EVRY, "Évry", "Nord"),
            (IDLE, "Vide", "Nord"),
        ],
        "bike_stations": [
            (city_id, "Gare", "1", "1", 10, city_id) for city_id in (LYON, EVRY, IDLE)
        ],
        "subscriptions": plans * 2,
        "user_accounts": [
            (plan_id, None, None, None, "1990-01-01", None, plan_id)
            for plan_id, *_ in plans
        ]
        * 2,
        "bike_rentals": [
            *[make_trip(MONTHLY, LYON, 1)] * 2,
            make_trip(MONTHLY, EVRY, 1, bike=2),
            make_trip(MONTHLY, LYON, 2),
            make_trip(YEARLY, LYON, 1, bike=2),
            make_trip(YEARLY, EVRY, 6),
            *[make_trip(KIOSK, EVRY, 6)] * 2,
            make_trip(None, LYON, 6, bike=None),
        ],
        "bike_maintenance_logs": [
            (1, 2, None, None, Decimal(50)),
            (1, 2, None, None, Decimal(-10)),
        ],
        "marketing_campaigns": [(1, "Hiver", date(2024, 1, 20), None, Decimal(8))] * 2
        + [(2, "Avant l'ouverture", date(2022, 1, 1), None, Decimal(30))],
    }
    report_df = city_profitability(spark, write_raw_tables(tmp_path, tables))
    ranked_cities_df = report_df.filter("grain = 'city'").orderBy("per_trip_rank")
    assert [row.city_name for row in ranked_cities_df.collect()] == [
        "Évry",
        "Lyon",
        "Vide",
    ]
    columns = [
        "trips",
        "revenue_eur",
        "maintenance_eur",
        "marketing_eur",
        "margin_rank",
        "needs_advertising",
    ]
    assert_same_rows(
        report_df.select("grain", "region", "city_name", *columns),
        [
            ("city", "Est", "Lyon", 5, 8.0 + 12 + 50, 20.0, 6.0, 1, False),
            ("city", "Nord", "Évry", 4, 4.0 + 50 + 6, 20.0, 2.0, 2, False),
            ("city", "Nord", "Vide", 0, 0.0, 0.0, 0.0, 3, True),
            ("region", "Est", None, 5, 70.0, 20.0, 6.0, 1, False),
            ("region", "Nord", None, 4, 60.0, 20.0, 2.0, 2, True),
            ("unallocated", None, None, 0, 0.0, 0.0, 30.0, 1, False),
        ],
    )
