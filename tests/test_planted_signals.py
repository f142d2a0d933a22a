"""Tests that each model recovers a known signal from a small synthetic dataset that includes invalid rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from spokehouse.models.behaviour import rider_churn_risk
from spokehouse.models.durations import trip_duration_model
from spokehouse.models.failures import bike_failure_risk
from spokehouse.models.forecasts import demand_forecast, weather_demand_regression
from tests.support import write_raw_tables

DAYS = [datetime(2023, 7, 1, 12) + timedelta(days=offset) for offset in range(548)]
CAMPAIGN = (date(2024, 3, 1), date(2024, 3, 20))
REGULARS, FRAGILE_BIKES = range(10), range(3)
TRIP_MINUTES_BY_DESTINATION = {2: 6, 3: 25}


def additive_demand(degrees, rain, is_weekend, in_campaign):
    return 10 + degrees - 2 * rain + 6 * is_weekend + 3 * in_campaign


def multiplicative_demand(degrees, rain, is_weekend, in_campaign):
    return round(10 * 1.1**degrees * 0.8**rain * 1.6**is_weekend * 1.3**in_campaign)


def write_history(output_dir, demand_fn):
    rentals, forecasts, maintenance_logs = [], [], []
    for day_index, noon in enumerate(DAYS):
        degrees, rain = day_index % 5, day_index % 3
        trip_count = demand_fn(
            degrees,
            rain,
            noon.weekday() >= 5,
            CAMPAIGN[0] <= noon.date() <= CAMPAIGN[1],
        )
        forecasts += [
            (noon, 1, float(degrees), float(rain)),
            (noon, 1, float("nan"), 0.0),
            (None, 1, 50.0, None),
        ]
        for trip_index in range(trip_count):
            one_time_rider_id = 100 + day_index
            destination = 2 + trip_index % 2
            rider_id = (
                one_time_rider_id
                if trip_index == 0
                else (day_index + trip_index) % len(REGULARS)
            )
            end_time = noon + timedelta(
                minutes=TRIP_MINUTES_BY_DESTINATION[destination]
            )
            rentals.append(
                (
                    destination,
                    (day_index + trip_index) % 10,
                    rider_id,
                    1,
                    destination,
                    str(noon),
                    str(end_time),
                )
            )
        rentals.append((None, None, None, 1, 2, str(noon), "inconnu"))
        if day_index % 30 == 0:
            maintenance_logs += [
                (1, bike_id, None, str(noon), None)
                for bike_id in [*FRAGILE_BIKES, None]
            ] + [(1, 9, None, "?", None)]
    rentals.append((None, None, None, None, 99, "2024-11-01", "2024-11-02"))
    tables = {
        "bike_rentals": rentals,
        "weather_forecast_hourly": forecasts,
        "bike_maintenance_logs": maintenance_logs,
        "marketing_campaigns": [(1, "Printemps", *CAMPAIGN, None)] * 2,
        "cities": [(1, "Lyon", None)],
        "bike_stations": [
            (station_id, f"S{station_id}", f"45.0{station_id**2}", "4", 5, 1)
            for station_id in (1, 2, 3)
        ],
        "bikes": [
            (bike_id, None, None, None, None) for bike_id in [*range(10), 9, None]
        ],
    }
    return write_raw_tables(output_dir, tables)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return write_history(tmp_path_factory.mktemp("planted"), multiplicative_demand)


def test_regression_recovers_true_coefficients(spark, tmp_path):
    (fit,) = weather_demand_regression(
        spark, write_history(tmp_path, additive_demand)
    ).collect()
    assert tuple(fit) == pytest.approx((1, len(DAYS), 10, 1, -2, 6, 3, 1))


def test_forecast_captures_weather_and_weekend_effects(spark, planted_dir):
    forecast = demand_forecast(spark, planted_dir).collect()
    assert len(forecast) == 90
    assert all(
        day.predicted_trips == pytest.approx(day.trips, abs=1) for day in forecast
    )


def test_duration_model_learns_route_durations(spark, planted_dir):
    predictions = {
        (trip.id, round(trip.predicted_minutes))
        for trip in trip_duration_model(spark, planted_dir).collect()
    }
    assert {pair for pair in predictions if pair[0]} == set(
        TRIP_MINUTES_BY_DESTINATION.items()
    )
    assert all(minutes >= 2 for _, minutes in predictions)


def test_one_time_riders_have_higher_churn_risk_than_regular_riders(spark, planted_dir):
    riders = sorted(
        rider_churn_risk(spark, planted_dir).collect(), key=lambda rider: rider.risk
    )
    assert [rider.churned for rider in riders] == [False] * len(REGULARS) + [True] * 180


def test_bikes_with_recurring_failures_have_highest_risk(spark, planted_dir):
    bikes = sorted(
        bike_failure_risk(spark, planted_dir).collect(), key=lambda bike: -bike.risk
    )
    assert [bike.needs_repair for bike in bikes] == [True] * len(FRAGILE_BIKES) + [
        False
    ] * 7


def test_failure_model_trains_on_oldest_period(spark, tmp_path):
    """Bikes 0 and 1 have no history, so only the failure rates of their bike types two years earlier distinguish them."""
    bikes = [
        (bike_id, "cargo" if bike_id % 2 else "ville", None, None, None)
        for bike_id in range(40)
    ]
    maintenance_logs = [
        (1, bike_id, None, "2022-11-01", None) for bike_id in range(3, 40, 2)
    ]
    rentals = [
        (1, 99, 1, 1, 2, str(noon), str(noon + timedelta(minutes=9)))
        for noon in DAYS[::30]
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        {
            "bikes": bikes,
            "bike_maintenance_logs": maintenance_logs,
            "bike_rentals": rentals,
        },
    )
    risks = {
        bike.bike_id: bike.risk for bike in bike_failure_risk(spark, raw_dir).collect()
    }
    assert risks[1] > 2 * risks[0]


def test_duration_model_fits_long_routes_and_is_robust_to_outliers(spark, tmp_path):
    def make_rental(destination, start_time, minutes):
        return (
            destination,
            1,
            start_time.day,
            1,
            destination,
            str(start_time),
            str(start_time + timedelta(minutes=minutes)),
        )

    rentals = [make_rental(2, noon, 10) for noon in DAYS] + [
        make_rental(3, noon, 360) for noon in DAYS
    ]
    rentals += [make_rental(2, noon, 40_000) for noon in DAYS[:40]]
    predictions = trip_duration_model(
        spark, write_raw_tables(tmp_path, {"bike_rentals": rentals})
    ).collect()
    assert all(
        trip.predicted_minutes == pytest.approx(trip.duration_minutes, rel=0.15)
        for trip in predictions
    )


def test_forecast_learns_weekend_effect_from_four_weeks_of_history(spark, tmp_path):
    days = [datetime(2024, 9, 3, 12) + timedelta(days=offset) for offset in range(35)]
    start_times = [
        noon for noon in days for _ in range(30 if noon.weekday() >= 5 else 10)
    ]
    tables = {
        "bike_rentals": [
            (1, 1, 1, 1, 1, str(start_time), str(start_time + timedelta(hours=1)))
            for start_time in start_times
        ],
        "cities": [(1, "Lyon", None)],
        "bike_stations": [(1, "Gare", "45", "4", 5, 1)],
    }
    forecast = demand_forecast(spark, write_raw_tables(tmp_path, tables)).collect()
    assert len(forecast) == 7
    assert all(
        day.predicted_trips == pytest.approx(day.trips, rel=0.2) for day in forecast
    )
