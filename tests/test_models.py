"""Model tests: NumPy reference comparisons, holdout evaluation and temporal data leakage checks."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from spokehouse.crosscheck import crosscheck_sql
from spokehouse.models.behaviour import rider_churn_risk, rider_segments
from spokehouse.models.durations import trip_duration_model
from spokehouse.models.failures import bike_failure_risk
from spokehouse.models.forecasts import (
    demand_forecast,
    market_growth_projection,
    weather_demand_regression,
)
from spokehouse.sources.raw import RawTables
from tests.support import connect_duckdb, collect_rows, write_raw_tables

CUTOFF = "2024-10-01"


def table(raw_dir, query_name):
    with connect_duckdb(raw_dir) as connection:
        return connection.sql(crosscheck_sql(query_name)).df()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def make_rentals(*start_times, user_id=1):
    return [
        (1, 1, user_id, 1, 2, start_time, "2030-01-01") for start_time in start_times
    ]


def test_growth_projection_handles_insufficient_history(spark, tmp_path):
    def run_projection(case_name, *days):
        raw_dir = write_raw_tables(
            tmp_path / case_name, {"bike_rentals": make_rentals(*days)}
        )
        return [
            row[1:]
            for row in sorted(collect_rows(market_growth_projection(spark, raw_dir)))
        ]

    assert run_projection("none") == []
    assert (
        run_projection("one day per month", "2023-01-05", "2023-02-05")
        == [(None, None)] * 12
    )
    assert run_projection("one month", "2023-02-01", "2023-02-02") == [
        (0, None)
    ] * 11 + [(0, 29)]


def test_failure_risk_ranks_failing_bikes_higher(spark, medium_dir):
    maintenance_pdf = table(medium_dir, "silver_maintenance")
    predictions_pdf = bike_failure_risk(spark, medium_dir).toPandas()
    failed_bike_ids = set(
        maintenance_pdf[
            maintenance_pdf.maintenance_date.between(CUTOFF, "2024-12-29")
        ].bike_id
    )
    all_bike_ids = set(table(medium_dir, "silver_bikes").bike_id)
    assert sorted(zip(predictions_pdf.bike_id, predictions_pdf.needs_repair)) == sorted(
        (bike_id, bike_id in failed_bike_ids) for bike_id in all_bike_ids
    )
    assert compute_roc_auc(predictions_pdf.needs_repair, predictions_pdf.risk) > 0.68


@pytest.mark.parametrize("profiles", [0, 2, 5])
def test_rider_segments_handles_few_imbalanced_profiles(spark, tmp_path, profiles):
    start_times = [
        "2024-01-01 12:00:00",
        "2024-01-01 08:00:00",
        "2024-01-01 23:00:00",
        "2024-01-06 12:00:00",
        "2024-01-06",
    ]
    user_start_times = start_times[:profiles] + start_times[: min(profiles, 1)] * 300
    rentals = [
        trip
        for user_id, start_time in enumerate(user_start_times)
        for trip in make_rentals(*[start_time] * 10, user_id=user_id)
    ]
    riders = rider_segments(
        spark, write_raw_tables(tmp_path, {"bike_rentals": rentals})
    ).collect()
    assert len({row[1:] for row in riders}) == profiles
    assert {row.segment for row in riders} == set(range(min(profiles, 4)))


@pytest.fixture(scope="module")
def other_future_dir(spark, small_dir, tmp_path_factory):
    """Copy the small dataset, keeping its history but adding longer trips and more failures after the cutoff."""
    tables = {
        name: [
            tuple(row.values())
            for row in pq.read_table(Path(small_dir, f"{name}.parquet")).to_pylist()
        ]
        for name in RawTables(spark, small_dir)
    }
    holdout_rentals = [
        rental
        for rental in tables["bike_rentals"]
        if CUTOFF <= (rental[5] or "") < "2025"
    ]
    tables["bike_rentals"] += [
        (-1, *rental[1:6], "2025-06-01") for rental in holdout_rentals
    ] * 2
    tables["bike_rentals"] += [
        (-1, 1, user_id, 1, 2, CUTOFF, "2025-06-01") for user_id in range(0, 150, 2)
    ]
    tables["bike_maintenance_logs"] += [
        (-1, bike_id, None, CUTOFF, None) for bike_id in range(0, 30, 2)
    ]
    tables["bikes"] = [(*bike[:3], "maintenance", bike[4]) for bike in tables["bikes"]]
    return write_raw_tables(tmp_path_factory.mktemp("other_future"), tables)


PREDICTOR_KEY_COLUMNS = {
    demand_forecast: ["city_id", "rental_date"],
    rider_churn_risk: ["user_id"],
    bike_failure_risk: ["bike_id"],
    trip_duration_model: ["id", "start_time", "duration_minutes"],
}


@pytest.mark.parametrize("model", PREDICTOR_KEY_COLUMNS)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, small_dir, other_future_dir, model
):
    baseline, perturbed = (
        {
            tuple(row[key] for key in PREDICTOR_KEY_COLUMNS[model]): row[-1]
            for row in model(spark, raw_dir).collect()
        }
        for raw_dir in (small_dir, other_future_dir)
    )
    assert baseline and baseline == pytest.approx(
        {key: perturbed[key] for key in baseline}
    )


@pytest.mark.parametrize("model", PREDICTOR_KEY_COLUMNS)
@pytest.mark.parametrize("raw_dir", ["awkward", "empty"], indirect=True)
def test_predictions_are_finite_and_in_range(spark, raw_dir, model):
    upper_bound = 1 if model in (rider_churn_risk, bike_failure_risk) else math.inf
    assert all(
        math.isfinite(row[-1]) and 0 <= row[-1] <= upper_bound
        for row in model(spark, raw_dir).collect()
    )
