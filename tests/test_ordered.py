"""Tests for order-dependent aggregates: correctness against plain Python and partition balance under key skew."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.operators.ordered import (
    aggregate_running_sum_by_chunk,
    with_preceding_max,
    exact_median,
)
from spokehouse.operators.regression import fit_least_squares
from spokehouse.session import temporary_settings
from tests.support import (
    assert_same_rows,
    create_df,
    get_largest_task_share,
    collect_rows,
)


def generate_skewed_rows(hot_share, count=20_000):
    rng = random.Random(3)
    return [
        (
            None if rng.random() < hot_share else rng.randrange(500),
            position,
            rng.randrange(-50, 50) + position // 100,
        )
        for position in range(count)
    ]


@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_with_preceding_max(spark, hot_share):
    rows = generate_skewed_rows(hot_share)
    max_by_key = {}
    expected = []
    for key, position, value in rows:
        expected.append((key, position, value, max_by_key.get(key)))
        max_by_key[key] = max(value, max_by_key.get(key, value))
    df = create_df(spark, rows, "key int, position int, value int")
    chunk = F.floor(F.col("position") / 100)
    result_df = with_preceding_max(
        df, F.col("value"), "highest", keys=["key"], order_by=["position"], chunk=chunk
    )
    assert_same_rows(result_df, expected)
    assert get_largest_task_share(result_df) < 0.25


@pytest.mark.parametrize(
    ("count", "hot_share"), [(20_000, 0), (60_000, 0), (60_000, 0.08), (60_000, 0.5)]
)
def test_with_preceding_max_bounds_rows_per_task_as_input_grows(
    spark, count, hot_share
):
    rows = generate_skewed_rows(hot_share, count)
    max_by_key = {}
    expected = []
    for key, position, value in rows:
        expected.append((key, position, value, max_by_key.get(key)))
        max_by_key[key] = max(value, max_by_key.get(key, value))
    df = create_df(spark, rows + rows[::10], "key int, position int, value int")
    chunk = F.floor(F.col("position") / 100)
    with temporary_settings(spark, {"spark.spokehouse.rowsPerTask": "1000"}):
        result_df = with_preceding_max(
            df,
            F.col("value"),
            "highest",
            keys=["key"],
            order_by=["position"],
            chunk=chunk,
        )
        actual = collect_rows(result_df.select("*", F.spark_partition_id()))
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row[-1] for row in actual).values()) < 2000


def test_chunked_running_sum_recovers_overall_minimum(spark):
    rows = generate_skewed_rows(0.5, 3000)
    deltas_by_key = defaultdict(list)
    for key, _, value in rows:
        deltas_by_key[key].append(value - 15)
    chunks_df = aggregate_running_sum_by_chunk(
        create_df(spark, rows, "key int, position int, value int"),
        F.col("value") - 15,
        [F.min("balance").alias("lowest")],
        keys=["key"],
        order_by=["position"],
        chunk=F.floor(F.col("position") / 100),
    )
    min_balance_df = chunks_df.groupBy("key").agg(
        F.min(F.col("opening") + F.col("lowest"))
    )
    assert_same_rows(
        min_balance_df,
        [(key, min(accumulate(deltas))) for key, deltas in deltas_by_key.items()],
    )


def test_exact_median(spark):
    rng = random.Random(5)
    groups = {
        "single": [4.0],
        "far apart": [2.0, 1e9],
        "ties at the middle": [1.0, 2.0, 2.0, 2.0, 9.0, 9.0],
        "ties on each side": [1.0, 1.0, 3.0, 3.0],
        "signs": [-5.0, -0.5, 0.0, 0.25, None],
        "one narrow band": [15 + rng.random() / 1000 for _ in range(1000)],
    }
    groups |= {
        f"random {size}": [rng.randrange(40) / 3 for _ in range(size)]
        for size in range(1, 40)
    }
    df = create_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, value double",
    )
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in non_null_values.items()
    ]
    assert_same_rows(exact_median(df, ["key"], "value"), expected, tolerance=1e-15)


def test_least_squares_matches_numpy_and_detects_rank_deficiency(spark):
    rng = np.random.default_rng(0)
    x = rng.normal([1e6, 0], [1, 1e-3], size=(50, 2))
    y = x @ [2, -300] + rng.normal(size=50)
    groups = {
        "regular": zip(x[:, 0], x[:, 1], y),
        "constant target": zip(x[:, 0], x[:, 1], [3.0] * 50),
        "constant feature": zip(x[:, 0], [0.1] * 50, y),
        "collinear": zip(x[:, 1], 3 * x[:, 1] + 1, y),
        "too few rows": zip(x[:2, 0], x[:2, 1], y),
    }
    rows = [(name, *map(float, row)) for name, group in groups.items() for row in group]
    df = create_df(spark, rows, "name string, a double, b double, y double")
    fits = {
        fit.name: fit
        for fit in fit_least_squares(df, ["name"], ["a", "b"], "y").collect()
    }

    slopes, (residual,), *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean())
    assert fits["regular"].slopes == pytest.approx(slopes)
    assert fits["regular"].intercept == pytest.approx(
        y.mean() - x.mean(axis=0) @ slopes
    )
    assert fits["regular"].r_squared == pytest.approx(1 - residual / (50 * y.var()))
    assert (fits["constant target"].intercept, fits["constant target"].r_squared) == (
        3,
        None,
    )
    for name in ("constant feature", "collinear", "too few rows"):
        assert (fits[name].intercept, fits[name].slopes, fits[name].r_squared) == (
            None,
            None,
            None,
        )
