"""Tests that approximate metrics stay within their stated tolerance of the exact values."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse.analytics import estimates
from spokehouse.quality.profile import NULL_PLACEHOLDERS, column_profile
from spokehouse.session import temporary_settings
from tests.support import LARGE_SCALE_CONF


def close_to(exact):
    return pytest.approx(exact, abs=max(2, 0.05 * exact))


@pytest.mark.parametrize(
    ("raw_dir", "settings"),
    [("awkward", {}), ("empty", {}), ("medium", LARGE_SCALE_CONF)],
    indirect=["raw_dir"],
)
def test_column_profile(spark, raw_dir, settings):
    with temporary_settings(spark, settings):
        profiles = column_profile(spark, raw_dir).collect()
    assert len(profiles) == 63
    for profile in profiles:
        arrow_column = pq.read_table(
            Path(raw_dir, f"{profile.table_name}.parquet"),
            columns=[profile.column_name],
        )[0]
        values = arrow_column.drop_null().to_pylist()
        string_stats = (None, None)
        if arrow_column.type == "string":
            placeholder_count = sum(
                value.strip(" ").lower() in NULL_PLACEHOLDERS for value in values
            )
            string_stats = placeholder_count, max(map(len, values), default=None)
        assert profile[2:6] == (
            len(arrow_column),
            arrow_column.null_count,
            *string_stats,
        )
        assert profile.approx_distinct == close_to(len(set(map(str, values))))


def test_saturated_sketches_are_accurate_regardless_of_duplicates_and_order(spark):
    def estimate_total_riders(rides_df):
        rental_date = F.date_from_unix_date((F.col("id") % 3).cast("int")).alias(
            "rental_date"
        )
        sketch = F.theta_sketch_agg("id", estimates.SKETCH_LG_ENTRIES).alias("riders")
        sketches_df = rides_df.groupBy(
            F.lit("Lyon").alias("city_name"), rental_date
        ).agg(F.count("*").alias("trips"), sketch)
        return (
            estimates.riders_from_sketches(sketches_df)
            .filter("grain = 'total'")
            .first()
            .approx_riders
        )

    rides_df = spark.range(300_000)
    assert (
        estimate_total_riders(rides_df)
        == estimate_total_riders(rides_df.union(rides_df).repartition(5))
        == close_to(300_000)
    )
