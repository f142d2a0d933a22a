"""Streaming tables must converge to their batch query results regardless of arrival order or failures."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spokehouse.crosscheck import crosscheck_sql
from spokehouse.plans.silver import clean_rentals
from spokehouse.sources.raw import RAW_SCHEMAS
from spokehouse.streaming.aggregates import LiveStationDepartures
from spokehouse.streaming.ingest import LiveMarketingView
from spokehouse.streaming.live import read_raw_stream
from spokehouse.streaming.sequences import LiveConversions, LiveJourneys
from tests.awkward import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
)

# Dummy key used only in these tests.
KEY = "stream-test-key"
RENTALS = "bike_rentals"
LOGINS = "user_session_logs"


class FeedDirectory:
    """A streaming source directory where tests write Parquet files for one raw table."""

    def __init__(self, spark, tmp_path: Path, table: str):
        self.spark = spark
        self.table = table
        self.folder = tmp_path / table
        self.folder.mkdir()

    def drop(self, rows):
        file_index = len(list(self.folder.iterdir()))
        staging_path = self.folder / "_draft"
        pq.write_table(create_arrow_table(rows, RAW_SCHEMAS[self.table]), staging_path)
        staging_path.rename(self.folder / f"{file_index}.parquet")

    def drop_awkward_third(self, batch_index: int):
        rows = generate_edge_case_tables()[self.table]
        random.Random(0).shuffle(rows)
        self.drop(rows[batch_index::3])

    def feed(self):
        return read_raw_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )


def make_trip(start, end, user_id=1):
    return 1, 1, user_id, 1, 2, start, end


@pytest.mark.parametrize(
    ("length", "slide"), [("1 hour", "15 minutes"), ("50 minutes", "20 minutes")]
)
def test_departures_match_batch_aggregation_without_state_store(
    spark, tmp_path, length, slide
):
    source = FeedDirectory(spark, tmp_path, RENTALS)
    rng = random.Random(1)
    for _ in range(2):
        starts = [
            datetime(2023, 3, 25, 23) + timedelta(minutes=rng.randrange(300))
            for _ in range(200)
        ]
        source.drop(
            [
                make_trip(
                    str(start), str(start + timedelta(minutes=rng.uniform(1, 90)))
                )
                for start in starts
            ]
        )
    stream = LiveStationDepartures(spark, str(tmp_path / "live"), length, slide)
    (query,) = stream.start(source.feed())
    query.awaitTermination()

    trips = clean_rentals(spark.read.parquet(str(source.folder)))
    windows = trips.groupBy("station_start_id", F.window("start_time", length, slide))
    expected = windows.agg(
        F.count("*").alias("departures"), F.avg("duration_minutes").alias("mean")
    )
    assert_same_rows(
        stream.read(),
        collect_rows(
            expected.select("station_start_id", "window.*", "departures", "mean")
        ),
        1e-13,
    )
    assert [progress.stateOperators for progress in query.recentProgress] == [[], []]


def test_marketing_view_does_not_persist_plaintext_pii_or_key(
    spark, awkward_dir, tmp_path
):
    source = FeedDirectory(spark, tmp_path, "customer_records")
    for batch_index in range(3):
        source.drop_awkward_third(batch_index)
        view = LiveMarketingView(spark, str(tmp_path / "live"), KEY).drain(
            source.feed()
        )
    assert_matches_sql(view, awkward_dir, crosscheck_sql("marketing_view", KEY))
    for path in filter(Path.is_file, (tmp_path / "live").rglob("*")):
        assert KEY.encode() not in path.read_bytes()
        assert path.suffix != ".parquet" or pq.read_schema(path).names == view.columns


@pytest.mark.parametrize("period", ["day", "month"])
def test_late_arriving_trip_merges_journeys_across_partitions(spark, tmp_path, period):
    source = FeedDirectory(spark, tmp_path, RENTALS)
    stream = LiveJourneys(spark, str(tmp_path / "live"), period=period)
    source.drop(
        [
            make_trip("2023-11-01 00:00:00", "2024-01-31 23:40:00"),
            make_trip("2024-02-01 00:20:00", "2024-02-01 00:30:00"),
            make_trip("2024-02-01 00:45:00.000001", "2024-02-01 01:00:00"),
        ]
    )
    assert stream.drain(source.feed()).count() == 3
    source.drop([make_trip("2024-01-31 23:55:00", "2024-02-01 00:05:00")])
    source.drop([make_trip("inconnu", None)])
    assert_same_rows(
        stream.drain(source.feed()).select("journey_start", "journey_end", "trips"),
        [
            (datetime(2023, 11, 1), datetime(2024, 2, 1, 0, 30), 3),
            (datetime(2024, 2, 1, 0, 45, 0, 1), datetime(2024, 2, 1, 1), 1),
        ],
    )


def test_journeys_micro_batch_reads_only_candidate_partitions(spark, tmp_path):
    source = FeedDirectory(spark, tmp_path, RENTALS)
    stream = LiveJourneys(spark, str(tmp_path / "live"))
    daily_trips = [
        make_trip(f"2024-03-{day:02d} 10:00:00", f"2024-03-{day:02d} 11:00:00")
        for day in range(1, 13)
    ]
    source.drop(
        [
            *daily_trips,
            make_trip("2024-01-01", "2024-01-20"),
            make_trip("2024-03-01", "2024-04-02", user_id=2),
        ]
    )
    stream.drain(source.feed())
    source.drop(
        [
            make_trip(f"2024-03-{day} 11:10:00", f"2024-03-{day} 11:30:00")
            for day in ("03", "12")
        ]
    )
    with mock.patch.object(stream.table, "read", wraps=stream.table.read) as read_spy:
        assert stream.drain(source.feed()).filter("trips = 2").count() == 2
    partitions_read = set().union(
        *(call.args[0] for call in read_spy.call_args_list if call.args)
    )
    assert partitions_read == {
        "2024-03-03",
        "2024-03-04",
        "2024-03-12",
        "long-2024-04-01",
    }


def test_late_arriving_earlier_trip_updates_conversion(spark, tmp_path):
    logins = FeedDirectory(spark, tmp_path, LOGINS)
    rentals = FeedDirectory(spark, tmp_path, RENTALS)
    stream = LiveConversions(spark, str(tmp_path / "live"), period="day")
    login_time = datetime(2024, 1, 5, 23, 55)
    (query,) = stream.start(logins.feed(), rentals.feed(), every="0 seconds")

    def collect_first_trip_starts():
        query.processAllAvailable()
        return collect_rows(stream.read().select("first_trip_start"))

    try:
        rentals.drop([make_trip("2024-01-06 00:10:00", "2024-01-07")])
        assert collect_first_trip_starts() == []
        logins.drop([(1, 1, None, login_time, None)])
        assert collect_first_trip_starts() == [(datetime(2024, 1, 6, 0, 10),)]
        rentals.drop([make_trip(str(login_time), "2024-01-07")])
        assert collect_first_trip_starts() == [(login_time,)]
    finally:
        query.stop()
