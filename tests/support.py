"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
import re
import threading
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators.skew import SALT_THRESHOLD_SETTING
from spokehouse.session import temporary_settings
from spokehouse.sources import files
from spokehouse.sources.raw import LEGACY_SUMMARY, RAW_SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}

# Disable automatic broadcast joins and force salting so that small tests exercise the large-scale code paths.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    SALT_THRESHOLD_SETTING: "0",
}


def get_data_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(", "))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), re.sub(r"(\S+) (\S+)", r"`\1` \2", schema)
    )


def write_raw_tables(raw_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write the raw tables as Parquet. Omitted tables are written empty, except the optional legacy summary."""
    raw_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        if name != LEGACY_SUMMARY or name in tables:
            pq.write_table(
                create_arrow_table(tables.get(name, []), schema),
                raw_dir / f"{name}.parquet",
            )
    return str(raw_dir)


def connect_duckdb(raw_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection with the raw tables registered as views."""
    connection = duckdb.connect()
    for name in RAW_SCHEMAS:
        path = Path(raw_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def fetch_sql_rows(raw_dir: str, query: str) -> list[tuple]:
    with connect_duckdb(raw_dir) as connection:
        return connection.sql(query).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
):
    """Assert that two multisets of rows are equal. Floats use ``tolerance`` because summation order can vary."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = actual_row == expected_row or (
            len(actual_row) == len(expected_row)
            and all(
                _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
            )
        )
        assert (
            is_equal
        ), f"found {actual_row}, expected {expected_row}; {len(actual_rows)} rows against {len(expected_rows)}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"extra {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(df: DataFrame, raw_dir: str, query: str) -> None:
    """Assert that column names, types and rows match a DuckDB query over the same raw tables."""
    with connect_duckdb(raw_dir) as connection:
        result = connection.sql(query)
        duckdb_types = [str(dtype).lower() for dtype in result.types]
        expected_dtypes = [
            (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(result.columns, duckdb_types)
        ]
        assert (
            df.dtypes == expected_dtypes
        ), f"found {df.dtypes}, expected {expected_dtypes}"
        assert_same_rows(df, result.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("+- == Initial Plan ==")[0]
    )


def get_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    with temporary_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        rows_per_partition = Counter(
            row[0] for row in df.select(F.spark_partition_id(), "*").collect()
        )
    return max(rows_per_partition.values()) / rows_per_partition.total()


class InjectedFailure(Exception):
    """A failure injected by a test."""


def crash_on_publish(
    path_part: str = "", after: bool = False
) -> AbstractContextManager:
    """Inject a failure just before (or ``after``) publishing any commit file whose path contains ``path_part``."""
    original_publish = files.publish_text

    def publish_with_failure(spark: SparkSession, path: str, text: str) -> None:
        if after or path_part not in path:
            original_publish(spark, path, text)
        if path_part in path:
            raise InjectedFailure(path)

    return mock.patch.object(files, "publish_text", publish_with_failure)


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate loss of the local worker once per job, forcing all shuffle output to be recomputed."""
    scala_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = scala_context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.01):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "lost by a test"
                )

    thread = threading.Thread(target=inject_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    jobs = filter(None, map(tracker.getJobInfo, affected_job_ids))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    if not any(stage.currentAttemptId for stage in stages):
        pytest.skip("every loss came too late to make a stage run again")


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([... if isinstance(value, float) else value for value in row])
    return non_float_key, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
