"""Shared fixtures for the Spark session and raw table directories."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from spokehouse.session import temporary_settings
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_SCALE_CONF, get_data_dir, write_raw_tables

# The suite runs thousands of tiny queries, none long enough to benefit from the optimizing JIT compiler.
SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with default planner settings and a DST time zone, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", SHORT_RUN_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "Europe/Paris")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_huge(spark):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_raw_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture
def raw_dir(request):
    """Return the directory selected by an indirect parameter: ``awkward``, ``empty``, ``small`` or ``medium``."""
    return request.getfixturevalue(f"{request.param}_dir")
