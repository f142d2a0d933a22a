"""Write, list and count the rows of tables in Spark catalog databases."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, quote_identifier
from spokehouse.operators.frames import create_empty_df, union_all
from spokehouse.session import (
    PARTITIONED_WRITE_SETTINGS,
    run_concurrently,
    temporary_settings,
)
from spokehouse.sources import files
from spokehouse.sources.parquet import write_parquet_tombstone
from spokehouse.sources.scratch import ScratchDir

GENERATION_FILE = "_generation"
TABLE_MARKERS_FOLDER = "_tables"


class Database:
    """A catalog database whose tables are Parquet directories under its location.

    Tables are registered as external, so a new session with an empty catalog can overwrite or
    :meth:`open` a previous run's tables. Marker files track which tables are current: each completed
    write records the database's generation id in a commit marker, and :meth:`clear` rotates that id.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if not name:
            raise ValueError("a database name is required")
        self.spark = spark
        self.name = name
        self._requested_location = location
        self._location: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Return a new temporary database scoped to the application's lifetime."""
        scratch_dir = ScratchDir(spark)

        def drop_from_catalog() -> None:
            if spark.sparkContext._jsc is not None:
                with suppress(Py4JError, PySparkException, ConnectionError):
                    spark.sql(f"DROP DATABASE IF EXISTS {scratch_dir.name} CASCADE")

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_from_catalog)
        return cls(spark, scratch_dir.name, scratch_dir.path)

    def create(self) -> str:
        """Create the database if it does not exist and return its location."""
        if self._location is None:
            requested_path = self._requested_location and files.qualify_path(
                self.spark, self._requested_location
            )
            location_clause = " LOCATION :folder" if requested_path else ""
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)}{location_clause}",
                args={"folder": requested_path},
            )
            actual_path = unquote(
                self.spark.catalog.getDatabase(quote_identifier(self.name)).locationUri
            )
            if (
                requested_path
                and files.qualify_path(self.spark, actual_path) != requested_path
            ):
                raise ValueError(
                    f"database {self.name} lies at {actual_path}, not at {requested_path}"
                )
            self._location = actual_path
        return self._location

    def tables(self) -> list[str]:
        """Return the sorted table names, excluding views."""
        return sorted(self._names("TABLES") - self._names("VIEWS"))

    def read(self, table: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self._qualified(table))

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        path = files.join_path(self.create(), files.validate_path_segment(table))
        files.require_safe_overwrite(self.spark, path)
        if files.exists(self.spark, self._stamp(table)):
            files.write_text(self.spark, self._stamp(table), "unfinished")
        writer = (
            df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
            if partition_by
            else df.write
        )
        with temporary_settings(
            self.spark, PARTITIONED_WRITE_SETTINGS if partition_by else {}
        ):
            writer.saveAsTable(
                self._qualified(table), format="parquet", mode="overwrite", path=path
            )
        files.write_text(self.spark, self._stamp(table), self._generation())
        return self.read(table).select(*map(column, df.columns))

    def open(self, table: str) -> DataFrame:
        """Return a table committed by any session since the last :meth:`clear`."""
        marker_path = self._stamp(table)
        if (
            not files.exists(self.spark, marker_path)
            or files.read_text(self.spark, marker_path) != self._generation()
        ):
            raise FileNotFoundError(
                f"database {self.name} holds no finished table {table}"
            )
        return self.attach(table, files.join_path(self.create(), table))

    def attach(self, table: str, path: str) -> DataFrame:
        """Register existing Parquet files as an external table, without copying them, unless the table exists."""
        self.create()
        if not self.spark.catalog.tableExists(self._qualified(table)):
            qualified_path = files.qualify_path(self.spark, path)
            files.require_input(self.spark, qualified_path)
            self.spark.catalog.createTable(
                self._qualified(table), path=qualified_path, source="parquet"
            )
            if any("=" in name for name in files.list_dir(self.spark, qualified_path)):
                self.spark.catalog.recoverPartitions(self._qualified(table))
        return self.read(table)

    def clear(self) -> None:
        """Invalidate all tables in one step, drop every view and table, and truncate the tables this database wrote."""
        location = self.create()
        files.write_text(
            self.spark, files.join_path(location, GENERATION_FILE), uuid.uuid4().hex
        )
        for view in self._names("VIEWS"):
            self.spark.sql(f"DROP VIEW IF EXISTS {self._qualified(view)}")
        for table in self.tables():
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table)}")
        written_tables = files.list_dir(
            self.spark, files.join_path(location, TABLE_MARKERS_FOLDER)
        )
        run_concurrently(
            self.spark,
            lambda table: write_parquet_tombstone(
                self.spark, files.join_path(location, table)
            ),
            written_tables,
        )

    def _generation(self) -> str:
        path = files.join_path(self.create(), GENERATION_FILE)
        return (
            files.read_text(self.spark, path)
            if files.exists(self.spark, path)
            else "first"
        )

    def _stamp(self, table: str) -> str:
        return files.join_path(
            self.create(), TABLE_MARKERS_FOLDER, files.validate_path_segment(table)
        )

    def _names(self, object_type: str) -> set[str]:
        rows = self.spark.sql(
            f"SHOW {object_type} IN {quote_identifier(self.name)}"
        ).collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    def _qualified(self, table: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(table)}"


def rebuild_layer(
    database: Database,
    tables: Mapping[str, DataFrame],
    partition_by: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Clear ``database`` and write each DataFrame as a table, partitioned by any ``partition_by`` columns it has."""

    def write_table(name: str) -> DataFrame:
        return database.write(
            name,
            tables[name],
            [key for key in partition_by if key in tables[name].columns],
        )

    database.clear()
    return run_concurrently(database.spark, write_table, tables)


def count_tables(spark: SparkSession, databases: Mapping[str, Database]) -> DataFrame:
    """Return the row count of each table, with an ordinal assigned by database label and table name."""
    labelled_tables = [
        (label, table)
        for label in sorted(databases)
        for table in databases[label].tables()
    ]
    if not labelled_tables:
        return create_empty_df(
            spark,
            "table_schema string, table_name string, row_count bigint, ordinal int",
        )
    return union_all(
        databases[label]
        .read(table)
        .select(
            F.lit(label).alias("table_schema"),
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(ordinal).alias("ordinal"),
        )
        for ordinal, (label, table) in enumerate(labelled_tables, start=1)
    )
