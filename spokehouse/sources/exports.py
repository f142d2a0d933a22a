"""File format jobs for the raw tables. Output goes to a scratch directory unless a path is given."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources import files
from spokehouse.sources.conversion import compare_storage, write_in_formats
from spokehouse.sources.csv import csv_round_trip
from spokehouse.sources.parquet import parquet_scan, parquet_scan_columns
from spokehouse.sources.raw import raw_path, read_raw
from spokehouse.sources.scratch import get_output_or_scratch_dir


def export_table_as_csv(
    spark: SparkSession,
    raw_dir: str,
    table: str = "bike_maintenance_logs",
    out_dir: str | None = None,
) -> DataFrame:
    """Export a raw table (the maintenance logs by default) as standard CSV and read it back."""
    return csv_round_trip(
        read_raw(spark, raw_dir, table), _resolve_output_dir(spark, raw_dir, out_dir)
    )


def storage_report(
    spark: SparkSession,
    raw_dir: str,
    table: str = "bike_rentals",
    out_dir: str | None = None,
) -> DataFrame:
    """Write a raw table as CSV and as Parquet with each codec, and compare sizes against the CSV baseline."""
    outputs = write_in_formats(
        read_raw(spark, raw_dir, table), _resolve_output_dir(spark, raw_dir, out_dir)
    )
    return compare_storage(outputs, baseline="csv")


def read_table_with_file_schema(
    spark: SparkSession, raw_dir: str, table: str = "bike_rentals"
) -> DataFrame:
    """Read a raw table using the schema stored in its files instead of the declared schema."""
    return parquet_scan(spark, raw_path(raw_dir, table))


def read_columns_with_file_schema(
    spark: SparkSession,
    raw_dir: str,
    table: str = "bike_rentals",
    cols: Sequence[str] = ("start_t", "rental_id"),
) -> DataFrame:
    """Read only the given columns of a raw table, using column pruning."""
    return parquet_scan_columns(spark, raw_path(raw_dir, table), cols)


def _resolve_output_dir(spark: SparkSession, raw_dir: str, out_dir: str | None) -> str:
    resolved_dir = get_output_or_scratch_dir(spark, out_dir)
    files.require_disjoint_paths(spark, raw_dir, resolved_dir)
    return resolved_dir
