"""Read and write Parquet datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.columns import column
from spokehouse.operators.frames import create_empty_df
from spokehouse.sources import files

# A withdrawn dataset is replaced by a tombstone, which has no rows and none of the original columns.
TOMBSTONE_SCHEMA = "withdrawn boolean"


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a full Parquet dataset, regardless of compression codec."""
    files.require_input(spark, path)
    return spark.read.parquet(path)


def parquet_scan_columns(
    spark: SparkSession, path: str, cols: Sequence[str]
) -> DataFrame:
    """Read only the given columns; column pruning avoids reading the rest from disk."""
    return parquet_scan(spark, path).select(*map(column, cols))


def parquet_export(df: DataFrame, path: str, codec: str | None = None) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous export, and read it back."""
    spark = df.sparkSession
    files.require_safe_overwrite(spark, path)
    df.write.parquet(path, mode="overwrite", compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def write_parquet_tombstone(spark: SparkSession, path: str) -> None:
    """Overwrite a previous export with an empty tombstone dataset."""
    parquet_export(create_empty_df(spark, TOMBSTONE_SCHEMA), path)
