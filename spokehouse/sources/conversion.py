"""Convert CSV to Parquet and compare storage size and read time across formats."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokehouse.operators.cleaning import (
    find_first_string_and_numeric_columns,
    select_rename,
)
from spokehouse.operators.frames import union_all, union_with_label
from spokehouse.session import run_concurrently
from spokehouse.sources import files
from spokehouse.sources.csv import csv_round_trip, csv_scan, csv_scan_text, cast_columns
from spokehouse.sources.parquet import (
    parquet_export,
    parquet_scan,
    parquet_scan_columns,
)

CODECS = ("uncompressed", "snappy", "zstd")


class StoredDataset(NamedTuple):
    """A dataset's path and the DataFrame read from it."""

    path: str
    rows: DataFrame


def write_in_formats(
    df: DataFrame, out_dir: str, formats: Sequence[str] = ("csv", *CODECS)
) -> dict[str, StoredDataset]:
    """Write ``df`` to ``out_dir/<format>`` concurrently for each format, either ``csv`` or a Parquet codec."""

    def write_format(format_name: str) -> StoredDataset:
        path = files.join_path(out_dir, files.validate_path_segment(format_name))
        return StoredDataset(
            path,
            (
                csv_round_trip(df, path)
                if format_name == "csv"
                else parquet_export(df, path, format_name)
            ),
        )

    return run_concurrently(df.sparkSession, write_format, dict.fromkeys(formats))


def convert_csv(
    spark: SparkSession,
    csv_path: str,
    out_dir: str,
    codecs: Sequence[str] = CODECS,
    missing: Sequence[str] = (),
    schema: str | None = None,
    multiline: bool | None = None,
) -> dict[str, StoredDataset]:
    """Convert a CSV dataset to one Parquet dataset per codec, overwriting existing output.

    The first Parquet dataset is the source for the rest. With ``schema`` and ``multiline``, the CSV is read only once.
    """
    files.require_disjoint_paths(spark, csv_path, out_dir)
    datasets = write_in_formats(
        csv_scan(spark, csv_path, schema, missing, multiline), out_dir, codecs[:1]
    )
    return datasets | write_in_formats(
        datasets[codecs[0]].rows,
        out_dir,
        [codec for codec in codecs if codec not in datasets],
    )


def csv_to_parquet(
    spark: SparkSession, csv_path: str, out_dir: str, codecs: Sequence[str] = CODECS
) -> DataFrame:
    """Run :func:`convert_csv` and return the union of the written datasets, labelled by ``codec``."""
    datasets = convert_csv(spark, csv_path, out_dir, codecs)
    return union_with_label(
        {codec: dataset.rows for codec, dataset in datasets.items()}, "codec"
    )


def compare_storage(datasets: Mapping[str, StoredDataset], baseline: str) -> DataFrame:
    """Return each dataset's row count, size on disk and percentage size reduction relative to ``baseline``."""
    if baseline not in datasets:
        raise ValueError(f"the baseline {baseline} is not among the datasets")
    stats_df = (
        union_with_label(
            {name: _get_storage_stats(dataset) for name, dataset in datasets.items()},
            "dataset",
        )
        .groupBy("dataset")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.zeroifnull(F.sum("length")).alias("size_bytes"),
        )
    )
    size = F.col("size_bytes")
    baseline_size = F.max(F.when(F.col("dataset") == baseline, size)).over(
        Window.partitionBy()
    )
    return stats_df.select(
        "*",
        F.round(size / 1e6, 2).alias("size_mb"),
        F.round((1 - F.try_divide(size, baseline_size)) * 100, 2).alias(
            "reduction_pct"
        ),
    )


def measure_read_seconds(df: DataFrame) -> float:
    """Time a full scan of ``df`` using the noop sink. A count would let Spark prune the columns."""
    start = time.perf_counter()
    df.write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start


def scan_string_and_numeric_columns(
    spark: SparkSession, csv_path: str, parquet_paths: Mapping[str, str]
) -> DataFrame:
    """Read the first string and first numeric column from each copy of a dataset, labelled by ``dataset``.

    The schema comes from a Parquet footer when available, which avoids a schema inference pass over the CSV.
    """
    typed_df = (
        parquet_scan(spark, next(iter(parquet_paths.values())))
        if parquet_paths
        else csv_scan(spark, csv_path)
    )
    selected_columns = find_first_string_and_numeric_columns(typed_df.schema)
    datasets = {
        "csv": cast_columns(
            select_rename(csv_scan_text(spark, csv_path), selected_columns),
            dict(typed_df.dtypes),
        )
    }
    datasets |= {
        name: parquet_scan_columns(spark, path, selected_columns)
        for name, path in parquet_paths.items()
    }
    return union_with_label(datasets, "dataset")


def _get_storage_stats(dataset: StoredDataset) -> DataFrame:
    """Return the row count and each data file's size. The file listing skips marker files and opens no files."""
    files_df = dataset.rows.sparkSession.read.load(
        dataset.path, format="binaryFile", recursiveFileLookup=True
    )
    return union_all(
        [dataset.rows.agg(F.count("*").alias("row_count")), files_df.select("length")]
    )
