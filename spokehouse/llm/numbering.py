"""Assign global row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, unique_column_name
from spokehouse.sources.scratch import materialize

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
ROW_OFFSET_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a new column ``output_col`` with zero-based row numbers in the given order, breaking ties arbitrarily.

    Range partitions are sorted in parallel and materialised, so task retries cannot change the numbering. Tied rows
    are distributed by their source partition. Only the per-partition row counts are accumulated and broadcast.
    """
    source_col, partition_col, offset_col = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("origin", "part", "before")
    )
    partitioned_df = (
        df.withColumn(source_col, F.spark_partition_id())
        .repartitionByRange(*order_by, source_col)
        .drop(source_col)
    )
    indexed_df = materialize(
        partitioned_df.sortWithinPartitions(*order_by).withColumn(
            output_col, F.monotonically_increasing_id()
        )
    )
    indexed_df = indexed_df.withColumn(
        partition_col, F.shiftright(output_col, ROW_OFFSET_BITS)
    )

    row_count = F.col("count")
    offsets = (
        indexed_df.groupBy(partition_col)
        .count()
        .select(
            partition_col,
            (F.sum(row_count).over(Window.orderBy(partition_col)) - row_count).alias(
                offset_col
            ),
        )
    )
    row_number = F.col(offset_col) + F.col(output_col) % (1 << ROW_OFFSET_BITS)
    return indexed_df.join(F.broadcast(offsets), partition_col).select(
        *map(column, df.columns), row_number.alias(output_col)
    )
