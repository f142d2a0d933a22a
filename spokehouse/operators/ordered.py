"""Order-dependent aggregates that avoid sorting all rows of a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.frames import count_by_group, union_all
from spokehouse.operators.skew import estimate_salt_buckets, estimate_shuffle_partitions

# Resolution of the log-scale median histogram: a bucket's bounds differ by about one part in this many.
BUCKETS_PER_LOG_UNIT = 256


def with_preceding_max(
    df: DataFrame,
    value: Column,
    out: str,
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    profile: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows and add the maximum ``value`` over the preceding rows with the same key.

    Equivalent to a window partitioned by ``keys``, but hot keys are split into independently sorted
    chunks. ``chunk`` must be non-decreasing in ``order_by``, such as a timestamp truncated to the hour.
    Each chunk is seeded with one extra row holding the maximum of all preceding chunks.

    The partition count scales with the row count, so the data per task does not grow with the input.
    """

    def preceding_max(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("_value").over(window)

    profile = df if profile is None else profile
    num_partitions = estimate_shuffle_partitions(profile)
    salt_buckets = estimate_salt_buckets(profile, keys, num_partitions)
    if salt_buckets is None:
        records = (
            df.repartition(num_partitions, *keys).distinct().withColumn("_value", value)
        )
        return records.select(*df.columns, preceding_max(keys, order_by).alias(out))

    records = df.withColumn("_chunk", F.when(salt_buckets > 1, chunk))
    # Duplicate rows share a chunk, so deduplicate hot keys before repartitioning sends all copies to one task.
    hot_df = records.filter(salt_buckets > 1).distinct()
    cold_df = records.filter(salt_buckets == 1)
    records = union_all([hot_df, cold_df]).withColumns(
        {"_value": value, "_is_row": F.lit(True)}
    )
    seed_df = (
        hot_df.groupBy(*keys, "_chunk")
        .agg(F.max(value).alias("_value"))
        .withColumns(
            {"_value": preceding_max(keys, ["_chunk"]), "_is_row": F.lit(False)}
        )
    )
    chunked_df = (
        union_all([records, seed_df])
        .repartition(num_partitions, *keys, "_chunk")
        .distinct()
    )
    windowed_df = chunked_df.withColumn(
        out, preceding_max([*keys, "_chunk"], ["_is_row", *order_by])
    )
    return windowed_df.filter("_is_row").select(*df.columns, out)


def aggregate_running_sum_by_chunk(
    df: DataFrame,
    delta: Column,
    agg_exprs: Sequence[Column],
    *,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Aggregate each key's running sum of ``delta`` into one row per key and chunk.

    ``agg_exprs`` are evaluated per chunk and can reference ``balance``, the running sum within the chunk.
    The output column ``opening`` is the sum of all preceding chunks; add it to get the overall balance.
    Chunks are sorted independently, so the per-key sort handles only one row per chunk.
    """
    chunk_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    key_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("_chunk", chunk)
        .withColumn("balance", F.sum(delta).over(chunk_window))
        .groupBy(*keys, "_chunk")
        .agg(F.sum(delta).alias("_total"), *agg_exprs)
        .withColumn("opening", F.coalesce(F.sum("_total").over(key_window), F.lit(0)))
        .drop("_chunk", "_total")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``row_count`` and exact ``median`` of the non-null values for each non-null key.

    Spark's ``median`` holds all of a group's values in one task's memory. This instead uses a fine-grained
    histogram to find the one or two buckets containing the middle rows, and sorts only their distinct values.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)
    value_counts = count_by_group(
        df.dropna(subset=[*keys, value_col]), [*keys, value_col], "_rows"
    )
    value_counts = value_counts.withColumn("_band", F.coalesce(bucket, F.lit(0)))

    def count_preceding_rows(partition_cols: Sequence[str], order_col: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("_rows").over(window))

    def contains_median(row_offset: Column) -> Column:
        return (2 * row_offset <= F.col("row_count")) & (
            2 * (row_offset + F.col("_rows")) >= F.col("row_count")
        )

    median_buckets = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_below", count_preceding_rows(keys, "_band"))
        .withColumn("row_count", F.sum("_rows").over(Window.partitionBy(*keys)))
        .filter(contains_median(F.col("_below")))
        .drop("_rows")
    )
    return (
        value_counts.join(median_buckets, [*keys, "_band"])
        .withColumn(
            "_below",
            F.col("_below") + count_preceding_rows([*keys, "_band"], value_col),
        )
        .filter(contains_median(F.col("_below")))
        .groupBy(*keys, "row_count")
        .agg(F.avg(value_col).alias("median"))
    )
