"""Size estimation and salting for skewed keys.

Operators that detect hot keys accept a ``profile``: a batch DataFrame with roughly the same key distribution
as their input, but cheaper to read. It only affects how work is distributed, never the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.columns import column

SALT_COLUMN = "_salt"

# Config key and default for the input size above which hot key detection runs.
SALT_THRESHOLD_SETTING = "spark.spokehouse.saltAboveBytes"
DEFAULT_SALT_THRESHOLD_BYTES = 32 << 20

# Config key and default for the target number of rows sorted or hashed per task.
ROWS_PER_TASK_SETTING = "spark.spokehouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Fraction of rows sampled to detect hot keys.
KEY_SAMPLE_FRACTION = 0.01

# Keys with fewer sampled rows may look hot due to sampling noise, and are too small to matter.
MIN_SAMPLED_ROWS = 10

# Salt buckets are hash-partitioned, so keep them smaller than a partition to even out collisions.
SALT_BUCKETS_PER_PARTITION = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that skew is harmless and hot key detection is not worth the cost."""
    return estimate_size_bytes(df) <= int(
        df.sparkSession.conf.get(
            SALT_THRESHOLD_SETTING, str(DEFAULT_SALT_THRESHOLD_BYTES)
        )
    )


def estimate_shuffle_partitions(df: DataFrame) -> int:
    """Count the rows and return the shuffle partitions needed for the per-task target, at least the session setting."""
    spark = df.sparkSession
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
    return max(
        math.ceil(df.count() / rows_per_task), spark._jconf.numShufflePartitions()
    )


def hint_shuffle_if_large(df: DataFrame, strategy: str = "merge") -> DataFrame:
    """Add a join ``strategy`` hint if a file-backed DataFrame's uncompressed size exceeds the broadcast threshold.

    Spark decides whether to broadcast from file sizes, which are misleading when repeated dates and labels compress well.
    """
    uncompressed_bytes = df.count() * df._jdf.schema().defaultSize()
    is_small = uncompressed_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df if is_small else df.hint(strategy)


def estimate_salt_buckets(
    profile: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> Column | None:
    """Return an expression for each key's salt bucket count (1 unless hot), or ``None`` if no key is hot.

    A key is hot if its share of a sample would fill more than one shuffle partition. There are therefore
    fewer hot keys than ``num_partitions`` (by default the session setting), so their hashes can be inlined
    in the expression.
    """
    return _pieces_per_key(profile, [keys], num_partitions)[0]


class HotKeyProfile:
    """A skew profile shared by several joins. Hot keys for all ``columns`` are detected in one pass and cached."""

    def __init__(self, profile: DataFrame, columns: Sequence[str]):
        self.profile = profile
        self.columns = list(columns)

    @cached_property
    def pieces(self) -> dict[str, Column | None]:
        """The salt bucket count expression for each individual column. See :func:`estimate_salt_buckets`."""
        if fits_one_task(self.profile):
            return dict.fromkeys(self.columns)
        return dict(
            zip(
                self.columns,
                _pieces_per_key(self.profile, [[name] for name in self.columns]),
            )
        )


SkewProfile = DataFrame | HotKeyProfile


def _pieces_per_key(
    profile: DataFrame,
    key_sets: Sequence[Sequence[str]],
    all_partitions: int | None = None,
) -> list[Column | None]:
    all_partitions = (
        all_partitions or profile.sparkSession._jconf.numShufflePartitions()
    )
    schema = profile.schema
    hashes = [
        F.xxhash64(*(column(name).try_cast(schema[name].dataType) for name in keys))
        for keys in key_sets
    ]
    sample = profile.sample(fraction=KEY_SAMPLE_FRACTION, seed=0)
    counts = (
        sample.select(F.posexplode(F.array(*hashes)).alias("key_set", "key"))
        .groupBy("key_set", "key")
        .count()
    )
    row_fraction = F.col("count") * len(hashes) / counts.select(F.sum("count")).scalar()
    estimated_partitions = (row_fraction * all_partitions).alias("partitions")
    key_sizes = counts.filter(F.col("count") >= MIN_SAMPLED_ROWS).select(
        "key_set", "key", estimated_partitions
    )

    keys_by_bucket_count = [defaultdict(list) for _ in hashes]
    for key_set, hot_key, partitions in key_sizes.filter(
        F.col("partitions") > 1
    ).collect():
        keys_by_bucket_count[key_set][
            2 ** math.ceil(math.log2(partitions * SALT_BUCKETS_PER_PARTITION))
        ].append(hot_key)
    return [
        (
            F.coalesce(
                *(
                    F.when(key_hash.isin(hot_keys), count)
                    for count, hot_keys in groups.items()
                ),
                F.lit(1),
            )
            if groups
            else None
        )
        for key_hash, groups in zip(hashes, keys_by_bucket_count)
    ]


def shuffle_once_if_even(
    df: DataFrame, keys: Sequence[str], profile: DataFrame | None = None
) -> DataFrame:
    """Repartition a large DataFrame by ``keys`` so that downstream operations on those keys share one shuffle.

    If any key is hot, ``df`` is returned unchanged, so each operation can partially aggregate before its own shuffle.
    """
    profile = df if profile is None else profile
    if fits_one_task(profile) or estimate_salt_buckets(profile, keys) is not None:
        return df
    return df.repartition(*map(column, keys))


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    profile: SkewProfile,
    salt_column: str = SALT_COLUMN,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys and return both DataFrames and the join keys, which include ``salt_column`` if any key is hot.

    A hot key's rows in ``skewed_df`` are spread across salt buckets, and its rows in ``lookup_df`` are replicated
    to each bucket. Other keys use a single bucket. The salt is derived from the input partition id: unlike a random
    salt it is stable across task retries, and unlike a row hash it also spreads duplicate rows.
    """
    if isinstance(profile, HotKeyProfile):
        (key,) = keys
        num_buckets = profile.pieces[key]
    else:
        num_buckets = (
            None
            if profile.isStreaming or fits_one_task(profile)
            else estimate_salt_buckets(profile, keys)
        )
    if num_buckets is None:
        return skewed_df, lookup_df, list(keys)
    salted_df = skewed_df.withColumn(salt_column, F.spark_partition_id() % num_buckets)
    replicated_df = lookup_df.withColumn(
        salt_column, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df, replicated_df, [*keys, salt_column]
