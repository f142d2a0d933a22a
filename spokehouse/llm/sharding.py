"""Deterministically shuffle a table into shards using a Feistel permutation of its row numbers.

The permutation is the cycle-walking cipher of Black and Rogaway (CT-RSA 2002), implemented as column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, unique_column_name
from spokehouse.llm.corpus import row_hash
from spokehouse.llm.expressions import let
from spokehouse.llm.numbering import number_rows
from spokehouse.sources import files

FEISTEL_STEPS = 8
ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class Permutation:
    """A seeded, invertible permutation of the integers from 0 to ``size - 1``.

    Each integer is split into two digits in the smallest base whose square covers the range. Each Feistel round adds
    a hash of one digit to the other and swaps them. An out-of-range result is re-encrypted until it is in range.
    """

    size: int
    seed: int = 0

    @property
    def base(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""

        def feistel_round(value: Column, key: Column) -> Column:
            high, low = _divmod(value, self.base)
            return low * self.base + (high + self._noise(low, key)) % self.base

        return self._walk(row_number, feistel_round, range(FEISTEL_STEPS))

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""

        def inverse_round(value: Column, key: Column) -> Column:
            high, low = _divmod(value, self.base)
            return (
                F.pmod(low - self._noise(high, key), F.lit(self.base)) * self.base
                + high
            )

        return self._walk(position, inverse_round, range(FEISTEL_STEPS)[::-1])

    def _noise(self, digit: Column, key: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("bigint"), key, digit), F.lit(self.base)
        )

    def _walk(
        self,
        start: Column,
        round_fn: Callable[[Column, Column], Column],
        round_keys: Sequence[int],
    ) -> Column:
        """Cycle-walk until the value is in range. No out-of-range value repeats, which bounds the iteration count."""

        def encrypt(value: Column) -> Column:
            return F.aggregate(F.lit(list(round_keys)), value, round_fn)

        def encrypt_if_out_of_range(value: Column, _iteration: Column) -> Column:
            return F.when(value < self.size, value).otherwise(encrypt(value))

        def cycle_walk(initial: Column) -> Column:
            max_iterations = F.when(initial < self.size, 0).otherwise(
                self.base**2 - self.size
            )
            return F.aggregate(
                F.array_repeat(F.lit(0), max_iterations),
                initial,
                encrypt_if_out_of_range,
            )

        return let(encrypt(start.cast("bigint")), cycle_walk)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard) columns, replacing any with those names.

    Rows are numbered by ``key``, nulls first, with a row hash as the tie-breaker, so the result depends on the seed
    and the data but not on its physical layout. Duplicate rows each get their own slot. Slots are contiguous from 0,
    and shard sizes differ by at most one row. ``Permutation(count, seed).backward(slot * n_shards + shard)``
    recovers the row number for any shard and slot.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    index_col = unique_column_name(df, "number")
    hash_col = unique_column_name(df, "content")
    hashed = df.withColumn(hash_col, row_hash(df))
    numbered = number_rows(hashed, [column(key), F.col(hash_col)], index_col)
    shuffled = numbered.withColumn(
        index_col, Permutation(numbered.count(), seed).forward(F.col(index_col))
    )
    slot, shard = _divmod(F.col(index_col), n_shards)
    return shuffled.withColumns({"shard": shard.cast("int"), "slot": slot}).drop(
        index_col, hash_col
    )


def write_shards(
    sharded: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet files of sorted, consecutive slots.

    Each file has its own ``shard=S/first_slot=N`` partition, so readers can compute the location of any slot and
    large shards are written by many tasks in parallel.
    """
    if rows_per_file < 1:
        raise ValueError("a file must have room for a row")
    if files.exists(sharded.sparkSession, path):
        raise FileExistsError(f"{path} already exists")
    first_slot_col = unique_column_name(sharded, "first_slot")
    with_first_slot = sharded.withColumn(
        first_slot_col, F.col("slot") - F.col("slot") % rows_per_file
    )
    ordered = with_first_slot.repartition("shard", first_slot_col).sortWithinPartitions(
        "shard", first_slot_col, "slot"
    )
    ordered.write.partitionBy("shard", first_slot_col).parquet(path)


def _divmod(value: Column, divisor: int) -> tuple[Column, Column]:
    """Return the exact integer quotient and remainder."""
    return F.call_function("div", value, F.lit(divisor).cast("bigint")), value % divisor
