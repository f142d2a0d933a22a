"""A Bloom filter of bounded size, built by an aggregation and probed a batch at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 256

# The filter never exceeds 32 MB. With more keys it lets more strangers through, but it never loses a key.
MAX_ADDRESS_BITS = 28

# Each probe takes its address from the hash shifted right by one of these.
PROBE_SHIFTS = (36, 18, 0)


@dataclass(frozen=True)
class BloomFilter:
    """A set of 64-bit hashes that may answer yes wrongly."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, hash_column: str) -> BloomFilter:
        """Return a filter of the values of a column of hashes."""
        size = 1 << min(
            ((keys.count() + 1) * BITS_PER_KEY).bit_length(), MAX_ADDRESS_BITS
        )
        probes = F.array(
            *(
                F.shiftrightunsigned(hash_column, shift).bitwiseAND(size - 1)
                for shift in PROBE_SHIFTS
            )
        )
        flag = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (F.col("bit") % 64).cast("int")
        )
        filled = (
            keys.select(F.explode(probes).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.bit_or(flag).alias("flags"))
            .toArrow()
        )
        words = np.zeros(size // 64, "<i8")
        words[filled["word"].to_numpy()] = filled["flags"].to_numpy()
        return cls(words.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the places of the hashes that may be in the set."""
        first, *others = PROBE_SHIFTS
        places = np.flatnonzero(self._probe(hashes, first))
        for shift in others:
            places = places[self._probe(hashes[places], shift)]
        return places

    def _probe(self, hashes: np.ndarray, shift: int) -> np.ndarray:
        bit = (hashes >> shift & 8 * len(self.bits) - 1).astype(np.int32)
        return (self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).view(bool)
