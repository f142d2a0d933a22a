"""Moving between Arrow batches and flat NumPy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# What a row weighs besides its text, so that a slice of empty texts is bounded too.
ROW_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into slices of about ``size`` bytes of ``text``, which bounds working memory."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        for start, end in pairwise([*run_starts(ends // size).tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return where each run of equal neighbours begins."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    starts = run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets at which parts of these lengths begin when laid end to end, then their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the ranges ``start, ..., start + length - 1`` one after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lookup_indices(
    values: np.ndarray | pa.Array, known: np.ndarray | pa.Array
) -> np.ndarray:
    """Return each value's place in ``known``, or -1."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(known))
        .fill_null(-1)
        .to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Return a column whose row ``i`` lists ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a column of lists."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )
