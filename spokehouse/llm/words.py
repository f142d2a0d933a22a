"""Vectorised word tokenisation and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokehouse.llm.batches import lengths_to_offsets, concat_ranges

# Lookup tables for word bytes: anything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

CHUNK_BYTES = 8
CHUNK_MASKS = np.array(
    [(1 << 8 * length) - 1 for length in range(CHUNK_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges of ``data``. ``bounds`` holds each text's word offset."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, word_bytes: bytes) -> Words:
        """Split non-null texts into maximal runs of ``word_bytes``."""
        padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        data = padded.buffers()[2].to_pybytes()[: offsets[-1]] + b" " * CHUNK_BYTES
        in_word = np.frombuffer(data.translate(word_bytes), bool)
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = np.ascontiguousarray(edges[::2])
        return cls(
            np.frombuffer(data, np.uint8),
            in_word,
            starts,
            edges[1::2] - starts,
            starts.searchsorted(offsets),
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Map each word index to the index of the text that contains it."""
        return self.bounds.searchsorted(word_indices, side="right") - 1

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        offsets = pa.py_buffer(lengths_to_offsets(self.lengths).astype(np.int32))
        return pa.StringArray.from_buffers(
            len(self.starts), offsets, pa.py_buffer(self.data[self.in_word])
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            _mix(self._chunks(self.starts, self.lengths))
            + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_idx = np.flatnonzero(self.lengths > CHUNK_BYTES)
        n_extra = (self.lengths[long_idx] - 1) // CHUNK_BYTES
        word_idx = np.repeat(long_idx, n_extra)
        offsets = concat_ranges(np.ones_like(long_idx), n_extra) * CHUNK_BYTES
        chunks = self._chunks(
            self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        chunk_hashes = _mix(_mix(chunks) + offsets.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra)[:-1]
        )
        return hashes

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        sliding_view = np.ndarray(
            len(self.data) - CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return sliding_view[starts] & CHUNK_MASKS[np.minimum(lengths, CHUNK_BYTES)]


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each complete n-gram of ``ngram_size`` consecutive words."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        hashes *= GOLDEN_RATIO_64
        hashes += word_hashes[offset : offset + count]
    return hashes


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function in place."""
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
