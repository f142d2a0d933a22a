"""Build each document's set of word shingles, ordered by ascending document frequency.

Almost every shingle in a corpus occurs once, so exploding to a row per shingle would multiply the data size. Instead,
documents are hash-partitioned into small blocks. Each block counts its shingles locally and sends the packed counts
to the shingles' hash buckets. Each bucket sums them and returns totals only for shingles found in multiple documents.
Even a shingle in a third of all documents thus costs one entry per block, and nothing is broadcast.

With millions of blocks and buckets, each message would hold a single shingle, and a hot shingle's bucket would receive
a message from every block. At that scale counts are aggregated in two stages, through relays that each handle a subset
of the blocks and a subset of the buckets. The totals are the same either way.
"""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    ROW_BYTES,
    lengths_to_offsets,
    from_list_array,
    lookup_indices,
    run_starts,
    slice_batches,
    to_list_array,
    value_counts,
)
from spokehouse.llm.corpus import row_key, select_texts
from spokehouse.llm.words import NON_SPACE, Words, ngram_hashes

# Bytes of input text per block and per shingle bucket. Both bound a task's memory.
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 16 << 20

# Number of hash bits that identify a shingle's counter within its bucket. The rare collisions only
# overestimate frequency, which can add a candidate but never drop one.
COUNTER_BITS = 32

# A block writes to at most 2 ** FAN_OUT_BITS buckets or relays, which also bounds the number of blocks per relay.
FAN_OUT_BITS = 12

# A token has the frequency class in its high bits and the shingle hash in its low bits, so tokens sort rarest first.
HASH_BITS = 56
CLASSES_PER_DOUBLING = 3

# Bucket messages omit the high bits of their counter ids, which equal the bucket id. Relay messages keep all bits.
COUNTS_SCHEMA = "block bigint, bucket bigint, counters array<int>, counts array<int>"
RELAYED_SCHEMA = (
    "block bigint, bucket bigint, counters array<bigint>, counts array<int>"
)
SETS_SCHEMA = "doc_id bigint, row_key binary, size bigint, digest binary, commonness double, tokens array<bigint>"


def ordered_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return ``(doc_id, row_key, size, digest, commonness, tokens)`` for each row of ``docs``.

    ``size`` counts the distinct shingles. ``tokens`` lists those shared with another document, rarest first; the
    rest would sort before them and cannot match. A set with less than ``min_shared_percent`` of its shingles
    shared has no tokens and a null ``digest``. Equal sets have equal digests. ``commonness`` is the mean
    frequency class, which within a group of near-duplicates is highest for the most representative text.
    """
    texts = select_texts(docs)
    total_bytes = (
        texts.select(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)).first()[
            0
        ]
        or 0
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    block_count = max(total_bytes // BLOCK_BYTES + 1, parallelism)
    bucket_bits = max(total_bytes // BUCKET_BYTES, parallelism - 1).bit_length()
    shift = 64 - COUNTER_BITS - bucket_bits
    relay_bits = max(bucket_bits - FAN_OUT_BITS, 0)

    def count_shingles(block: pa.Table) -> pa.Table:
        counters, counts = value_counts(
            np.concatenate(_shingle_sets(block, width)) >> shift
        )
        return _build_count_requests(
            block["block"][0].as_py(), counters, counts, relay_bits
        )

    def order_shingles(block: pa.Table, responses: pa.Table) -> pa.Table:
        sets = _shingle_sets(block, width)
        frequencies = _lookup_frequencies(np.concatenate(sets) >> shift, responses)
        return _build_ordered_sets(block, sets, frequencies, min_shared_percent)

    # Salt the hash with the input partition id so that even identical rows are spread across blocks.
    block_id = F.pmod(F.xxhash64("row_key", F.spark_partition_id()), F.lit(block_count))
    blocks = (
        texts.withColumn("row_key", row_key())
        .withColumn("block", block_id)
        .groupBy("block")
    )
    if relay_bits:
        responses = _aggregate_counts_via_relays(
            blocks.applyInArrow(count_shingles, RELAYED_SCHEMA), relay_bits
        )
    else:
        responses = _aggregate_counts(
            blocks.applyInArrow(count_shingles, COUNTS_SCHEMA)
        )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        order_shingles, SETS_SCHEMA
    )


def _aggregate_counts(requests: DataFrame) -> DataFrame:
    """Sum the counts within each bucket and return the totals to the requesting blocks."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        (counters, _), (counts, _) = from_list_array(
            bucket["counters"]
        ), from_list_array(bucket["counts"])
        group_indices = pc.dictionary_encode(pa.array(counters)).indices.to_numpy()
        return _build_count_responses(
            bucket, np.bincount(group_indices, counts)[group_indices]
        )

    return requests.groupBy("bucket").applyInArrow(aggregate_bucket, COUNTS_SCHEMA)


def _aggregate_counts_via_relays(requests: DataFrame, relay_bits: int) -> DataFrame:
    """Pre-aggregate counts per relay, sum them per bucket, and route the totals back to the requesting blocks."""

    def pre_aggregate(relay: pa.Table) -> pa.Table:
        counters, group_indices = np.unique(
            _unpack_counters(relay), return_inverse=True
        )
        counts, _ = from_list_array(relay["counts"])
        return _build_count_requests(
            relay["relay"][0].as_py(), counters, np.bincount(group_indices, counts)
        )

    def forward_totals(relay: pa.Table, responses: pa.Table) -> pa.Table:
        return _build_count_responses(
            relay, _lookup_frequencies(_unpack_counters(relay), responses)
        )

    relay_id = F.shiftleft("bucket", relay_bits) + F.col("block") % (1 << relay_bits)
    relays = requests.withColumn("relay", relay_id).groupBy("relay")
    responses = _aggregate_counts(relays.applyInArrow(pre_aggregate, COUNTS_SCHEMA))
    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        forward_totals, RELAYED_SCHEMA
    )


def _shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with fewer than ``width`` words is one shingle."""
    sets = []
    for batch in slice_batches(block.to_batches()):
        words = Words.split(pc.ascii_lower(batch["text"]), NON_SPACE)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start < width:
                sets.append(ngram_hashes(hashes[start:end], max(end - start, 1)))
            else:
                doc_shingles = np.sort(shingles[start : end - width + 1])
                sets.append(doc_shingles[run_starts(doc_shingles)])
    return sets


def _pack_messages(
    blocks: np.ndarray,
    buckets: np.ndarray,
    starts: np.ndarray,
    counters: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack counts into one row per (block, bucket) pair. ``starts`` holds the offset of each row's first entry."""
    offsets = np.append(starts, len(counters))
    counts = np.minimum(counts, np.iinfo(np.int32).max).astype(np.int32)
    return pa.table(
        {
            "block": blocks,
            "bucket": buckets,
            "counters": to_list_array(counters, offsets),
            "counts": to_list_array(counts, offsets),
        }
    )


def _build_count_requests(
    sender_id: int, counters: np.ndarray, counts: np.ndarray, relay_bits: int = 0
) -> pa.Table:
    """Group sorted counters into one request per bucket, or per relay of ``2 ** relay_bits`` consecutive buckets."""
    buckets = (counters >> COUNTER_BITS + relay_bits).astype(np.int64)
    starts = run_starts(buckets)
    packed_counters = counters.astype(np.int64 if relay_bits else np.int32)
    return _pack_messages(
        np.full(len(starts), sender_id),
        buckets[starts],
        starts,
        packed_counters,
        counts,
    )


def _build_count_responses(requests: pa.Table, totals: np.ndarray) -> pa.Table:
    """Build each sender's response, keeping only totals above one. ``totals`` has an entry per requested counter."""
    counters, offsets = from_list_array(requests["counters"])
    shared_indices = np.flatnonzero(totals > 1)
    request_indices = offsets.searchsorted(shared_indices, side="right") - 1
    starts = run_starts(request_indices)
    blocks, buckets = (
        requests[name].to_numpy()[request_indices[starts]]
        for name in ("block", "bucket")
    )
    return _pack_messages(
        blocks, buckets, starts, counters[shared_indices], totals[shared_indices]
    )


def _unpack_counters(messages: pa.Table) -> np.ndarray:
    """Return the counter ids of all messages, with their high bits restored."""
    counters, offsets = from_list_array(messages["counters"])
    if counters.dtype == np.int64:
        return counters.view(np.uint64)
    buckets = np.repeat(messages["bucket"].to_numpy(), np.diff(offsets)).astype(
        np.uint64
    )
    return buckets << COUNTER_BITS | counters.view(np.uint32)


def _lookup_frequencies(counters: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up each counter's frequency in the bucket responses, defaulting to 1 if it is missing."""
    totals, _ = from_list_array(responses["counts"])
    return np.append(totals, 1)[lookup_indices(counters, _unpack_counters(responses))]


def _build_ordered_sets(
    block: pa.Table,
    sets: list[np.ndarray],
    frequencies: np.ndarray,
    min_shared_percent: int,
) -> pa.Table:
    sizes = np.array([len(doc_shingles) for doc_shingles in sets], np.int64)
    offsets = lengths_to_offsets(sizes)
    n_shared = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
    is_candidate = (sizes > 0) & (100 * n_shared >= min_shared_percent * sizes)

    digests = [None] * len(sets)
    commonness = np.zeros(len(sets))
    tokens = [np.empty(0, np.uint64)]
    for row in np.flatnonzero(is_candidate).tolist():
        freq_classes = (
            CLASSES_PER_DOUBLING * np.log2(frequencies[offsets[row] : offsets[row + 1]])
        ).astype(np.uint64)
        tokens.append(
            np.sort(
                (freq_classes << HASH_BITS | sets[row] >> 64 - HASH_BITS)[
                    freq_classes > 0
                ]
            )
        )
        digests[row] = hashlib.sha256(sets[row]).digest()[:16]
        commonness[row] = freq_classes.mean()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "row_key": block["row_key"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "commonness": commonness,
            "tokens": to_list_array(
                np.concatenate(tokens).view(np.int64),
                lengths_to_offsets(n_shared * is_candidate),
            ),
        }
    )
