"""Detect benchmark contamination in a corpus using a prefix-filtered containment join.

A probe is the set of word shingles of a benchmark item, or of a window of that item. Any document span that meets
the containment threshold must contain one of the probe's rarest shingles, so only those are joined with the corpus.
Length and positional filters narrow the candidate spans, and containment is then verified over probe-sized windows.

The benchmark stays distributed and may be of any size. A Bloom filter discards irrelevant corpus shingles before
they become rows. Windows shared by many items, such as a common instruction prefix, are deduplicated into one probe.
Only ASCII letters are lower-cased; a word is a run of digits, a to z and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, unique_column_name
from spokehouse.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    to_list_array,
    value_counts,
)
from spokehouse.llm.bloom import BloomFilter
from spokehouse.llm.corpus import row_key, select_texts, sanitised_text
from spokehouse.llm.expressions import let, prefix_scan
from spokehouse.llm.shipping import broadcast
from spokehouse.llm.words import ALPHANUMERIC, Words, ngram_hashes
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 5

ANCHORS_SCHEMA = (
    "doc_id bigint, row_key binary, n_words bigint, "
    "anchors array<struct<shingle: bigint, position: bigint, context_start: bigint, context: array<bigint>>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_percent: int = 100,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, row_key)`` for each row of ``docs``.

    Probes are sliding windows of ``window_words`` words over each ``(item_id, text)``. The whole item is one probe
    if it is shorter than that or ``window_words`` is ``None``; items with no words are skipped. At 100 percent a
    probe must match verbatim. Below that, a probe-sized span must contain ``min_percent`` of its shingles, in any
    order.

    ``spans`` holds the distinct matches as ``(start, end)`` word offsets, and ``n_hit`` counts the words they cover.
    Items with a null id count towards ``n_hit`` but are omitted from the sorted ``item_ids``. Null or empty texts
    have zero words, duplicate rows each get a result, and an empty benchmark produces no matches.
    """
    search = _find_matches(docs, benchmark, window_words, min_percent, shingle_words)
    agg_exprs = _collect_sorted_set("origin").alias("origins"), _collect_sorted_set(
        "span"
    ).alias("spans")
    hits = materialize(
        search.matches.groupBy("row_key")
        .agg(*agg_exprs)
        .withColumn("mix", F.xxhash64("origins"))
    )
    leaks = lookup_join(
        hits.drop("origins"), _collect_item_ids(hits, search.members), ["mix"]
    )
    result = lookup_join(
        search.rows,
        leaks.withColumn("n_hit", _span_union_length(F.col("spans"))),
        ["row_key"],
        "left",
    )
    item_ids, spans = (
        F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
    )
    return result.select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        item_ids,
        spans,
        "row_key",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None = WINDOW_WORDS,
    min_percent: int = 100,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, preserving all input columns."""
    key_col = unique_column_name(docs, "row_key")
    matches = _find_matches(
        docs, benchmark, window_words, min_percent, shingle_words
    ).matches
    leaked_keys = materialize(
        matches.select(F.col("row_key").alias(key_col)).distinct()
    )
    return lookup_join(
        docs.withColumn(key_col, row_key()), leaked_keys, [key_col], "left_anti"
    ).select(*map(column, docs.columns))


class _SearchResult(NamedTuple):
    """All rows ``(doc_id, row_key, n_words)``, matches ``(row_key, origin, span)`` and an ``(origin, item_id)`` lookup.

    A probe's ``origin`` is a hash of the set of benchmark items that contain it.
    """

    rows: DataFrame
    matches: DataFrame
    members: DataFrame


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int | None,
    min_percent: int,
    shingle_words: int,
) -> _SearchResult:
    if not 0 < min_percent <= 100:
        raise ValueError("the containment must be from 1 to 100 percent")
    width = shingle_words if window_words is None else min(shingle_words, window_words)
    if width < 1:
        raise ValueError("a window and a shingle each need a word")
    texts = select_texts(docs)
    windows = materialize(_build_probes(benchmark, window_words, width))
    unique_windows = windows.groupBy("width", "shingles").agg(
        F.bit_xor(F.xxhash64("item_id")).alias("origin")
    )
    probes = materialize(
        unique_windows.withColumn("probe", F.monotonically_increasing_id())
    )
    max_lengths = dict(probes.groupBy("width").agg(F.max(F.size("shingles"))).collect())
    prefixes = materialize(
        _build_prefix_index(
            probes, _count_corpus_shingles(texts, probes, max_lengths), min_percent
        )
    )
    doc_anchors = materialize(_find_anchors(texts, prefixes, max_lengths))

    anchors = doc_anchors.select("row_key", "n_words", F.inline("anchors"))
    matches = _verified(
        lookup_join(anchors, prefixes, ["shingle"]), verbatim=min_percent == 100
    )
    origin_items = (
        lookup_join(windows, probes, ["width", "shingles"])
        .select("origin", "item_id")
        .distinct()
    )
    return _SearchResult(doc_anchors.drop("anchors"), matches, origin_items)


def _collect_item_ids(hits: DataFrame, origin_items: DataFrame) -> DataFrame:
    """Return ``(mix, item_ids)``, computed once per distinct set of matched origins (``mix``), not per document."""
    origins = materialize(
        hits.select("mix", F.explode("origins").alias("origin")).distinct()
    )
    return (
        lookup_join(origins, origin_items, ["origin"])
        .groupBy("mix")
        .agg(_collect_sorted_set("item_id").alias("item_ids"))
    )


def _collect_sorted_set(name: str) -> Column:
    return F.sort_array(F.collect_set(name))


def _words(batch: pa.RecordBatch) -> Words:
    return Words.split(pc.ascii_lower(batch["text"]), ALPHANUMERIC)


def _build_probes(
    benchmark: DataFrame, window_words: int | None, shingle_words: int
) -> DataFrame:
    """Return distinct ``(item_id, width, shingles)``. ``width`` is words per shingle, capped at the item's length."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _words(batch)
            widths = np.clip(words.counts(), 1, shingle_words)
            items = np.split(words.hashes(), words.bounds[1:-1])
            shingles = [
                ngram_hashes(item, width).view(np.int64)
                for item, width in zip(items, widths.tolist())
            ]
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "width": widths.astype(np.int32),
                    "shingles": pa.array(shingles),
                }
            )

    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, width int, shingles array<bigint>"
    items = benchmark.select("item_id", sanitised_text().alias("text")).mapInArrow(
        shingle_batches, schema
    )
    windows = items.filter(F.size("shingles") > 0)
    if window_words is not None:
        length = F.least(F.size("shingles"), window_words - F.col("width") + 1)
        starts = F.explode(F.sequence(F.lit(1), F.size("shingles") - length + 1))
        windows = windows.withColumn("start", starts).withColumn(
            "shingles", F.slice("shingles", "start", length)
        )
    return windows.drop("start").distinct()


def _find_shingle_occurrences(
    words: Words, hashes: np.ndarray, width: int, bloom_filter: BloomFilter
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all shingles of ``width`` words, plus the positions and text indices of the Bloom filter matches.

    Matches that cross a text boundary are excluded.
    """
    shingles = ngram_hashes(hashes, width)
    positions = bloom_filter.passing(shingles)
    text_indices = words.owners(positions)
    in_bounds = positions + width <= words.bounds[text_indices + 1]
    return shingles.view(np.int64), positions[in_bounds], text_indices[in_bounds]


def _count_corpus_shingles(
    texts: DataFrame, probes: DataFrame, max_lengths: Mapping[int, int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle across the corpus."""
    benchmark_shingles = probes.select(F.explode("shingles").alias("shingle"))
    bloom_filter = broadcast(
        texts.sparkSession, BloomFilter.of(benchmark_shingles, "shingle")
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _words(batch)
            hashes = words.hashes()
            for width in max_lengths:
                shingles, positions, _ = _find_shingle_occurrences(
                    words, hashes, width, bloom_filter.value
                )
                yield pa.record_batch(
                    list(value_counts(shingles[positions])), ["shingle", "count"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_shingles, "shingle bigint, count bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _build_prefix_index(
    probes: DataFrame, counts: DataFrame, min_percent: int
) -> DataFrame:
    """Return a row per probe and prefix shingle. If a match may miss k shingles, the prefix is the k + 1 rarest."""
    sized_probes = probes.withColumn("size", F.size(F.array_distinct("shingles")))
    sized_probes = sized_probes.withColumn(
        "needed", F.ceil(F.col("size") * min_percent / 100)
    )
    probe_shingles = (
        sized_probes.select(
            "probe",
            (F.col("size") - F.col("needed")).alias("spare"),
            F.posexplode("shingles"),
        )
        .groupBy("probe", "spare", F.col("col").alias("shingle"))
        .agg(F.min("pos").alias("offset"))
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("probe").orderBy(F.zeroifnull("count"), "shingle")
    )
    ranked = lookup_join(probe_shingles, counts, ["shingle"], "left").withColumn(
        "rarity", rarity_rank
    )
    return (
        ranked.filter(F.col("rarity") <= F.col("spare") + 1)
        .select("probe", "shingle", "offset")
        .join(sized_probes, "probe")
    )


def _find_anchors(
    texts: DataFrame, prefixes: DataFrame, max_lengths: Mapping[int, int]
) -> DataFrame:
    """Return each document's anchors: prefix shingle occurrences, with enough context to verify the longest probe."""
    bloom_filter = broadcast(texts.sparkSession, BloomFilter.of(prefixes, "shingle"))

    def build_anchors(
        words: Words, hashes: np.ndarray, width: int, max_length: int
    ) -> tuple[np.ndarray, pa.Array]:
        shingles, positions, text_indices = _find_shingle_occurrences(
            words, hashes, width, bloom_filter.value
        )
        text_starts = words.bounds[text_indices]
        starts = np.maximum(positions - max_length + 1, text_starts)
        lengths = (
            np.minimum(
                positions + max_length, words.bounds[text_indices + 1] - width + 1
            )
            - starts
        )
        contexts = to_list_array(
            shingles[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        fields = [
            shingles[positions],
            positions - text_starts,
            starts - text_starts,
            contexts,
        ]
        return text_indices, pa.StructArray.from_arrays(
            fields, ["shingle", "position", "context_start", "context"]
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _words(batch)
            hashes = words.hashes()
            text_indices, anchors = zip(
                *(
                    build_anchors(words, hashes, *size)
                    for size in (max_lengths or {1: 1}).items()
                )
            )
            text_indices = np.concatenate(text_indices)
            sorted_anchors = pa.concat_arrays(anchors).take(
                text_indices.argsort(kind="stable")
            )
            grouped = to_list_array(
                sorted_anchors,
                lengths_to_offsets(np.bincount(text_indices, minlength=len(batch))),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_words": words.counts(),
                    "anchors": grouped,
                }
            )

    return texts.withColumn("row_key", row_key()).mapInArrow(
        scan_batches, ANCHORS_SCHEMA
    )


def _verified(candidates: DataFrame, verbatim: bool) -> DataFrame:
    """Return ``(row_key, origin, span)`` for each window around an anchor that matches the anchor's probe."""
    length = F.size("shingles")
    position = F.col("position")
    num_shingles = F.col("n_words") - F.col("width") + 1

    # A verbatim match has the prefix shingle at the same offset as the probe; a fuzzy match may have it anywhere.
    min_start, max_start = (
        [position - F.col("offset")] * 2
        if verbatim
        else (position - length + 1, position)
    )
    min_start = F.greatest(min_start, F.lit(0))
    max_start = F.least(max_start, F.greatest(num_shingles - length, F.lit(0)))
    filtered = candidates.filter(
        (num_shingles >= F.col("needed")) & (min_start <= max_start)
    )

    start = F.col("start")
    window = F.slice(
        "context", (start - F.col("context_start") + 1).cast("int"), length
    )
    meets_threshold = F.size(F.array_intersect(window, "shingles")) >= F.col("needed")
    is_match = (
        meets_threshold & (window == F.col("shingles")) if verbatim else meets_threshold
    )
    span = F.struct(
        start, F.least(start + length + F.col("width") - 1, "n_words").alias("end")
    )
    windows = filtered.withColumn("start", F.explode(F.sequence(min_start, max_start)))
    return windows.filter(is_match).select("row_key", "origin", span.alias("span"))


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of ``spans``, which must be sorted by start."""

    def non_overlapping_lengths(max_ends: Column) -> Column:
        return F.transform(
            spans,
            lambda span, i: max_ends[i]
            - F.greatest(span["start"], F.get(max_ends, i - 1)),
        )

    lengths = let(prefix_scan(spans["end"], F.greatest), non_overlapping_lengths)
    return F.aggregate(lengths, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
