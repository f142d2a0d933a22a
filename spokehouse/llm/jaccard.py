"""Exact Jaccard similarity self-join on word shingles, using the PPJoin+ filters of Xiao et al. (WWW 2008).

Two sets that meet the similarity threshold must share one of their rarest shingles, so only these prefixes are
joined. The length and positional filters are applied as join conditions. Each candidate pair then goes through the
suffix filter and is verified once. Shingles are compared by hashes of at least 56 bits.

Texts are ASCII lower-cased and split on ASCII whitespace. A text shorter than the shingle size yields one shingle.
A null or blank text yields none and never matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.columns import column, unique_column_name
from spokehouse.llm.batches import from_list_array
from spokehouse.llm.corpus import row_hash, row_key
from spokehouse.llm.shingle_sets import ordered_shingle_sets
from spokehouse.operators.components import connected_components
from spokehouse.operators.frames import create_empty_df
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import ScratchDir, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Clusters are merged via pivots until at most this many comparisons remain per prefix token.
COMPARISONS_PER_TOKEN = 4

# A token's postings are compared in square tiles with roughly this many rows per side.
TILE_ROWS = 1024

# A token's pivot is a single row, so it is cheap to replicate once per this many postings.
ROWS_PER_PIVOT_COPY = 32

# Number of tokens at which the suffix filter partitions both suffixes.
SUFFIX_PROBES = 7


def cluster_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, is_first, row_key)`` for each row.

    Documents are connected if their Jaccard similarity is at least ``min_percent``. ``component_id`` is the lowest
    id in the connected component, null only if all its ids are null. ``is_first`` marks the canonical row with that
    id and its exact duplicates.

    Clustering is exact but skips pairs that are already transitively connected: near-duplicates are first linked to
    their most representative member (the pivot), and then only pairs across clusters are compared.
    """
    doc_digests, sets = _distinct_sets(docs, min_percent, shingle_words)
    with ScratchDir(docs.sparkSession) as scratch:
        labelled = sets.drop("tokens").join(
            _find_connected_components(sets, min_percent, scratch), "node"
        )
        min_keys = labelled.groupBy("label").agg(F.min("first").alias("first"))
        canonical_keys = materialize(
            lookup_join(labelled.select("digest", "label"), min_keys, ["label"]).drop(
                "label"
            )
        )
    canonical_key = F.coalesce("first", _dedup_sort_key())
    return lookup_join(doc_digests, canonical_keys, ["digest"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key["row_key"] == F.col("row_key")).alias("is_first"),
        "row_key",
    )


def similar_pairs(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs ``(left_id, right_id, similarity)`` of distinct sets, and a ``(doc_id, set_id)`` lookup.

    Documents with identical sets are represented by their lowest id, ``set_id``. The pair count can be quadratic
    in the number of near-duplicates; use :func:`cluster_near_duplicates` when only the clusters are needed.
    """
    doc_digests, sets = _distinct_sets(docs, min_percent, shingle_words)
    postings = _prune_postings(
        _prefix_postings(sets, min_percent), ScratchDir(docs.sparkSession)
    ).postings
    edges = _verify(_pairs_across_labels(postings), sets, min_percent).filter(
        F.col("similarity").isNotNull()
    )
    joined = lookup_join(
        doc_digests, sets.select("digest", "first"), ["digest"], "left"
    )
    members = joined.select(
        "doc_id", F.coalesce("first.doc_id", "doc_id").alias("set_id")
    )
    ids = F.array_sort(F.array("a_id", "b_id"))
    return (
        edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "similarity"),
        members,
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id, preserving all input columns."""
    key_col = unique_column_name(docs, "row_key")
    rank_col = unique_column_name(docs, "place")
    canonical_keys = (
        cluster_near_duplicates(docs, min_percent, shingle_words)
        .filter("is_first")
        .select(F.col("row_key").alias(key_col))
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy(key_col).orderBy(row_hash(docs.drop("text")))
    )
    deduplicated = (
        docs.withColumn(key_col, row_key())
        .withColumn(rank_col, duplicate_rank)
        .filter(F.col(rank_col) == 1)
    )
    return deduplicated.join(canonical_keys.distinct(), key_col, "left_semi").select(
        *map(column, docs.columns)
    )


def overlap_if_similar(
    a: np.ndarray, a_size: int, b: np.ndarray, b_size: int, min_percent: int
) -> int | None:
    """Return the intersection size of two sets, or ``None`` if their Jaccard similarity is below ``min_percent``.

    ``a`` and ``b`` are sorted token arrays that omit tokens unique to one set. The sizes are those of the full sets.
    """
    min_overlap = -(-min_percent * (a_size + b_size) // (100 + min_percent))
    if min(len(a), len(b)) < min_overlap:
        return None
    prefix_end = min(a[len(a) - min_overlap], b[len(b) - min_overlap])
    a_split = a.searchsorted(prefix_end, "right")
    b_split = b.searchsorted(prefix_end, "right")
    overlap = _intersection_size(a[:a_split], b[:b_split])
    if overlap + suffix_bound(a[a_split:], b[b_split:]) < min_overlap:
        return None
    overlap += _intersection_size(a[a_split:], b[b_split:])
    return overlap if overlap >= min_overlap else None


def suffix_bound(a: np.ndarray, b: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted sets.

    Both are partitioned at the same tokens, and each pair of partitions overlaps by at most the smaller one's size.
    """
    splits = list(range(0, len(a), len(a) // (SUFFIX_PROBES + 1) + 1))
    a_bounds = [*splits, len(a)]
    b_bounds = [*b.searchsorted(a[splits]).tolist(), len(b)]
    return sum(
        min(a_bounds[i + 1] - a_bounds[i], b_bounds[i + 1] - b_bounds[i])
        for i in range(len(splits))
    )


def _intersection_size(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _dedup_sort_key() -> Column:
    """Return a sort key that orders rows by id, nulls last, breaking ties by ``row_key``."""
    return F.struct(F.col("doc_id").isNull().alias("is_unnamed"), "doc_id", "row_key")


def _distinct_sets(
    docs: DataFrame, min_percent: int, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return one row per document, and one row with a ``node`` id per distinct shingle set that may have a match."""
    if not (0 < min_percent <= 100 and shingle_words > 0):
        raise ValueError(
            "the similarity must be from 1 to 100 percent, and a shingle needs a word"
        )
    doc_sets = materialize(ordered_shingle_sets(docs, shingle_words, min_percent))
    agg_exprs = [F.first(name).alias(name) for name in ("size", "commonness", "tokens")]
    sets = (
        doc_sets.dropna(subset="digest")
        .groupBy("digest")
        .agg(F.min(_dedup_sort_key()).alias("first"), *agg_exprs)
    )
    # Most digests are null. Fall back to the row key to avoid join skew, as all null keys would go to one task.
    doc_digests = doc_sets.drop("tokens").withColumn(
        "digest", F.coalesce("digest", "row_key")
    )
    return doc_digests, materialize(
        sets.withColumn("node", F.monotonically_increasing_id())
    )


def _prefix_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return one posting per prefix token of each set, with every set labelled as a singleton cluster.

    ``reach`` is the largest set size that can still meet the threshold using the tokens from this position onwards.
    It equals the length filter's bound at the first position and then decreases, so one predicate applies both the
    length and positional filters.
    """
    size, num_shared = F.col("size"), F.size("tokens")
    prefix = F.slice(
        "tokens", 1, (num_shared - F.ceil(size * min_percent / 100) + 1).cast("int")
    )
    exploded = sets.select(
        "node",
        "size",
        "commonness",
        num_shared.alias("shared"),
        F.posexplode(prefix).alias("at", "token"),
    )
    num_remaining = (F.col("shared") - F.col("at")).cast("bigint")
    max_size = F.floor(num_remaining * (100 + min_percent) / min_percent) - size
    return exploded.select(
        "token",
        "node",
        "size",
        "commonness",
        max_size.alias("reach"),
        F.col("node").alias("label"),
    )


@dataclass(frozen=True)
class _CandidatePostings:
    """Postings that may still connect two clusters, with their count and an upper bound on pairwise comparisons."""

    postings: DataFrame
    count: int
    comparisons: float


def _prune_postings(postings: DataFrame, scratch: ScratchDir) -> _CandidatePostings:
    """Drop tokens that occur in only one cluster, and postings whose size bounds rule out every set with that token.

    ``is_minor`` marks postings outside their token's largest cluster. Every cross-cluster pair includes at least one.
    """
    size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
    cluster_stats = postings.groupBy("token", "label").agg(
        F.count("*").alias("holders"), *size_bounds
    )
    token_stats = cluster_stats.groupBy("token").agg(
        F.max(F.struct("holders", "label"))["label"].alias("major"),
        F.sum("holders").alias("holders"),
        (F.sum("holders") - F.max("holders")).alias("minors"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    pruned = scratch.store(
        lookup_join(postings, token_stats.filter(F.col("minors") > 0), ["token"])
        .filter(
            (F.col("least_size") <= F.col("reach"))
            & (F.col("size") <= F.col("most_reach"))
        )
        .select(
            *postings.columns,
            "holders",
            "minors",
            (F.col("label") != F.col("major")).alias("is_minor"),
        )
    )
    count, comparisons = pruned.select(
        F.count("*"),
        F.zeroifnull(F.sum(F.when(F.col("is_minor"), F.col("holders").cast("double")))),
    ).first()
    return _CandidatePostings(pruned, count, comparisons)


def _find_connected_components(
    sets: DataFrame, min_percent: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``(node, label)``, where ``label`` identifies the set's connected component in the similarity graph."""
    labels = sets.select("node", F.col("node").alias("label"))
    compared_pairs = create_empty_df(sets.sparkSession, "a bigint, b bigint")
    candidates = _prune_postings(_prefix_postings(sets, min_percent), scratch)

    comparison_budget = COMPARISONS_PER_TOKEN * candidates.count
    prev_comparisons = math.inf
    while comparison_budget < candidates.comparisons <= prev_comparisons / 2:
        scored_pairs = scratch.store(
            _verify(
                _pairs_with_pivots(candidates.postings, compared_pairs),
                sets,
                min_percent,
            )
        )
        compared_pairs = compared_pairs.union(scored_pairs.select("a", "b"))
        labels = _merge(labels, scored_pairs, scratch)
        postings = candidates.postings.select(
            "token", "node", "size", "commonness", "reach"
        ).join(labels, "node")
        prev_comparisons = candidates.comparisons
        candidates = _prune_postings(postings, scratch)

    if not candidates.comparisons:
        return labels
    remaining_pairs = _pairs_across_labels(candidates.postings).join(
        compared_pairs, ["a", "b"], "left_anti"
    )
    return _merge(
        labels, scratch.store(_verify(remaining_pairs, sets, min_percent)), scratch
    )


def _merge(
    labels: DataFrame, scored_pairs: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Merge the clusters connected by similar pairs in ``scored_pairs`` and return the updated labels."""
    edges = scored_pairs.dropna(subset="similarity").select(
        F.col("label").alias("a"), F.col("other_label").alias("b")
    )
    if edges.isEmpty():
        return labels
    components = connected_components(
        edges.select(F.explode(F.array("a", "b")).alias("node")), edges
    )
    relabelled = lookup_join(
        labels,
        components.select(F.col("node").alias("label"), "cluster"),
        ["label"],
        "left",
    )
    return scratch.store(
        relabelled.select("node", F.coalesce("cluster", "label").alias("label"))
    )


def _posting_struct() -> Column:
    return F.struct("commonness", "node", "size", "reach", "label")


def _filter_candidate_pairs(joined_postings: DataFrame) -> DataFrame:
    """Convert postings joined on token into cross-cluster pairs that pass the length and positional filters."""
    passes_filters = (F.col("other.size") <= F.col("reach")) & (
        F.col("size") <= F.col("other.reach")
    )
    pair_columns = {
        "a": F.least("node", "other.node"),
        "b": F.greatest("node", "other.node"),
        "other_label": F.col("other.label"),
    }
    return joined_postings.filter(
        passes_filters & (F.col("label") != F.col("other.label"))
    ).withColumns(pair_columns)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Return the distinct pairs, each with its two cluster labels in sorted order."""
    labels = F.least("label", "other_label").alias("label"), F.greatest(
        "label", "other_label"
    ).alias("other_label")
    return pairs.select("a", "b", *labels).distinct()


def _assign_tile(count_col: str, tile_size: int) -> Column:
    """Return a salt that hashes a token's postings, counted in ``count_col``, into tiles of about ``tile_size``."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col(count_col) / tile_size))


def _explode_tiles(count_col: str, tile_size: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / tile_size) - 1))


def _pairs_with_pivots(postings: DataFrame, compared_pairs: DataFrame) -> DataFrame:
    """Pair each set with the top-ranked pivot among its tokens, excluding pairs already compared.

    Sets are ranked by ``commonness``, and a token's pivot is the top-ranked set in its postings.
    """
    pivots = postings.groupBy("token", "holders").agg(
        F.max(_posting_struct()).alias("other")
    )
    replicated = pivots.select(
        "token", "other", _explode_tiles("holders", ROWS_PER_PIVOT_COPY).alias("tile")
    )
    salted = postings.withColumn("tile", _assign_tile("holders", ROWS_PER_PIVOT_COPY))
    new_pairs = _filter_candidate_pairs(
        salted.join(replicated, ["token", "tile"])
    ).join(compared_pairs, ["a", "b"], "left_anti")
    best_pair = F.max(F.struct("other", "a", "b", "label", "other_label"))
    return _deduplicate_pairs(
        new_pairs.groupBy("node").agg(best_pair.alias("best")).select("best.*")
    )


def _pairs_across_labels(postings: DataFrame) -> DataFrame:
    """Return all cross-cluster pairs that share a prefix token and pass the length and positional filters."""
    minor_postings = postings.filter("is_minor").withColumn(
        "row", _assign_tile("minors", TILE_ROWS)
    )
    all_postings = postings.withColumn("row", _explode_tiles("minors", TILE_ROWS))
    minor_postings = minor_postings.withColumn(
        "col", _explode_tiles("holders", TILE_ROWS)
    )
    all_postings = all_postings.select(
        "token",
        "row",
        _assign_tile("holders", TILE_ROWS).alias("col"),
        _posting_struct().alias("other"),
    )
    return _deduplicate_pairs(
        _filter_candidate_pairs(
            minor_postings.join(all_postings, ["token", "row", "col"])
        )
    )


def _verify(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Add each set's lowest id and ``similarity`` (null below the threshold) to ``(a, b, label, other_label)``."""
    id_cols = ["a", "b", "label", "other_label", "a_id", "b_id"]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair_columns = []
            for side in "ab":
                tokens, offsets = from_list_array(batch[f"{side}_tokens"])
                pair_columns += [
                    np.split(tokens, offsets[1:-1]),
                    batch[f"{side}_size"].to_pylist(),
                ]
            similarities = []
            for a, a_size, b, b_size in zip(*pair_columns):
                overlap = overlap_if_similar(a, a_size, b, b_size, min_percent)
                similarities.append(overlap and overlap / (a_size + b_size - overlap))
            yield batch.select(id_cols).append_column(
                "similarity", pa.array(similarities, pa.float64())
            )

    profile = pairs = materialize(pairs)
    for side in "ab":
        set_lookup = sets.select("node", "first.doc_id", "size", "tokens")
        side_lookup = set_lookup.toDF(
            side, f"{side}_id", f"{side}_size", f"{side}_tokens"
        )
        pairs = lookup_join(pairs, side_lookup, [side], profile=profile)
    return pairs.mapInArrow(
        verify_batches,
        ", ".join(f"{name} bigint" for name in id_cols) + ", similarity double",
    )
