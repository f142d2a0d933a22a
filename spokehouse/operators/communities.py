"""Community detection on weighted graphs, using a parallel variant of the Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import ScratchDir, materialize

# Stop when no node has a better community, or after this many consecutive sweeps without a modularity gain.
MAX_STALLED_SWEEPS = 3

# Modularity gains below this threshold are treated as rounding error.
TOLERANCE = 1e-9

# Each sweep skips about one in this many nodes. If all moved at once, neighbours could swap labels forever.
SKIP_MOVE_MODULUS = 4


def detect_communities(
    edges: DataFrame, min_internal_share: float = 0.7, max_sweeps: int = 500
) -> DataFrame:
    """Return ``(node, community)`` for the undirected edges ``(a, b, weight)``.

    Nodes move to the neighbouring community with the highest modularity gain. Communities are then merged
    the same way, until internal edges hold ``min_internal_share`` of the total weight or no merge improves
    modularity. With integer weights, the result is independent of row order and partitioning. Raises
    ``RuntimeError`` if a level has not converged after ``max_sweeps``.
    """
    both_directions = F.array(
        *(
            F.struct(F.col(x).alias("node"), F.col(y).alias("neighbour"))
            for x, y in ("ab", "ba")
        )
    )
    graph = _sum_edge_weights(edges.select(F.inline(both_directions), "weight"))
    membership = graph.select("node", F.col("node").alias("community")).distinct()
    total_weight, internal_weight = _total_and_internal_weight(graph)
    while total_weight:
        labels = _move_nodes(graph, total_weight, max_sweeps)
        membership = _relabel(membership, "community", labels)
        graph = _sum_edge_weights(
            _relabel(
                _relabel(graph, "node", labels), "neighbour", labels, profile=graph
            )
        )
        prev_internal_weight = internal_weight
        internal_weight = _total_and_internal_weight(graph)[1]
        if (
            internal_weight == prev_internal_weight
            or internal_weight >= min_internal_share * total_weight
        ):
            break
    return membership


def _move_nodes(graph: DataFrame, total_weight: float, max_sweeps: int) -> DataFrame:
    """Run the local moving phase from singleton communities and return the best ``(node, label)`` assignment."""
    edges = graph.filter(F.col("node") != F.col("neighbour"))
    scratch_dirs = [ScratchDir(graph.sparkSession)]
    labels = scratch_dirs[0].store(
        graph.groupBy("node").agg(
            F.sum("weight").alias("strength"), F.col("node").alias("label")
        )
    )
    best_labels, best_fit = labels, -math.inf
    for sweep in range(max_sweeps):
        metrics = Observation()
        skip_move = (
            F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(SKIP_MOVE_MODULUS)) == 0
        )
        scratch_dirs.append(ScratchDir(graph.sparkSession))
        next_labels = scratch_dirs[-1].store(
            _find_best_labels(edges, labels, total_weight)
            .observe(
                metrics,
                F.sum("fit").alias("fit"),
                F.count_if(F.col("best") != F.col("label")).alias("restless"),
            )
            .select(
                "node",
                "strength",
                F.when(skip_move, F.col("label"))
                .otherwise(F.col("best"))
                .alias("label"),
            )
        )
        if metrics.get["fit"] > best_fit + TOLERANCE * total_weight:
            best_labels, best_fit = labels, metrics.get["fit"]
            while len(scratch_dirs) > 2:
                scratch_dirs.pop(0).discard()
        # The first scratch directory holds the best labels; each of the others holds the labels of a later sweep.
        if not metrics.get["restless"] or len(scratch_dirs) - 2 == MAX_STALLED_SWEEPS:
            for scratch_dir in scratch_dirs[1:]:
                scratch_dir.discard()
            return best_labels.select("node", "label")
        labels = next_labels
    raise RuntimeError(f"the communities have not settled after {max_sweeps} sweeps")


def _find_best_labels(
    edges: DataFrame, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Return each node's current ``label``, ``strength`` and ``best`` label. Ties favour the current label.

    ``fit`` scores the current label. Its sum over all nodes is modularity times ``total_weight``, plus a constant.
    """
    adjacent = lookup_join(
        edges, labels.select(F.col("node").alias("neighbour"), "label"), ["neighbour"]
    )
    current = labels.select("node", "label", F.lit(0).alias("weight"))
    weights = (
        adjacent.select(*current.columns)
        .union(current)
        .groupBy("node", "label")
        .agg(F.sum("weight").alias("pull"))
    )

    community_strengths = labels.groupBy("label").agg(F.sum("strength").alias("size"))
    nodes = labels.withColumnRenamed("label", "current")
    candidates = lookup_join(
        lookup_join(weights, community_strengths, ["label"]),
        nodes,
        ["node"],
        profile=edges,
    )
    is_current = F.col("label") == F.col("current")
    strength_without_node = F.col("size") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = F.col("pull") - F.col("strength") * (strength_without_node / total_weight)
    return candidates.groupBy("node", "strength", F.col("current").alias("label")).agg(
        F.max_by("label", F.struct(gain, is_current, "label")).alias("best"),
        F.max(F.when(is_current, gain)).alias("fit"),
    )


def _relabel(
    df: DataFrame, col: str, labels: DataFrame, profile: DataFrame | None = None
) -> DataFrame:
    relabelled = lookup_join(df, labels.toDF(col, "_label"), [col], profile=profile)
    return relabelled.withColumn(col, F.col("_label")).select(*df.columns)


def _sum_edge_weights(graph: DataFrame) -> DataFrame:
    return materialize(
        graph.groupBy("node", "neighbour").agg(F.sum("weight").alias("weight"))
    )


def _total_and_internal_weight(graph: DataFrame) -> tuple[float, float]:
    internal_weight = F.when(F.col("node") == F.col("neighbour"), F.col("weight"))
    return tuple(
        graph.agg(
            F.zeroifnull(F.sum("weight")), F.zeroifnull(F.sum(internal_weight))
        ).first()
    )
