"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import ScratchDir, materialize

ITERATIONS_PER_CHECKPOINT = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` after a fixed number of iterations over ``(source, target, weight)``.

    Node ids must not be null, and weights must be positive. Scores start uniform and always sum to 1.
    A dangling node (one without outgoing edges) distributes its score uniformly over all nodes.

    Teleport and dangling mass are routed through a virtual node with a null id. Each iteration is
    therefore one join and one aggregation, with no total to collect on the driver in between.
    """
    edges = materialize(edges)
    nodes = materialize(_out_weights(edges))
    node_count = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(edges, nodes, node_count, damping))

    def sum_contributions(contribs: DataFrame) -> DataFrame:
        teleport_mass = F.when(F.col("node").isNull(), 1 - damping).otherwise(0.0)
        return contribs.groupBy("node").agg(
            (F.sum("share") + teleport_mass).alias("score")
        )

    scores = sum_contributions(
        _add_dangling_mass(nodes.withColumn("share", F.lit(1 / node_count)), damping)
    )
    scratch = ScratchDir(edges.sparkSession)
    for iteration in range(1, iterations + 1):
        sender_scores = scores.select(_sender_key("node"), "score")
        contribs = lookup_join(transitions, sender_scores, ["sender"])
        scores = sum_contributions(
            contribs.withColumn("share", F.col("share") * F.col("score"))
        )
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            prev_scratch = scratch
            scratch = ScratchDir(edges.sparkSession)
            scores = scratch.store(scores)
            prev_scratch.discard()
    return scores.filter(F.col("node").isNotNull())


def _out_weights(edges: DataFrame) -> DataFrame:
    """Return each node's total outgoing edge weight, or null for dangling nodes."""
    sources = edges.select(F.col("source").alias("node"), "weight")
    targets = edges.select(F.col("target").alias("node"), F.lit(None).alias("weight"))
    return (
        sources.unionByName(targets)
        .groupBy("node")
        .agg(F.sum("weight").alias("out_weight"))
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the ``share`` of each ``sender``'s score that each ``node`` receives in an iteration."""
    edge_transitions = lookup_join(
        edges, nodes.withColumnRenamed("node", "source"), ["source"]
    ).select(
        "source",
        F.col("target").alias("node"),
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    edge_transitions = lookup_join(
        edge_transitions,
        nodes,
        ["node"],
        profile=edges.select(F.col("target").alias("node")),
    )
    uniform_transitions = nodes.withColumn("share", F.lit(1 / node_count))
    return (
        _add_dangling_mass(
            edge_transitions.unionByName(uniform_transitions, allowMissingColumns=True),
            damping,
        )
        .groupBy("source", "node")
        .agg(F.sum("share").alias("share"))
        .select(_sender_key("source"), "node", "share")
    )


def _add_dangling_mass(contribs: DataFrame, damping: float) -> DataFrame:
    """Add each dangling node's damped incoming share to the virtual node, to redistribute in the next iteration."""
    dangling_mass = F.when(
        F.col("out_weight").isNull(), damping * F.col("share")
    ).otherwise(0.0)
    shares = F.array(
        F.struct("node", "share"),
        F.struct(F.lit(None).alias("node"), dangling_mass.alias("share")),
    )
    return contribs.select(
        *(name for name in contribs.columns if name not in ("node", "share")),
        F.inline(shares),
    )


def _sender_key(node_col: str) -> Column:
    """Wrap an id in a struct to get a null-safe join key, so the virtual node's null id still matches."""
    return F.struct(F.col(node_col).alias("id")).alias("sender")
