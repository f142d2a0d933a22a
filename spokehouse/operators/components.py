"""Connected components, using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations grows logarithmically with path length. Neither step increases the
edge count or collects a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spokehouse.operators.frames import count_by_group
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import ScratchDir, materialize


def build_shared_value_edges(node_values: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from ``(node, value)`` rows, connecting nodes that share a non-null value.

    Each node is linked only to the value's minimum node, so a value shared by ``n`` nodes yields ``n - 1`` edges.
    """
    node_values = materialize(node_values.dropna().distinct())
    value_stats = node_values.groupBy("value").agg(
        F.min("node").alias("b"), F.count("*").alias("holders")
    )
    joined_df = lookup_join(
        node_values, value_stats.filter(F.col("holders") > 1), ["value"]
    )
    return joined_df.filter(F.col("node") != F.col("b")).select(
        F.col("node").alias("a"), "b"
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, cluster, size)`` for each distinct ``node``, given the edges ``(a, b)``.

    ``cluster`` is the minimum node id in the component. An isolated node forms a component of size 1.
    """
    stars = _contract_to_stars(edges)
    members = stars.select(F.col("high").alias("node"), F.col("low").alias("cluster"))
    labels = nodes.select("node").distinct().join(members, "node", "left")
    labels = labels.withColumn("cluster", F.coalesce("cluster", "node"))
    sized_df = lookup_join(
        labels,
        count_by_group(members, ["cluster"], "others"),
        ["cluster"],
        "left",
        profile=members,
    )
    return sized_df.select(
        "node", "cluster", (F.zeroifnull("others") + 1).alias("size")
    )


def _contract_to_stars(input_edges: DataFrame) -> DataFrame:
    """Return one edge ``(high, low)`` from every non-root node to its root, the component's minimum node."""
    oriented_edges = input_edges.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    scratch = ScratchDir(input_edges.sparkSession)
    edges = scratch.store(
        oriented_edges.filter(F.col("high") != F.col("low")).distinct()
    )
    while not edges.isEmpty():
        metrics = Observation()
        prev_scratch = scratch
        scratch = ScratchDir(input_edges.sparkSession)
        next_edges = _small_star(_large_star(edges), edges).observe(
            metrics, F.count_if("moved").alias("moved")
        )
        edges = scratch.store(next_edges.drop("moved"))
        prev_scratch.discard()
        if metrics.get["moved"] == 0:
            break
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's minimum neighbour, if it is smaller."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high",
        F.coalesce("lowest", "low").alias("low"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, profile: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    is_min = F.col("low") == F.col("lowest")
    return (
        lookup_join(edges, min_neighbours, ["high"], profile=profile)
        .groupBy(
            F.when(is_min, F.col("high")).otherwise(F.col("low")).alias("high"),
            F.col("lowest").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | ~is_min).alias("moved"))
    )
