"""Grid-based proximity search that links nearby positions without an all-pairs comparison."""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import EARTH_RADIUS_KM, cartesian_metres
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

CARTESIAN_AXES = ("x", "y", "z")

# Distances are in cell units. A cell's diagonal, sqrt(3), is just within the search radius.
RADIUS_IN_CELLS = 1.75

# Cells within the radius are at most two apart on each axis, so they fall in one of two four-cell blocks per axis.
CELLS_PER_BLOCK = 4


def build_proximity_edges(positions: DataFrame, radius_metres: float) -> DataFrame:
    """Build edges ``(a, b)`` from ``(node, latitude, longitude)`` rows for :func:`components.connected_components`.

    The edges yield the same components as linking every pair within ``radius_metres``, but their count is
    linear in the row count regardless of point density. Grid cells are small enough that all points in a
    cell are within the radius, so each node is linked to its cell's representative node. Two nearby cells
    then need only one edge, added if any pair of their points is within the radius.
    """
    earth_radius_metres = EARTH_RADIUS_KM * 1000
    cell_metres = (
        2
        * earth_radius_metres
        * math.sin(radius_metres / earth_radius_metres / 2)
        / RADIUS_IN_CELLS
    )
    coords_metres = cartesian_metres(
        F.col("latitude").cast("double"), F.col("longitude").cast("double")
    )
    grid_coords = [
        (value / cell_metres).alias(axis)
        for axis, value in zip(CARTESIAN_AXES, coords_metres)
    ]
    points = materialize(positions.select("node", *grid_coords).dropna().distinct())

    cells = _aggregate_by_cell(points, depth=0)
    representatives = cells.select("cell", F.col("sample.node").alias("b"))
    intra_cell = lookup_join(
        points.select(F.col("node").alias("a"), _cell_key(0)), representatives, ["cell"]
    )
    return union_all(
        [
            intra_cell.select("a", "b"),
            *_build_edges_between_cells(points, _find_candidate_cell_pairs(cells)),
        ]
    )


def _build_edges_between_cells(points: DataFrame, pairs: DataFrame) -> list[DataFrame]:
    """Build edges between candidate cell pairs using each cell's sample point and bounding box.

    A pair is linked if its samples are within the radius, and pruned if its boxes are not. For unresolved pairs,
    both cells are split into octants and retested. This terminates at the latest when each subcell holds one point.
    """
    edge_dfs, depth = [], 0
    while True:
        sample_distance = _euclidean_norm(
            [
                F.col(f"left.sample.{axis}") - F.col(f"right.sample.{axis}")
                for axis in CARTESIAN_AXES
            ]
        )
        bbox_distance = _euclidean_norm(
            [
                F.greatest(
                    _axis_gap("left", "right", axis), _axis_gap("right", "left", axis)
                )
                for axis in CARTESIAN_AXES
            ]
        )
        candidates = materialize(
            pairs.filter(bbox_distance <= RADIUS_IN_CELLS).select(
                "a",
                "b",
                F.col("left.cell").alias("left_parent"),
                F.col("right.cell").alias("right_parent"),
                (sample_distance <= RADIUS_IN_CELLS).alias("is_linked"),
            )
        )
        edge_dfs.append(candidates.filter("is_linked").select("a", "b").distinct())
        unresolved = candidates.filter(~F.col("is_linked")).join(
            edge_dfs[-1], ["a", "b"], "left_anti"
        )
        if unresolved.isEmpty():
            return edge_dfs
        depth += 1
        cells_to_split = unresolved.select(
            F.explode(F.array("left_parent", "right_parent")).alias("cell")
        ).distinct()
        keyed_points = points.withColumn("cell", _cell_key(depth - 1))
        points = materialize(
            lookup_join(keyed_points, cells_to_split, ["cell"], "left_semi").drop(
                "cell"
            )
        )
        subcells = _aggregate_by_cell(points, depth)
        parent_key = F.struct(
            *(F.shiftright(f"cell.{axis}", 1).alias(axis) for axis in CARTESIAN_AXES)
        )
        pairs = unresolved
        for side in ("left", "right"):
            subcells_by_parent = subcells.select(
                parent_key.alias(f"{side}_parent"), F.struct("*").alias(side)
            )
            pairs = pairs.join(subcells_by_parent, f"{side}_parent")


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Pair each non-empty cell with those in the eight surrounding blocks, which bounds the pairs per cell."""

    def block_index(axis: str, offset: int = 0) -> Column:
        return F.floor((F.col(f"cell.{axis}") + offset) / CELLS_PER_BLOCK)

    left_df = cells.select("cell", F.struct("*").alias("left"))
    for axis in CARTESIAN_AXES:
        left_df = left_df.withColumn(
            axis, F.explode(F.array(block_index(axis, -2), block_index(axis, 2)))
        )
    right_df = cells.select(
        *(block_index(axis).alias(axis) for axis in CARTESIAN_AXES),
        F.struct("*").alias("right"),
    )
    return (
        left_df.join(right_df, list(CARTESIAN_AXES))
        .filter(F.col("left.cell") < F.col("right.cell"))
        .select(
            F.col("left.sample.node").alias("a"),
            F.col("right.sample.node").alias("b"),
            "left",
            "right",
        )
    )


def _aggregate_by_cell(points: DataFrame, depth: int) -> DataFrame:
    """Return each cell's sample point and bounding box, with the cell size halved ``depth`` times."""
    return points.groupBy(_cell_key(depth)).agg(
        F.min(F.struct("node", *CARTESIAN_AXES)).alias("sample"),
        F.struct(*(F.min(axis).alias(axis) for axis in CARTESIAN_AXES)).alias("low"),
        F.struct(*(F.max(axis).alias(axis) for axis in CARTESIAN_AXES)).alias("high"),
    )


def _cell_key(depth: int) -> Column:
    return F.struct(
        *(F.floor(F.col(axis) * 2.0**depth).alias(axis) for axis in CARTESIAN_AXES)
    ).alias("cell")


def _axis_gap(from_side: str, to_side: str, axis: str) -> Column:
    return F.greatest(
        F.col(f"{to_side}.low.{axis}") - F.col(f"{from_side}.high.{axis}"), F.lit(0.0)
    )


def _euclidean_norm(offsets: list[Column]) -> Column:
    return F.sqrt(reduce(add, (offset * offset for offset in offsets)))
