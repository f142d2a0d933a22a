"""Tests for connected components, proximity edges, PageRank and community detection, with brute-force references."""

from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from spokehouse.analytics.network import station_communities, station_importance
from spokehouse.operators.communities import detect_communities
from spokehouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from spokehouse.operators.pagerank import pagerank
from spokehouse.operators.proximity import build_proximity_edges
from tests.support import assert_same_rows, create_df, collect_rows, write_raw_tables


def find_connected_components(nodes, edges):
    """Return ``(node, min node in component, component size)`` tuples by merging sets one edge at a time."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return [(node, min(members), len(members)) for node, members in components.items()]


def haversine_metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    term = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(term))


def power_iteration(edges, iterations=20):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transition_matrix[nodes.index(source), nodes.index(target)] += weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ transition_matrix
    return list(zip(nodes, scores.tolist()))


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *pairwise(range(200, 240)),
        *((499, leaf) for leaf in range(300, 499)),
        *((rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(150)),
        (800, 800),
    ]
    nodes_df = create_df(spark, [(node,) for node in [*range(802), 5]], "node int")
    assert_same_rows(
        connected_components(nodes_df, create_df(spark, edges, "a int, b int")),
        find_connected_components(range(802), edges),
    )


def test_shared_value_edges_form_star_graph(spark):
    node_values = [
        (node, value) for node in range(1000) for value in ("shop", "shop", None)
    ]
    edges_df = build_shared_value_edges(
        create_df(spark, node_values, "node int, value string")
    )
    assert_same_rows(edges_df, [(node, 0) for node in range(1, 1000)])


def test_proximity_components_match_brute_force(spark):
    rng, deg_per_metre = random.Random(4), 1 / 111_195

    def make_random_points(lat, lon, lat_span, lon_span, count):
        points = [
            (lat + rng.random() * lat_span, lon + rng.random() * lon_span)
            for _ in range(count)
        ]
        return [
            (point_lat, (point_lon + 180) % 360 - 180)
            for point_lat, point_lon in points
        ]

    def make_diagonal_line(lon, offset):
        """Return points on a diagonal. Nearby lines have overlapping bounding boxes, which forces a finer distance check."""
        return [
            (
                (step + offset / 2**0.5) * deg_per_metre,
                lon + (step - offset / 2**0.5) * deg_per_metre,
            )
            for step in range(40)
        ]

    coordinates = [
        *make_random_points(45.75, 4.85, 0.006, 0.008, 150),
        *make_random_points(-10, 179.998, 0.002, 0.004, 40),
        *make_random_points(89.999, 0, 0.001, 360, 15),
        *make_diagonal_line(20, 0),
        *make_diagonal_line(20, 50.2),
        *make_diagonal_line(30, 0),
        *make_diagonal_line(30, 49.99),
    ]
    positions = [(node, *point) for node, point in enumerate(coordinates)] + [
        (0, *coordinates[160]),
        (1, *coordinates[1]),
    ]
    brute_force_edges = [
        (a[0], b[0])
        for a, b in combinations(positions, 2)
        if haversine_metres(a[1:], b[1:]) <= 50
    ]
    edges = collect_rows(
        build_proximity_edges(
            create_df(spark, positions, "node int, latitude double, longitude double"),
            50,
        )
    )
    assert_same_rows(
        find_connected_components(range(len(coordinates)), edges),
        find_connected_components(range(len(coordinates)), brute_force_edges),
    )


def test_proximity_edge_count_stays_linear_in_dense_area(spark):
    rng = random.Random(6)
    positions = [
        (node, 45.75 + rng.random() / 2000, 4.85 + rng.random() / 2000)
        for node in range(5000)
    ]
    assert (
        build_proximity_edges(
            create_df(spark, positions, "node int, latitude double, longitude double"),
            50,
        ).count()
        < 5500
    )


def test_pagerank_handles_dangling_and_unreachable_nodes(spark):
    edges = [
        (1, 2, 3),
        (1, 3, 1),
        (2, 1, 1),
        (2, 4, 5),
        (5, 1, 2),
        (6, 7, 1),
        (1, 2, 1),
    ]
    scores_df = pagerank(
        create_df(spark, edges, "source int, target int, weight int"), iterations=7
    )
    assert_same_rows(scores_df, power_iteration(edges, 7), tolerance=1e-12)


def test_communities_merge_until_min_internal_share_is_reached(spark):
    """Heavily weighted pairs hold less than half of the total edge weight, so they must merge into their two groups."""
    groups = [range(0, 8), range(8, 16)]
    edges = [
        (a, b, 4 if a // 2 == b // 2 else 1)
        for group in groups
        for a, b in combinations(group, 2)
    ] + [(0, 8, 1)]
    community_by_node = dict(
        collect_rows(
            detect_communities(
                create_df(spark, edges, "a int, b int, weight int"),
                min_internal_share=0.9,
            )
        )
    )
    assert [len({community_by_node[node] for node in group}) for group in groups] == [
        1,
        1,
    ]
    assert community_by_node[0] != community_by_node[8]


def test_detect_communities_raises_if_not_converged(spark):
    ring_df = create_df(
        spark,
        [(node, (node + 1) % 30, 1) for node in range(30)],
        "a int, b int, weight int",
    )
    with pytest.raises(RuntimeError, match="not settled"):
        detect_communities(ring_df, max_sweeps=2)


def test_station_communities(spark, tmp_path):
    routes = [(1, 2), (2, 3), (3, 1), (4, 5), (5, 4)] * 10 + [
        (3, 4),
        (1, 1),
        (1, 99),
        (None, 2),
    ]
    raw_dir = write_raw_tables(
        tmp_path,
        {
            "bike_rentals": [
                (1, 1, 1, a, b, "2024-01-01", "2024-01-02") for a, b in routes
            ],
            "bike_stations": [
                (station_id, f"S{station_id}", "1", "1", 5, 1)
                for station_id in range(1, 7)
            ],
            "cities": [(1, "Lyon", None)] * 2,
        },
    )
    zones = {
        row.station_id: row for row in station_communities(spark, raw_dir).collect()
    }
    assert {
        station_id: (row.zone_id, row.zone_size, row.zone_net_inflow)
        for station_id, row in zones.items()
    } == {
        **dict.fromkeys([1, 2, 3], (1, 3, -1)),
        **dict.fromkeys([4, 5], (4, 2, 1)),
        6: (6, 1, 0),
    }
    assert (zones[3].trips, zones[3].internal_share) == (21, pytest.approx(20 / 21))
    assert (zones[6].trips, zones[6].internal_share) == (0, None)
