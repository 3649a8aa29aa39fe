"""Tests for graph, spatial and clustering operators against brute-force implementations."""

import random

import numpy as np
import pytest

from sojourn.operators import graphs, spatial
from sojourn.operators.clustering import refine_clusters
from tests.comparing import assert_same_rows, rows_of
from tests.made_up import make_df

POINT_SCHEMA = "id bigint, x double, y double, z double"


def brute_force_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> list[tuple]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def generate_clusters(
    seed: int, specs: list[tuple[float, float, int]], first_id: int = 0
) -> list[tuple]:
    """Generate 3D Gaussian clusters along the x axis, one per ``(x, stddev, count)`` spec."""
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [rng.normal((x, 0, 0), stddev, (count, 3)) for x, stddev, count in specs]
    )
    shuffled = rng.permutation(points).tolist()
    return [(point_id, *point) for point_id, point in enumerate(shuffled, first_id)]


def pairwise_distances(left: list[tuple], right: list[tuple]) -> np.ndarray:
    return np.linalg.norm(
        np.array(left)[:, None, 1:] - np.array(right)[None, :, 1:], axis=2
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    edges = [(n, n + 1) for n in range(-40, 40)] + [(500, n) for n in range(100, 200)]
    edges += [(300, 300), (301, 302), (302, 301)]
    nodes = sorted({node for edge in edges for node in edge} | {999})
    members_df = make_df(
        spark, "member bigint, node bigint", [(node, node) for node in nodes]
    )
    components_df = graphs.find_connected_groups(
        members_df, make_df(spark, "a bigint, b bigint", edges)
    )
    assert_same_rows(components_df, brute_force_components(nodes, edges))


@pytest.mark.parametrize("dead_ends", [0, 10])
def test_page_rank_matches_power_iteration(large_data_spark, monkeypatch, dead_ends):
    monkeypatch.setattr(graphs, "EDGES_PER_LANE", 4)
    rng, num_nodes = random.Random(8), 30
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:] = 1
    for source in range(1, num_nodes - dead_ends):
        weights[source, rng.sample(range(num_nodes), 3)] = [1, 2, 5]
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in np.argwhere(weights)]

    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        scores = 0.15 / num_nodes + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )

    edges_df = make_df(
        large_data_spark, "source bigint, target bigint, weight bigint", edges
    )
    assert_same_rows(
        graphs.page_rank(edges_df, iterations=7), list(enumerate(scores.tolist()))
    )


def test_nearest_neighbor_is_exact_in_and_near_dense_regions(spark, monkeypatch):
    monkeypatch.setattr(spatial, "CROWD", 16)
    sources = generate_clusters(1, [(0, 0.5, 300), (6, 0.2, 100), (0, 30, 100)])
    points = generate_clusters(
        2, [(0, 1, 100), (3, 0.1, 100), (15.5, 0.3, 50), (0, 30, 100)], first_id=1000
    )
    expected = [
        (point[0], sources[distances.argmin()][0], distances.min())
        for point, distances in zip(points, pairwise_distances(points, sources))
        if distances.min() <= 10
    ]
    input_dfs = make_df(spark, POINT_SCHEMA, points), make_df(
        spark, POINT_SCHEMA, sources
    )
    nearest_df = spatial.find_nearest_within(*input_dfs, 10)
    assert 0 < len(expected) < len(points)
    assert_same_rows(nearest_df, expected)


def test_nearest_neighbor_breaks_ties_by_lowest_id(spark):
    sources = [
        (5, 0.3, 0.0, 0.0),
        (4, -0.1, 0.0, 0.0),
        (6, -0.1, 0.0, 0.0),
        (7, 51.0, 0.0, 0.0),
    ]
    points = [(1, 0.1, 0.0, 0.0), (2, 50.0, 0.0, 0.0)]
    nearest_df = spatial.find_nearest_within(
        make_df(spark, POINT_SCHEMA, points), make_df(spark, POINT_SCHEMA, sources), 1
    )
    assert_same_rows(nearest_df, [(1, 4, 0.2), (2, 7, 1.0)])


def test_proximity_clustering_is_exact_for_dense_regions_near_distance_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(spatial, "CROWD", 16)
    points = generate_clusters(
        3, [(0, 0.1, 200), (2.45, 0.1, 200), (5.1, 0.1, 200), (30, 5, 60)]
    )
    points += [(1000 + i, *points[0][1:]) for i in range(50)]
    edges = [
        (points[a][0], points[b][0])
        for a, b in np.argwhere(pairwise_distances(points, points) <= 2)
    ]
    expected = brute_force_components([point[0] for point in points], edges)
    assert 400 <= max(size for _, _, size in expected) < 600
    assert_same_rows(
        spatial.cluster_by_proximity(make_df(spark, POINT_SCHEMA, points), 2), expected
    )


def test_refine_clusters_converges_to_true_clusters(spark):
    points = generate_clusters(4, [(0, 1, 70), (20, 1, 20), (40, 1, 30)])
    sorted_points = sorted(points, key=lambda point: point[1])
    df = make_df(
        spark,
        f"{POINT_SCHEMA}, label int",
        [(*p, n // 40) for n, p in enumerate(sorted_points)],
    )
    result = rows_of(refine_clusters(df, ["x", "y"], "label", 3))
    assert {(round(x / 20), label) for _, x, _, _, label in result} == {
        (0, 0),
        (1, 1),
        (2, 2),
    }


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    values = [0.1] * (41 - distinct) + [1.0, 1.5, 9.0][: distinct - 1]
    df = make_df(
        spark, "x double, label int", [(x, n // 10) for n, x in enumerate(values)]
    )
    result = set(rows_of(refine_clusters(df, ["x"], "label", 4)))
    assert len(result) == len({label for _, label in result}) == distinct
