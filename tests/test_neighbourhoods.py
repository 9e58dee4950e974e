"""Check neighbour search, clustering and traversal against brute force on dense synthetic data."""

from collections import Counter

import numpy as np
import pytest

from tests.builders import (
    index_by_key,
    offset_to_lon_lat,
    distance_matrix,
    frame,
    to_sorted_rows,
)
from tremorline.operators.aftershocks import decluster, build_aftershock_trees
from tremorline.operators.clusters import cluster_epicentres
from tremorline.operators.graphs import connected_components, follow_to_roots

DAY = 86_400.0


def make_clustered_points(rng) -> np.ndarray:
    """Generate a swarm, exact and near duplicates, background, and date-line and polar clusters."""
    offsets_km = [
        rng.normal(0, 0.8, (300, 2)),
        np.zeros((60, 2)),
        rng.normal(3, 0.0005, (30, 2)),
        rng.uniform(-40, 40, (300, 2)),
    ]
    date_line = np.c_[(rng.normal(0, 0.01, 20) % 360) - 180, rng.normal(0, 0.01, 20)]
    pole = np.c_[rng.uniform(-180, 180, 20), 90 - rng.random(20) * 0.02]
    points = np.vstack(
        [np.column_stack(offset_to_lon_lat(*np.vstack(offsets_km).T)), date_line, pole]
    )
    return rng.permutation(points)


def make_points_df(spark, points):
    rows = [(n, *point) for n, point in enumerate(points.tolist())]
    return frame(spark, rows, "event_id bigint, longitude double, latitude double")


def brute_force_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def test_clusters_match_brute_force_when_boxes_are_split(spark):
    rng = np.random.default_rng(4)
    x_offsets = np.linspace(0, 3, 120)
    # Dense parallel lines, with gaps just inside and just outside the clustering radius.
    lines = [
        np.column_stack(offset_to_lon_lat(60 + x_offsets, np.full(120, y)))
        for y in (0, 1.999, 4.001)
    ]
    points = np.vstack([make_clustered_points(rng), rng.permutation(np.vstack(lines))])
    in_radius = distance_matrix(*points.T) <= 2
    core = in_radius.sum(axis=1) >= 5
    labels = np.where(
        in_radius & core,
        brute_force_components(in_radius & core & core[:, None]),
        len(core),
    ).min(axis=1)
    sizes = Counter(labels.tolist())
    expected = [
        (
            n,
            bool(core[n]),
            *((label, sizes[label]) if label < len(core) else (None, None)),
        )
        for n, label in enumerate(labels.tolist())
    ]
    assert {120, 240} <= set(sizes.values())
    assert (
        sorted(
            to_sorted_rows(
                cluster_epicentres(make_points_df(spark, points), small_box=8)
            )
        )
        == expected
    )


@pytest.fixture(scope="module")
def sequence(spark):
    """Return a catalog, its times and magnitudes, and an aftershock-window membership matrix."""
    rng = np.random.default_rng(5)
    points = make_clustered_points(rng)
    count = len(points)
    time = np.where(
        rng.random(count) < 0.6, rng.random(count) * 4, rng.random(count) * 400
    )
    time = np.round(time * DAY / 600) * 600
    magnitude = np.where(
        rng.random(count) < 0.7, 1.0, 0.55 + np.round(rng.exponential(0.6, count), 1)
    )
    rows = [(n, *points[n], time[n], magnitude[n]) for n in range(count)]
    rows += [(count, -122.0, 46.0, None, 5.0), (count + 1, -122.0, 46.0, -1.0, 0.0)]
    schema = "event_id bigint, longitude double, latitude double, ref_time double, magnitude double"
    time_diff = time[:, None] - time
    in_window = (time_diff > 0) & (
        time_diff <= DAY * 10 ** (0.5409 * magnitude - 0.547)
    )
    in_window &= distance_matrix(*points.T) <= 10 ** (0.1238 * magnitude + 0.983)
    return frame(spark, rows, schema), time, magnitude, in_window


@pytest.mark.parametrize("crowd_limit", [25, 10_000])
def test_declustering_matches_brute_force(sequence, crowd_limit):
    quakes, time, magnitude, in_window = sequence
    parents = [
        min(
            np.flatnonzero(row).tolist(),
            key=lambda n: (-magnitude[n], time[n], n),
            default=None,
        )
        for row in in_window & (magnitude >= magnitude[:, None])
    ]
    expected = [
        (n, parent, parent is None, parents.count(n))
        for n, parent in enumerate(parents)
    ]
    assert sorted(to_sorted_rows(decluster(quakes, crowd_limit))) == expected


def test_aftershock_trees_match_brute_force_when_blocks_are_split(sequence):
    quakes, time, _, in_window = sequence
    lineage = {}
    for n in time.argsort().tolist():
        parent = min(
            np.flatnonzero(in_window[n]).tolist(),
            key=lambda p: (-time[p], p),
            default=None,
        )
        _, root, generation = lineage.get(parent, (None, n, -1))
        lineage[n] = (parent, root, generation + 1)
    sizes = Counter(root for _, root, _ in lineage.values())
    expected = sorted((n, *entry, sizes[entry[1]]) for n, entry in lineage.items())
    assert (
        sorted(to_sorted_rows(build_aftershock_trees(quakes, crowd_limit=25)))
        == expected
    )


def test_declustering_handles_extreme_magnitude_with_global_window(spark, sequence):
    outlier = frame(spark, [(-1, 10.0, -30.0, -1e9, 99.0)], sequence[0].schema.toDDL())
    actual = index_by_key(decluster(sequence[0].union(outlier)))
    assert actual[-1].n_children == len(actual) - 1


def test_long_chains_resolve_to_root(spark):
    order = np.random.default_rng(6).permutation(700).tolist()
    links = frame(spark, list(zip(order, [None, *order])), "node bigint, parent bigint")
    expected = sorted((node, order[0], depth) for depth, node in enumerate(order))
    assert sorted(to_sorted_rows(follow_to_roots(links))) == expected


@pytest.mark.parametrize("local_limit", [10, 10_000])
def test_connected_components(spark, local_limit):
    edges = np.random.default_rng(7).integers(0, 300, (220, 2))
    adjacency = np.zeros((300, 300), dtype=bool)
    adjacency[edges[:, 0], edges[:, 1]] = True
    graph = frame(spark, edges.tolist(), "a bigint, b bigint")
    roots = index_by_key(connected_components(graph, local_limit), "node")
    actual = [roots[node].root if node in roots else node for node in range(300)]
    assert actual == brute_force_components(adjacency | adjacency.T).tolist()
