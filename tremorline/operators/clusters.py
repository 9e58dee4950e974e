"""Exact density clustering (DBSCAN) of epicentres without enumerating all pairs in a swarm.

Space is partitioned into cells small enough that all points in a cell are neighbours. A cell with
enough points is *dense*: they are all core points of one cluster, so the cell acts as a single
node. Only the few points in each sparse cell need an individual neighbour search, and one pair of
neighbours is enough to link two dense cells. The graph therefore scales with the area covered
rather than the number of quakes.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tremorline.functions import geo
from tremorline.operators import proximity
from tremorline.operators.graphs import connected_components
from tremorline.operators.joins import join_lookup, join_splitting_hot_keys
from tremorline.operators.proximity import AXES
from tremorline.runtime import checkpointed

# Two boxes are compared point by point only if one of them has at most this many points.
SMALL_BOX_LIMIT = 128

# Per-axis multipliers that pack a cell's three indexes into a single key.
_KEY_PACKING_FACTORS = (2**42, 2**21, 1)
_MIN_RADIUS_KM = 0.02


def cluster_epicentres(
    epicentres: DataFrame,
    radius_km: float = 2.0,
    min_neighbours: int = 4,
    small_box: int = SMALL_BOX_LIMIT,
) -> DataFrame:
    """Return ``event_id, is_core, cluster_id, cluster_size`` for every epicentre.

    A core quake has at least ``min_neighbours`` others within ``radius_km``. Connected core quakes
    form a cluster, identified by its minimum core id. A non-core quake takes the minimum cluster
    id among its core neighbours, or is noise with a null cluster id if it has none.
    """
    if radius_km < _MIN_RADIUS_KM:
        raise ValueError(f"the radius must be at least {_MIN_RADIUS_KM} km")
    chord_radius = geo.arc_to_chord(radius_km)
    cell_size = (chord_radius - proximity.ROUNDING_MARGIN_KM) / math.sqrt(3)
    cell_key = sum(
        floor(col(axis) / cell_size) * factor
        for axis, factor in zip(AXES, _KEY_PACKING_FACTORS)
    )
    points = epicentres.select("event_id", *proximity.sphere_axes()).withColumn(
        "box", cell_key
    )

    dense_cells = checkpointed(
        points.groupBy("box")
        .agg(F.min("event_id").alias("node"), *_box_aggregates())
        .filter(col("n_points") > min_neighbours)
    )
    points = checkpointed(
        join_lookup(points, dense_cells.select("box", "node"), "box", "left")
    )
    dense = points.filter(col("node").isNotNull())
    sparse = points.filter(col("node").isNull())

    neighbour_pairs = proximity.pairs_in_reach(
        sparse.select("event_id", *AXES, chord_radius.alias("reach")),
        points.select(coalesce("node", "event_id").alias("node"), *AXES),
        [2 * radius_km],
    )
    sparse_links = checkpointed(
        neighbour_pairs.groupBy("probe.event_id")
        .agg(
            (count("*") > min_neighbours).alias("is_core"),
            collect_set("target.node").alias("to"),
        )
        .select("event_id", "is_core", explode("to").alias("node"))
    )
    # Every point is its own neighbour, so self-links give one row per sparse point.
    non_core = sparse_links.filter(~col("is_core") & (col("event_id") == col("node")))
    core_links = sparse_links.join(non_core.select("node"), "node", "left_anti")

    edges = core_links.filter("is_core").select(
        col("event_id").alias("a"), col("node").alias("b")
    )
    edges = edges.union(_link_dense_cells(dense, dense_cells, chord_radius, small_box))
    components = checkpointed(connected_components(edges))

    memberships = (
        dense.select("event_id", lit(True).alias("is_core"), "node")
        .unionByName(
            core_links.filter(~col("is_core") | (col("event_id") == col("node")))
        )
        .unionByName(non_core.withColumn("node", lit(None)))
    )
    members = checkpointed(
        join_lookup(memberships, components, "node", "left")
        .groupBy("event_id", "is_core")
        .agg(F.min(coalesce("root", "node")).alias("cluster_id"))
    )
    sizes = checkpointed(
        members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    return join_lookup(members, sizes, "cluster_id", "left").select(
        *members.columns, "cluster_size"
    )


def _box_aggregates() -> list[Column]:
    sample = struct(*(min_by(axis, "event_id").alias(axis) for axis in AXES))
    return [
        count("*").alias("n_points"),
        *proximity.bounding_box(),
        sample.alias("sample"),
    ]


def _link_dense_cells(
    points: DataFrame, cells: DataFrame, chord_radius: Column, small_box: int
) -> DataFrame:
    """Return edges ``a, b`` between the nodes of dense cells that share a pair of neighbours.

    Most cell pairs are rejected by their bounding boxes or accepted by one sample point from each.
    The rest are compared point by point if either box is small, or else split into octants.
    """
    a = col("a")
    b = col("b")
    squared_radius = chord_radius * chord_radius
    summary = struct("box", "node", "n_points", "low", "high", "sample")
    gaps = [
        greatest(a.low[x] - b.high[x], b.low[x] - a.high[x], lit(0.0)) for x in AXES
    ]
    link = struct(a.node.alias("a"), b.node.alias("b")).alias("link")

    key_offsets = (
        sum(map(math.prod, zip(offset, _KEY_PACKING_FACTORS)))
        for offset in product(range(-2, 3), repeat=3)
    )
    forward_offset = explode(lit([offset for offset in key_offsets if offset > 0]))
    pairs = (
        cells.select(summary.alias("a"), forward_offset.alias("step"))
        .select("a", (a.box + col("step")).alias("box"))
        .join(cells.select("box", summary.alias("b")).hint("merge"), "box")
    )
    links = []
    while True:
        is_linked = (
            proximity.squared_chord(a.sample, b.sample) <= squared_radius
        ).alias("sure")
        pairs = checkpointed(
            pairs.filter(geo.squared_norm(*gaps) <= squared_radius).select(
                "a", "b", link, is_linked
            )
        )
        links.append(pairs.filter("sure").select("link").distinct())
        unresolved = pairs.join(links[-1], "link", "left_anti")
        is_small = least(a.n_points, b.n_points) <= small_box
        links.append(
            _compare_points(unresolved.filter(is_small), points, squared_radius)
        )
        large_pairs = unresolved.filter(~is_small)
        if large_pairs.isEmpty():
            return reduce(DataFrame.union, links).select("link.*")
        points = _split_into_octants(
            points, large_pairs.select(inline(array(a, b))).distinct()
        )
        octants = points.groupBy("whole", "box", "node").agg(*_box_aggregates())
        pairs = (
            large_pairs.select(a.box.alias("whole"), b.box.alias("other"))
            .join(octants.select("whole", summary.alias("a")), "whole")
            .join(
                octants.select(col("whole").alias("other"), summary.alias("b")), "other"
            )
        )


def _compare_points(
    pairs: DataFrame, points: DataFrame, squared_radius: Column
) -> DataFrame:
    a, b = col("a"), col("b")
    smaller_first = when(a.n_points <= b.n_points, array(a.box, b.box))
    boxes = smaller_first.otherwise(array(b.box, a.box))
    box_pairs = checkpointed(
        pairs.select("link", boxes[0].alias("box"), boxes[1].alias("larger"))
    )
    points = points.select("event_id", "box", *AXES)
    probes = join_lookup(points, box_pairs, "box").select(
        "link", col("larger").alias("box"), struct(*AXES).alias("probe")
    )
    return (
        join_splitting_hot_keys(points, probes, "box")
        .filter(proximity.squared_chord(struct(*AXES), col("probe")) <= squared_radius)
        .select("link")
    )


def _split_into_octants(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Reassign each point in ``boxes`` to its octant, keeping the parent box as ``whole``."""
    low, high = col("low"), col("high")
    octant = (col(axis) - low[axis] > high[axis] - col(axis) for axis in AXES)
    box_points = join_lookup(
        points, checkpointed(boxes.select("box", "low", "high")), "box"
    )
    return checkpointed(
        box_points.select(
            "event_id",
            "node",
            *AXES,
            col("box").alias("whole"),
            xxhash64("box", *octant).alias("box"),
        )
    )
