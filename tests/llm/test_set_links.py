"""Pruning sets from large candidate groups by their unique shingles loses no similarity edges."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np

from tremorline.llm import set_links
from tremorline.llm.set_links import build_similarity_edges, find_unmatchable_sets
from tremorline.llm.tables import staging
from tremorline.operators.graphs import label_local_components

THRESHOLD = Fraction(4, 5)
TEMPLATE = set(range(100))


def make_templated_set(set_index, n_unique):
    return TEMPLATE | {1000 * (set_index + 1) + offset for offset in range(n_unique)}


def make_members_df(spark, groups):
    """Assign set ``n`` of group ``g`` the ID ``1000 * g + n``, with the first set as the centre."""
    rows = [
        (group, 1000 * group + n, -n, sorted(shingles))
        for group, sets in enumerate(groups)
        for n, shingles in enumerate(sets)
    ]
    schema = "group long, set_id long, centrality long, shingles array<long>"
    return spark.createDataFrame(rows, schema)


def test_prunes_templated_pages_but_not_matching_sets(spark):
    rng = random.Random(1)
    groups = [
        [make_templated_set(n, 13) for n in range(200)],
        [
            make_templated_set(0, 12),
            make_templated_set(1, 13),
            make_templated_set(2, 14),
        ],
        [TEMPLATE, make_templated_set(1, 25), make_templated_set(2, 26)],
    ]
    groups += [
        [
            make_templated_set(n % 5, rng.randrange(25)) - set(range(rng.randrange(30)))
            for n in range(8)
        ]
        for _ in range(60)
    ]
    matched_ids = {
        1000 * group + n
        for group, sets in enumerate(groups)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= THRESHOLD * len(set_a | set_b)
        for n in (a, b)
    }
    with staging(spark) as stage:
        unmatchable_rows = find_unmatchable_sets(
            make_members_df(spark, groups), THRESHOLD, stage
        ).collect()
    pruned_ids = {row.set_id for row in unmatchable_rows}
    assert {set_id for set_id in pruned_ids if set_id < 3000} == {
        *range(200),
        1002,
        2002,
    }
    assert matched_ids and not matched_ids & pruned_ids


def test_finds_only_matching_pair_when_centre_is_pruned(spark):
    pages = [make_templated_set(n, 30) for n in range(60)] + [make_templated_set(7, 29)]
    with staging(spark) as stage:
        edges_df = build_similarity_edges(
            make_members_df(spark, [pages]), THRESHOLD, stage, block_shingles=500
        )
        assert {frozenset(edge) for edge in edges_df.filter("a != b").collect()} == {
            frozenset((7, 60))
        }


def test_near_duplicates_of_related_texts_skip_tiling_and_preserve_components(
    spark, monkeypatch
):
    def make_shifted_set(set_index, shift, n_unique=2):
        return {shingle + shift for shingle in make_templated_set(set_index, n_unique)}

    def get_component_labels(edges):
        return label_local_components(
            np.array([edge for edge in edges if edge[0] != edge[1]]).T
        ).tolist()

    # Sets whose shifts differ by 18 have a Jaccard similarity of about 0.67.
    # A set whose shift is 9 from each connects their components.
    rng = random.Random(2)
    groups = [
        [make_shifted_set(n, 18 * (n % 3)) for n in range(240)],
        [make_shifted_set(n, 18 * (n % 3)) for n in range(239)]
        + [make_shifted_set(239, 27)],
        [
            make_shifted_set(n, 16 * (n % 30) + rng.randrange(8), rng.randrange(6))
            for n in range(120)
        ],
    ]
    expected = [
        (1000 * group + a, 1000 * group + b)
        for group, sets in enumerate(groups)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if len(set_a & set_b) >= THRESHOLD * len(set_a | set_b)
    ]
    captured_tiles = []
    original_tiles = set_links._tiles

    def capture_tiles(*tables):
        captured_tiles.append(original_tiles(*tables))
        return captured_tiles[-1]

    monkeypatch.setattr(set_links, "_tiles", capture_tiles)
    with staging(spark) as stage:
        edges_df = build_similarity_edges(
            make_members_df(spark, groups), THRESHOLD, stage, block_shingles=300
        )
        assert get_component_labels(edges_df.collect()) == get_component_labels(
            expected
        )
        assert captured_tiles[0].filter("set_id < 1000").isEmpty()
