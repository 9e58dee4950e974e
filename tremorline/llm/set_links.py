"""Decide on full sets which members of a neighbourhood are connected by Jaccard similarity.

A neighbourhood is mostly one text and its near copies, so all members are first compared with its
most central one. Those that match are connected and need not meet each other. In a large
neighbourhood, such as the pages of one template, counting the shingles then rules out the members
with too many of their own to match anyone. If many are still open, the neighbourhood may hold
several texts with copies of their own. Further centres then gather those into families, and the
same count rules out the members that can match nobody outside theirs. Only what is open after all
that is compared with every member, in tiles of bounded size. No step loses a link.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tremorline.llm.batches import enumerate_lists, run_starts, rebatch_by_group
from tremorline.llm.tables import Stage
from tremorline.operators.graphs import connected_components, label_local_components
from tremorline.operators.joins import join_lookup, join_splitting_hot_keys

# A block holds about this many shingles, and at most about this many sets.
BLOCK_SHINGLES = 2**18
_BLOCK_SETS = 512
# Shingles that are multiplied out at a time.
_COLUMNS = 4096
# Up to this many tiles, comparing a neighbourhood costs less than counting its shingles.
_FEW_TILES = 16
# Centres drawn per pass. Each costs about as much as one open block, so fewer blocks get none.
_FURTHER_CENTRES = 16
# A neighbourhood gets another pass if the last one rid it of this share of its open blocks.
_LEAST_GAIN = 0.1


def build_similarity_edges(
    members: DataFrame,
    threshold: Fraction,
    stage: Stage,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Edges ``a, b`` with the same components as all links of at least ``threshold``.

    ``members`` has the columns ``group, set_id, centrality, shingles``.
    """
    centre = max_by(struct("set_id", "shingles"), struct("centrality", "set_id"))
    centres = stage(members.groupBy("group").agg(centre.alias("centre")))
    contenders = stage(_compare_with_centres(members, centres, threshold))
    links = contenders.filter("settled").select("set_id", "centre_id").toDF("a", "b")

    n_open = col("n_open")
    blocks = stage(_count_blocks(contenders, block_shingles))
    large = blocks.filter(n_open * (n_open + col("n_settled")) > _FEW_TILES)
    if not large.isEmpty():
        ruled_out = stage(
            find_unmatchable_sets(_join_groups(contenders, large), threshold, stage)
        )
        contenders = _exclude_sets(contenders, ruled_out)
        blocks = stage(_count_blocks(contenders, block_shingles))

    crowded, seeds = blocks.filter(n_open > _FURTHER_CENTRES), count()
    while not crowded.isEmpty():
        crowd, rest = (
            _join_groups(contenders, crowded, how) for how in ("inner", "left_anti")
        )
        links = stage(
            links.union(_find_sampled_edges(crowd, threshold, stage, next(seeds)))
        )
        contenders = stage(rest.unionByName(_thinned(crowd, links, threshold, stage)))
        before = crowded.select("group", n_open.alias("before"))
        blocks = stage(_count_blocks(contenders, block_shingles))
        shrinking = n_open.between(
            _FURTHER_CENTRES + 1, col("before") * (1 - _LEAST_GAIN)
        )
        crowded = stage(blocks.join(before, "group").filter(shrinking))

    others = (
        _tiles(contenders, blocks)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_compare_tiles, threshold=threshold), "a bigint, b bigint")
    )
    return others.union(links)


def find_unmatchable_sets(
    members: DataFrame,
    threshold: Fraction,
    stage: Stage,
    also_private: DataFrame | None = None,
) -> DataFrame:
    """The ``set_id`` of members that cannot have a link in their group, in linear work.

    A set can share only the shingles that some other member has too. Its best conceivable partner
    has all of those, and is no larger than the smallest member that may have a link at all.

    ``also_private`` has a ``set_id`` for each shingle that a set shares only with members that it
    is connected to already. With it, those members are found that can have no *new* link.
    """
    private = (
        members.select("group", "set_id", explode("shingles").alias("shingle"))
        .groupBy("group", "shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter(col("holders") == 1)
        .select("set_id")
    )
    if also_private is not None:
        private = private.union(also_private)
    private = private.groupBy("set_id").agg(F.count("*").alias("private"))
    sized = members.select(
        "group", "set_id", F.size("shingles").cast("bigint").alias("size")
    )
    sized = stage(sized.join(private.hint("merge"), "set_id", "left"))
    size = col("size")
    shareable = size - coalesce("private", lit(0))
    hopeful_size = when(
        _meets_jaccard_threshold(shareable, size + shareable, threshold), size
    )
    smallest = stage(sized.groupBy("group").agg(F.min(hopeful_size).alias("smallest")))
    return (
        join_lookup(sized, smallest, "group", spread_by="set_id")
        .filter(
            ~_meets_jaccard_threshold(
                shareable, size + greatest(shareable, "smallest"), threshold
            )
        )
        .select("set_id")
    )


def _join_groups(
    members: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    return join_lookup(
        members, groups.select("group"), "group", how, spread_by="set_id"
    )


def _exclude_sets(members: DataFrame, set_ids: DataFrame) -> DataFrame:
    return join_lookup(members, set_ids, "set_id", "left_anti", spread_by="set_id")


def _compare_with_centres(
    members: DataFrame, centres: DataFrame, threshold: Fraction
) -> DataFrame:
    """Each member with each ``centre_id`` of its group, and whether a link has ``settled`` it."""
    beside = join_splitting_hot_keys(
        members, centres, "group", spread_by="set_id", piece_rows=_BLOCK_SETS
    )
    shared = F.size(array_intersect("shingles", "centre.shingles")).cast("bigint")
    sizes = F.size("shingles").cast("bigint") + F.size("centre.shingles")
    return beside.select(
        "group",
        "set_id",
        "shingles",
        col("centre.set_id").alias("centre_id"),
        _meets_jaccard_threshold(shared, sizes, threshold).alias("settled"),
    )


def _find_sampled_edges(
    crowd: DataFrame, threshold: Fraction, stage: Stage, seed: int
) -> DataFrame:
    """All links to some open members, drawn at random so that each large family has one."""
    draw = xxhash64("set_id", lit(seed))
    lots = crowd.filter(~col("settled")).groupBy(
        "group", pmod(draw, lit(_FURTHER_CENTRES))
    )
    centres = lots.agg(min_by(struct("set_id", "shingles"), draw).alias("centre"))
    compared = _compare_with_centres(
        crowd, stage(centres.select("group", "centre")), threshold
    )
    return compared.filter("settled").select("set_id", "centre_id")


def _thinned(
    crowd: DataFrame, links: DataFrame, threshold: Fraction, stage: Stage
) -> DataFrame:
    """The members that may have a link outside their family, which is what ``links`` connect.

    The whole family of a group's first centre counts as ``settled`` from now on.
    """
    roots = stage(connected_components(links))
    families = crowd
    for node, name in (("set_id", "family"), ("centre_id", "first_family")):
        named = roots.select(col("node").alias(node), col("root").alias(name))
        families = join_lookup(families, named, node, "left", spread_by="set_id")
        families = families.withColumn(name, coalesce(name, node))
    families = stage(
        families.withColumn("settled", col("family") == col("first_family"))
    )
    ruled_out = stage(
        find_unmatchable_sets(
            families, threshold, stage, _find_cluster_private_shingles(families, stage)
        )
    )
    return _exclude_sets(families, ruled_out).select(*crowd.columns)


def _find_cluster_private_shingles(families: DataFrame, stage: Stage) -> DataFrame:
    """A ``set_id`` for each shingle that a set shares with others, but only within its family."""
    postings = families.select(
        "group", "set_id", "family", explode("shingles").alias("shingle")
    )
    key = ["group", "shingle"]
    in_one_family = F.min("family") == F.max("family")
    judged = postings.groupBy(key).agg(
        ((F.count("*") > 1) & in_one_family).alias("kept")
    )
    kept = stage(judged.filter("kept").select(key))
    return join_lookup(postings, kept, key, spread_by="set_id").select("set_id")


def _meets_jaccard_threshold(shared, sizes, threshold: Fraction):
    """Whether ``shared / (sizes - shared)`` reaches the threshold, for columns or arrays alike."""
    return (
        shared * (threshold.numerator + threshold.denominator)
        >= sizes * threshold.numerator
    )


def _count_blocks(judged: DataFrame, block_shingles: int) -> DataFrame:
    """The blocks that the open and the settled members fill, for each group that is undecided."""
    weight = greatest(F.size("shingles") / block_shingles, lit(1 / _BLOCK_SETS))
    weight = least(weight, lit(1.0))
    settled = col("settled")
    counts = judged.groupBy("group").agg(
        ceil(F.sum(when(~settled, weight).otherwise(0))).alias("n_open"),
        ceil(F.sum(when(settled, weight).otherwise(0))).alias("n_settled"),
        count_if(col("set_id") != col("centre_id")).alias("n_others"),
    )
    # With one member beside the centre, their comparison was the only one to make.
    return counts.filter((col("n_open") > 0) & (col("n_others") > 1))


def _tiles(judged: DataFrame, blocks: DataFrame) -> DataFrame:
    """Deal open and settled members into blocks, and pair each open block with every block."""
    settled = col("settled")
    n_open = col("n_open")
    n_settled = col("n_settled")
    draw = xxhash64("set_id")
    block = col("block")
    partner = col("partner")
    own_block = when(settled, n_open + pmod(draw, n_settled)).otherwise(
        pmod(draw, n_open)
    )
    n_partners = when(settled, n_open).otherwise(n_open + n_settled)
    return (
        join_lookup(judged, blocks, "group", spread_by="set_id")
        .withColumn("block", own_block)
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            xxhash64("group", least(block, partner), greatest(block, partner)).alias(
                "tile"
            ),
            (block <= partner).alias("is_left"),
            (block >= partner).alias("is_right"),
            "set_id",
            "shingles",
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "tile"):
        firsts = np.flatnonzero(run_starts(batch["tile"].to_numpy()))
        stars = []
        for first, last in pairwise([*firsts, len(batch)]):
            tile = batch[first:last]
            left = tile.filter(tile["is_left"])
            right = tile.filter(tile["is_right"])
            sizes = np.add.outer(_set_sizes(left), _set_sizes(right))
            rows, columns = np.nonzero(
                _meets_jaccard_threshold(
                    _count_intersections(left, right), sizes, threshold
                )
            )
            ends = [
                left["set_id"].to_numpy()[rows],
                right["set_id"].to_numpy()[columns],
            ]
            stars.append(label_local_components(np.stack(ends)))
        yield pa.record_batch(list(np.hstack(stars)), names=["a", "b"])


def _set_sizes(block: pa.RecordBatch) -> np.ndarray:
    return block["shingles"].value_lengths().to_numpy().astype(np.int64)


def _count_intersections(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
    """The product of two blocks' incidence matrices, over the shingles that both blocks have."""
    shingles = [block["shingles"].flatten().to_numpy() for block in (left, right)]
    common = np.intersect1d(*shingles)

    def incidence(block: pa.RecordBatch, own: np.ndarray) -> Iterator[np.ndarray]:
        column = np.searchsorted(common, own)
        is_common = np.searchsorted(common, own, "right") > column
        row = enumerate_lists(_set_sizes(block))[0][is_common]
        column = column[is_common]
        for first in range(0, len(common), _COLUMNS):
            part = np.zeros(
                (len(block), min(_COLUMNS, len(common) - first)), np.float32
            )
            inside = (column >= first) & (column < first + _COLUMNS)
            part[row[inside], column[inside] - first] = 1
            yield part

    shared = np.zeros((len(left), len(right)), np.int64)
    for a, b in zip(incidence(left, shingles[0]), incidence(right, shingles[1])):
        shared += (a @ b.T).astype(np.int64)
    return shared
