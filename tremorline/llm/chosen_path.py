"""Generate set similarity join candidates with Chosen Path (Christiani, Pagh, Sivertsen 2018).

Each tree node samples random positions of the MinHash sketch and partitions its sets by their
MinHash values at those positions. Two sets follow the same branch with probability equal to their
Jaccard similarity. A sufficiently small node becomes a leaf, whose sketches are compared pairwise.
Enough independent trees are built that a pair at the threshold shares a leaf in at least one with
high probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from tremorline.llm.batches import rebatch_by_group
from tremorline.llm.shingles import SKETCH_SIZE
from tremorline.llm.tables import Stage
from tremorline.operators.graphs import label_local_components
from tremorline.operators.joins import join_lookup

# Node sizes are computed after every second token, so one shuffle covers two levels of the tree.
_PASSES = 3
_TOKENS_PER_PASS = 2


@dataclass(frozen=True)
class Forest:
    """Forest parameters: tree count, minimum matching sketch positions per candidate, leaf size."""

    trees: int
    min_agreement: int
    leaf_size: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, leaf_size: int) -> "Forest":
        """Return the smallest forest that achieves ``recall`` at the threshold, even at full depth.

        Sketch comparison gets 1% of the false negative budget, and branching gets the rest.
        """
        agreement_pmf = [
            math.comb(SKETCH_SIZE, k)
            * threshold**k
            * (1 - threshold) ** (SKETCH_SIZE - k)
            for k in range(SKETCH_SIZE + 1)
        ]
        min_agreement = int(
            np.searchsorted(np.cumsum(agreement_pmf), (1 - recall) / 100)
        )
        if not min_agreement:
            raise ValueError("the sketches are too short for this threshold and recall")
        miss_probs = 1 - (np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE) ** (
            _PASSES * _TOKENS_PER_PASS
        )
        miss_probs[:min_agreement] = 1
        n_trees = 1
        while np.dot(agreement_pmf, miss_probs**n_trees) > 1 - recall:
            n_trees += 1
        return cls(n_trees, min_agreement, leaf_size)


def build_leaves(sets: DataFrame, forest: Forest, stage: Stage) -> DataFrame:
    """Return ``set_id, node, size, least_id`` for each member of a leaf with more than one set.

    A node that is still oversized at full depth contains near-duplicates of one text, which further
    tokens would not separate. It becomes a leaf regardless of its size.
    """
    node, node_cols = xxhash64("tree"), []
    paths = sets.withColumn("tree", explode(sequence(lit(1), lit(forest.trees))))
    for depth in range(_PASSES * _TOKENS_PER_PASS):
        token = get("sketch", pmod(node, lit(SKETCH_SIZE)).cast("int"))
        node_cols.append(f"node_{depth}")
        paths = paths.withColumn(node_cols[-1], xxhash64(node, token))
        node = col(node_cols[-1])
    level_cols = node_cols[_TOKENS_PER_PASS - 1 :: _TOKENS_PER_PASS]

    leaves = []
    paths = paths.select("set_id", *level_cols)
    for level_col in level_cols:
        paths = paths.withColumnRenamed(level_col, "node")
        node_sizes = paths.groupBy("node").agg(
            count("*").alias("size"), F.min("set_id").alias("least_id")
        )
        shared_nodes = stage(node_sizes.filter(col("size") > 1))
        members = stage(join_lookup(paths, shared_nodes, "node", spread_by="set_id"))
        is_leaf = (col("size") <= forest.leaf_size) | lit(level_col == level_cols[-1])
        leaves.append(
            members.filter(is_leaf).select("set_id", "node", "size", "least_id")
        )
        paths = members.filter(~is_leaf).drop("node", "size", "least_id")
        if paths.isEmpty():
            break
    return reduce(DataFrame.unionByName, leaves)


def find_candidate_edges(
    leaves: DataFrame, sets: DataFrame, forest: Forest
) -> DataFrame:
    """Return edges ``a, b`` connecting all sets that share a leaf and have similar sketches.

    Each batch of leaves emits one spanning star per connected component instead of all pairs.
    """
    is_small = col("size") <= forest.leaf_size
    # Comparing one byte per token is enough; collisions only add candidates.
    byte_sketch = transform(
        "sketch", lambda token: (token.bitwiseAND(255) - 128).cast("tinyint")
    )
    small_leaf_edges = (
        leaves.filter(is_small)
        .join(sets.select("set_id", byte_sketch.alias("sketch")), "set_id")
        .select("node", "set_id", "sketch")
        .repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(
            partial(_compare_leaves, least=forest.min_agreement), "a bigint, b bigint"
        )
    )
    return small_leaf_edges.union(leaves.filter(~is_small).select("set_id", "least_id"))


def _compare_leaves(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_group(batches, "node"):
        nodes = batch["node"].to_numpy()
        ids = batch["set_id"].to_numpy()
        sketches = batch["sketch"].flatten().to_numpy().reshape(-1, SKETCH_SIZE)
        rows = np.arange(len(nodes))
        remaining_in_leaf = np.searchsorted(nodes, nodes, "right") - rows - 1
        pairs = [np.empty((2, 0), np.int64)]
        for offset in range(1, remaining_in_leaf.max() + 1):
            rows = rows[remaining_in_leaf[rows] >= offset]
            matches = rows[
                (sketches[rows] == sketches[rows + offset]).sum(axis=1) >= least
            ]
            pairs.append(np.stack([ids[matches], ids[matches + offset]]))
        yield pa.record_batch(
            list(label_local_components(np.hstack(pairs))), names=["a", "b"]
        )
