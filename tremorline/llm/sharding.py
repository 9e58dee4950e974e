"""Consistent hashing with bounded loads (Mirrokni, Thorup, Zadimoghaddam 2018).

Keys and the virtual nodes of all shards are hashed onto one ring. A key is assigned to the next
node clockwise whose shard has capacity. All keys between two nodes share a probe sequence, so the
allocation is computed from one count per node, and Spark only has to rank the rows.
"""

import hashlib
import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id, struct, xxhash64

from tremorline.llm.batches import make_struct_array
from tremorline.operators.keyed import number_in_order


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 512,
    slack: float = 0.0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the contiguous zero-based row index in that shard.

    No shard gets more than ``1 + slack`` times its share of the rows, rounded up. With no slack,
    shard sizes differ by at most one; with more slack, fewer rows move when a shard is added.

    Null is treated as a regular key. Rows with the same key share a ring position, are ordered by
    a hash of their contents, and overflow like any other rows, so a hot key cannot skew the shards.
    The result is independent of input order and partitioning. Empty input gives empty output.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    node_positions, node_shards = _build_hash_ring(n_shards, virtual_nodes)
    df = df.drop(*({"shard", "slot"} - {key}))
    hashed = df.select(
        xxhash64(key).alias("position"),
        xxhash64(struct("*").cast("string")).alias("content"),
        # Tie-breaker that lets the sort distribute identical rows across several tasks.
        spark_partition_id().alias("read_in"),
        struct("*").alias("row"),
    )
    ranked = number_in_order(hashed, "rank", "position", "content", "read_in")

    @arrow_udf("bigint")
    def find_next_node(positions: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(node_positions, positions.to_numpy()))

    rows_per_node = dict(ranked.groupBy(find_next_node("position")).count().collect())
    first_rank, shard, first_slot = _allocate_on_ring(
        rows_per_node, node_shards, _shard_capacities(rows_per_node, n_shards, slack)
    )

    @arrow_udf("shard int, slot bigint")
    def get_assignment(ranks: pa.Array) -> pa.Array:
        ranks = ranks.to_numpy()
        range_index = np.searchsorted(first_rank, ranks, "right") - 1
        slots = first_slot[range_index] + ranks - first_rank[range_index]
        return make_struct_array(shard=shard[range_index].astype(np.int32), slot=slots)

    return ranked.select("row", get_assignment("rank").alias("place")).select(
        "row.*", "place.*"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write sharded rows as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_hash_ring(
    n_shards: int, virtual_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted node positions and their shards. Adding a shard never moves existing nodes."""
    names = (
        f"{shard}/{node}" for shard in range(n_shards) for node in range(virtual_nodes)
    )
    digests = b"".join(hashlib.sha256(name.encode()).digest()[:8] for name in names)
    positions = np.frombuffer(digests, "<i8")
    order = np.argsort(positions)
    return positions[order], order // virtual_nodes


def _shard_capacities(
    rows_per_node: Mapping[int, int], n_shards: int, slack: float
) -> list[int]:
    total = sum(rows_per_node.values())
    if slack:
        return [math.ceil(total * (1 + slack) / n_shards)] * n_shards
    return [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]


def _allocate_on_ring(
    rows_per_node: Mapping[int, int], node_shards: np.ndarray, capacities: list[int]
) -> np.ndarray:
    """Return the first rank, shard and first slot of each allocated row range, sorted by rank.

    All rows try their initial node before any probes the next, so only overflow rows are displaced.
    """
    pending, rank = [], 0
    for node, count in sorted(rows_per_node.items()):
        pending.append((node, rank, count))
        rank += count
    loads, allocations = [0] * len(capacities), []
    while pending:
        overflow = []
        for node, rank, count in pending:
            shard = node_shards[node % len(node_shards)]
            n_assigned = min(count, capacities[shard] - loads[shard])
            if n_assigned:
                allocations.append((rank, shard, loads[shard]))
                loads[shard] += n_assigned
            if n_assigned < count:
                overflow.append((node + 1, rank + n_assigned, count - n_assigned))
        pending = overflow
    return np.array(sorted(allocations), np.int64).reshape(-1, 3).T.copy()
