"""Find tree roots and connected components in a logarithmic number of Spark passes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct

from tremorline.operators.joins import has_at_most, join_lookup
from tremorline.runtime import checkpointed

# Once a graph is contracted to this many edges (32 MB), it is processed in a single task.
LOCAL_EDGE_LIMIT = 2_000_000


def follow_to_roots(links: DataFrame, near_by: str = "node") -> DataFrame:
    """Resolve a forest of ``node, parent`` links to ``node, root, steps``.

    A root has a null parent or no row. Rows are range-partitioned by ``near_by``, which should
    tend to keep linked nodes together: each task first compresses the paths within its own
    batches. Only the nodes where paths cross batch boundaries then take part in pointer jumping,
    which halves the remaining path length in every pass.
    """
    initial_paths = links.orderBy(near_by, "node").select(
        "node",
        coalesce("parent", "node").alias("root"),
        col("parent").isNotNull().cast("bigint").alias("steps"),
        col("parent").isNull().alias("done"),
    )
    paths = checkpointed(
        initial_paths.mapInArrow(_compress_paths, initial_paths.schema)
    )
    boundary_nodes = (
        paths.filter(~col("done")).select(col("root").alias("node")).distinct()
    )
    boundary_paths = checkpointed(paths.join(boundary_nodes, "node", "left_semi"))
    while not boundary_paths.filter(~col("done")).isEmpty():
        boundary_paths = checkpointed(_jump_pointers(boundary_paths, boundary_paths))
    return _jump_pointers(paths, boundary_paths).drop("done")


def connected_components(
    edges: DataFrame, local_limit: int = LOCAL_EDGE_LIMIT
) -> DataFrame:
    """Return ``node, root`` for edges ``a, b``, where ``root`` is the component's smallest node.

    A root may have no row of its own. While the graph exceeds ``local_limit`` edges, each node with
    a smaller neighbour is contracted into its smallest one, which at least halves the node count
    every two passes.
    """
    contractions = []
    edges = _normalise_edges(edges)
    while not has_at_most(edges, local_limit):
        parent_links = edges.groupBy(col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        root_map = checkpointed(follow_to_roots(parent_links).drop("steps"))
        edges = _normalise_edges(
            _relabel_with_roots(
                _relabel_with_roots(edges, "a", root_map), "b", root_map
            )
        )
        contractions.append(root_map)
    roots = edges.repartition(1).mapInArrow(
        _label_small_graph, "node bigint, root bigint"
    )
    for root_map in reversed(contractions):
        roots = checkpointed(roots)
        roots = roots.unionByName(_relabel_with_roots(root_map, "root", roots))
    return roots


def label_local_components(edges: np.ndarray) -> np.ndarray:
    """Label the connected components of an in-memory ``(2, n_edges)`` array of node ids.

    Returns two rows: the node ids, and the smallest id in each node's component.
    """
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.stack([nodes, nodes[root]])


def _jump_pointers(paths: DataFrame, boundary_paths: DataFrame) -> DataFrame:
    next_hops = boundary_paths.select(
        col("node").alias("root"), struct("root", "steps", "done").alias("next")
    )
    return join_lookup(paths, next_hops, "root", "left", spread_by="node").select(
        "node",
        coalesce("next.root", "root").alias("root"),
        (col("steps") + coalesce("next.steps", lit(0))).alias("steps"),
        coalesce("next.done", lit(True)).alias("done"),
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return checkpointed(ordered.filter(col("a") != col("b")).distinct())


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    root_lookup = roots.select(col("node").alias(column), col("root").alias("_new"))
    joined = join_lookup(df, root_lookup, column, "left", spread_by=df.columns)
    return joined.withColumn(column, coalesce("_new", column)).select(*df.columns)


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node, root, steps, done = (np.array(column) for column in batch.columns)
        next_index = np.array(pc.index_in(batch["root"], batch["node"]).fill_null(-1))
        while len(active := np.flatnonzero(~done & (next_index >= 0))):
            parents = next_index[active]
            steps[active] += steps[parents]
            root[active], done[active], next_index[active] = (
                root[parents],
                done[parents],
                next_index[parents],
            )
        yield pa.record_batch([node, root, steps, done], schema=batch.schema)


def _label_small_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edges:
        yield pa.record_batch(
            list(label_local_components(np.hstack(edges))), names=["node", "root"]
        )
