"""Cluster near-duplicate documents with a chosen-path similarity join on word shingles.

1. Deduplicate identical shingle sets, so exact duplicates add no further work.
2. Build candidate groups using chosen-path trees over the MinHash sketches.
3. Recompute shingles for the candidates only, and verify their edges against the full sets.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
)

from tremorline.llm.chosen_path import Forest, build_leaves, find_candidate_edges
from tremorline.llm.set_links import BLOCK_SHINGLES, build_similarity_edges
from tremorline.llm.shingles import set_summary, shingle_set
from tremorline.llm.tables import (
    Stage,
    join_by_row_key,
    wrap_with_row_key,
    row_key,
    staging,
)
from tremorline.operators.graphs import connected_components
from tremorline.operators.joins import join_lookup
from tremorline.runtime import checkpointed


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose shingle Jaccard similarity is at least ``threshold``.

    There are no false positives. ``recall`` is the minimum probability of finding a pair exactly at
    the threshold; it is much higher for more similar pairs, and for pairs that reach a leaf early,
    as most do. ``leaf_size`` and ``block_shingles`` limit the work per task.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    leaf_size: int = 64
    block_shingles: int = BLOCK_SHINGLES

    def __post_init__(self):
        if not (
            self.shingle_words >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1
        ):
            raise ValueError(f"not a usable similarity: {self}")


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster documents and return ``doc_id, row_key, n_shingles, component_id, kept`` per row.

    A cluster is a connected component of the similarity graph. The document with the smallest
    ``row_key`` is kept, and its id becomes the ``component_id``; null ids sort first. A text shorter
    than one shingle counts as a single shingle. Null texts and texts without words match nothing
    and are kept. Rows with the same id and text are treated as one document and get the same result.
    """
    with staging(docs.sparkSession) as stage:
        summary = set_summary("text", config.shingle_words).alias("summary")
        summaries = stage(
            docs.select(row_key(), summary).select("row_key", "summary.*")
        )
        shingle_sets = stage(_distinct_sets(summaries))
        candidates = stage(_find_candidate_groups(docs, shingle_sets, config, stage))
        threshold = Fraction(config.threshold).limit_denominator(10**6)
        edges = build_similarity_edges(
            candidates, threshold, stage, config.block_shingles
        )
        representatives = stage(
            _select_representatives(shingle_sets, _find_components(edges, stage), stage)
        )

        summaries = summaries.drop("sketch").withColumn("read_in", spark_partition_id())
        joined = join_lookup(
            summaries,
            representatives,
            "digest",
            "left",
            spread_by=["row_key", "read_in"],
        )
        representative = coalesce("leader", "row_key")
        return checkpointed(
            joined.select(
                "row_key.doc_id",
                "row_key",
                "n_shingles",
                representative["doc_id"].alias("component_id"),
                (representative == col("row_key")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one full row per :func:`cluster_near_duplicates` cluster, dropping exact copies too."""
    duplicate_keys = checkpointed(
        cluster_near_duplicates(docs, config)
        .groupBy("row_key", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    flagged = join_by_row_key(wrap_with_row_key(docs), duplicate_keys, "left")
    deduped = flagged.filter(col("kept").isNull()).select("row")
    if not duplicate_keys.filter("kept").isEmpty():
        min_row = min_by("row", col("row").cast("string")).alias("row")
        deduped = deduped.union(
            flagged.filter("kept").groupBy("row_key").agg(min_row).select("row")
        )
    return deduped.select("row.*")


def _distinct_sets(summaries: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with its smallest ``row_key``.

    The generated ``set_id`` values are stable only once the result is staged.
    """
    return (
        summaries.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min("row_key").alias("row_key"),
            count("*").alias("n_rows"),
            first("sketch").alias("sketch"),
        )
        .withColumn("set_id", monotonically_increasing_id())
    )


def _find_candidate_groups(
    docs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Return ``group, set_id, centrality, shingles`` for each set with a candidate match."""
    forest = Forest.for_recall(config.threshold, config.recall, config.leaf_size)
    leaves = build_leaves(shingle_sets, forest, stage)
    groups = _find_components(find_candidate_edges(leaves, shingle_sets, forest), stage)
    # An original text shares leaves with most of its copies, which gives it high centrality.
    centrality = leaves.groupBy("set_id").agg(F.sum("size").alias("centrality"))
    candidates = stage(
        groups.join(centrality, "set_id").join(
            shingle_sets.select("set_id", "row_key"), "set_id"
        )
    )
    texts = join_by_row_key(docs.select(row_key(), "text"), candidates, "inner")
    return texts.dropDuplicates(["set_id"]).select(
        "group",
        "set_id",
        "centrality",
        shingle_set("text", config.shingle_words).alias("shingles"),
    )


def _find_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Return ``set_id, group`` for every set in a connected component of two or more sets."""
    non_roots = stage(connected_components(edges).filter(col("node") != col("root")))
    roots = non_roots.select(col("root").alias("node"), "root").distinct()
    return non_roots.union(roots).toDF("set_id", "group")


def _select_representatives(
    shingle_sets: DataFrame, components: DataFrame, stage: Stage
) -> DataFrame:
    """Return ``digest, leader`` for sets that have multiple rows or belong to a larger cluster."""
    duplicate_sets = stage(
        shingle_sets.join(components, "set_id", "left")
        .filter(col("group").isNotNull() | (col("n_rows") > 1))
        .select("digest", "row_key", coalesce("group", "set_id").alias("group"))
    )
    representatives = stage(
        duplicate_sets.groupBy("group").agg(F.min("row_key").alias("leader"))
    )
    return join_lookup(
        duplicate_sets, representatives, "group", spread_by="digest"
    ).select("digest", "leader")
