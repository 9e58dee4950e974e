"""Shard assignments are balanced, stable and independent of input partitioning."""

import math
import zlib
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sort_rows,
    make_random_text,
    read_table_rows,
)
from tremorline.llm import queries
from tremorline.llm.sharding import assign_shards, write_shards


def get_shard_loads(rows):
    loads = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    return loads


def numbered(spark, count):
    return spark.range(count).toDF("doc_id")


def test_edge_cases_and_hot_key_are_balanced_regardless_of_partitioning(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (1, make_random_text(1, 100_000)),
        *[(7, "hot")] * 300,
        *((n, "") for n in range(600)),
    ]
    df = documents(spark, docs)
    rows, repartitioned_rows = (
        assign_shards(input_df, 7).select("doc_id", "text", "shard", "slot").collect()
        for input_df in (df, df.repartition(5, "text"))
    )
    loads = get_shard_loads(rows)
    assert (
        sorted(loads) == list(range(7))
        and max(loads.values()) - min(loads.values()) <= 1
    )
    assert sort_rows(row[:2] for row in rows) == sort_rows(docs)
    assert sort_rows(rows) == sort_rows(repartitioned_rows)


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.11), (0.05, 0.08)])
def test_adding_shard_reassigns_few_rows(spark, slack, most_moved):
    before, after = (
        assign_shards(numbered(spark, 20_000), n, slack=slack).collect()
        for n in (16, 17)
    )
    assert max(get_shard_loads(after).values()) <= math.ceil(20_000 / 17 * (1 + slack))
    reassigned = {row[:2] for row in after} - {row[:2] for row in before}
    assert len(reassigned) / 20_000 < most_moved


def test_rows_move_only_to_new_shard_with_spare_capacity(spark):
    before, after = (
        assign_shards(numbered(spark, 2000), n, slack=9).collect() for n in (4, 5)
    )
    assert {
        shard for _, shard in {row[:2] for row in after} - {row[:2] for row in before}
    } == {4}


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    assert set(
        get_shard_loads(assign_shards(numbered(spark, 3), 16).collect()).values()
    ) == {1}
    assert assign_shards(documents(spark, []), 16).collect() == []


def test_writes_corpus_manifest_partitioned_by_shard(spark, small_dir, tmp_path):
    write_shards(queries.shard_manifest(spark, small_dir), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert (
        len(list((tmp_path / "shards").glob("shard=*")))
        == len(get_shard_loads(rows))
        == 16
    )
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    )
