"""Merge-on-read tables that a stream upserts into by appending each micro-batch's changes.

Each batch is written as a segment folder ``changes-<level>-<first batch>-<last batch>``, and
readers select the latest row per key. Eight segments at one level are compacted into one at the
next, so a table of n batches has about log(n) segments to read, and each row is rewritten about
log(n) / log(8) times.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from tremorline.operators.joins import BROADCAST_ROW_LIMIT, join_lookup
from tremorline.operators.keyed import latest_per_key
from tremorline.sources.folders import Folder

_LAYOUT_FILE = "_layout.json"
_COMPACTION_FAN_IN = 8
_BATCH, _DELETED = "_batch", "_deleted"
# Lookups filter on key ranges of this width, widened if there would be more than `_MOST_RANGES`.
_KEYS_PER_RANGE, _MOST_RANGES = 1024, 64


class _Segment(NamedTuple):
    level: int
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"changes-{self.level}-{self.first}-{self.last}"


class ChangeLog:
    """A single-writer table with one current row per key. Readers only need its path.

    The current row is the one with the highest ``order``, with ties broken by the latest batch.
    Files are sorted by ``keys``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.keys = list(keys)
        self.order = [*order, _BATCH]

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later batches."""
        return self._current(self._changes(self._segments()))

    def rows_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows whose leading key columns match a row in ``keys_df``.

        ``keys_df`` must contain only those columns. The first must be an integer and is used to
        skip files outside the requested key ranges.
        """
        key = col(keys_df.columns[0])
        low, high, count = keys_df.agg(F.min(key), F.max(key), F.count("*")).first()
        candidates = self._changes(self._segments()).filter(
            _build_key_range_filter(keys_df, key, low, high)
        )
        matching = join_lookup(
            candidates,
            keys_df if count <= BROADCAST_ROW_LIMIT else keys_df.distinct(),
            keys_df.columns,
            "left_semi",
            spread_by=self._layout()["keys"],
            small=count <= BROADCAST_ROW_LIMIT,
        )
        return self._current(matching)

    def rows_of_batch(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by ``batch_id``, which must be the latest batch."""
        changes = self._changes(self._segments()[-1:]).filter(col(_BATCH) == batch_id)
        return changes.filter(~col(_DELETED)).drop(_BATCH, _DELETED)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((segment.last for segment in self._segments()), default=-1)

    def append(
        self, upserts: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Write a batch's upserts and ``deleted`` keys, unless the batch is already committed."""
        if batch_id > self.last_batch():
            changes = upserts.withColumn(_DELETED, lit(False))
            if deleted is not None:
                tombstones = deleted.select(*self.keys, lit(True).alias(_DELETED))
                changes = changes.unionByName(tombstones, allowMissingColumns=True)
            batch_changes = changes.withColumn(_BATCH, lit(batch_id).cast("bigint"))
            self._write(batch_changes, _Segment(0, batch_id, batch_id))
        while True:
            latest = self._segments()[-_COMPACTION_FAN_IN:]
            if len(latest) < _COMPACTION_FAN_IN or latest[0].level != latest[-1].level:
                return
            compacted = _Segment(latest[0].level + 1, latest[0].first, latest[-1].last)
            self._write(self._changes(latest), compacted)

    def superseded_folders(self) -> list[str]:
        """List folders superseded by compaction. They can be deleted once no reader uses them."""
        active = {segment.name for segment in self._segments()}
        return [
            (self.root / name).path for name in self.root.names() if name not in active
        ]

    def _segments(self) -> list[_Segment]:
        """Return the minimal set of segments that covers every batch, oldest first."""
        segments = (
            _Segment(*map(int, name.split("-")[1:])) for name in self.root.names()
        )
        active = []
        for segment in sorted(segments, key=lambda s: (s.first, -s.level)):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _layout(self) -> dict:
        if not (segments := self._segments()):
            raise FileNotFoundError(f"no table at {self.root.path}")
        return json.loads((self.root / segments[-1].name).read_note(_LAYOUT_FILE))

    def _changes(self, segments: list[_Segment]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(self._layout()["schema"]))
        return reader.parquet(
            *((self.root / segment.name).path for segment in segments)
        )

    def _current(self, changes: DataFrame) -> DataFrame:
        layout = self._layout()
        latest = latest_per_key(changes, layout["keys"], layout["order"])
        return latest.filter(~col(_DELETED)).drop(_BATCH, _DELETED)

    def _write(self, changes: DataFrame, segment: _Segment) -> None:
        latest = latest_per_key(changes, self.keys, self.order)
        # Compacted segments are large, so sort globally to give their files disjoint key ranges.
        sort = latest.sort if segment.level else latest.sortWithinPartitions
        layout = {
            "keys": self.keys,
            "order": self.order,
            "schema": latest.schema.jsonValue(),
        }
        with (self.root / segment.name).publishing() as staging:
            sort(*self.keys).write.parquet(staging.path)
            staging.write_note(_LAYOUT_FILE, json.dumps(layout))


def _build_key_range_filter(
    keys_df: DataFrame, key: Column, low: int | None, high: int | None
) -> Column:
    """Build a predicate from a small number of ranges that cover every key in ``keys_df``."""
    if low is None or high - low < _KEYS_PER_RANGE:
        return key.between(low, high)
    range_id = floor(key / max(_KEYS_PER_RANGE, (high - low) // _MOST_RANGES))
    predicate = lit(False)
    for _, min_key, max_key in (
        keys_df.groupBy(range_id).agg(F.min(key), F.max(key)).collect()
    ):
        predicate |= key.between(min_key, max_key)
    return predicate
