"""Versioned tables that support replace and merge with snapshot isolation for readers.

Each commit writes a ``version=N`` folder containing only the changed partitions and a manifest
that maps every partition to its current version. The folder is published with a single rename, so
an interrupted job leaves the table unchanged. Existing data is never overwritten or deleted.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from tremorline.functions.numbers import integer_divide
from tremorline.sources.folders import Folder

_MANIFEST_FILE = "_manifest.json"
_IDS_PER_BLOCK = 100_000
_BLOCK_COUNT = 4096


def with_id_block(df: DataFrame) -> DataFrame:
    """Add ``id_block``, a partition column for tables keyed by ``event_id``.

    Nearby IDs share a block, so a batch of recent events rewrites few partitions. Block numbers
    wrap around, which caps the partition count at a few thousand.
    """
    id_block = pmod(integer_divide(col("event_id"), _IDS_PER_BLOCK), lit(_BLOCK_COUNT))
    return df.withColumn("id_block", id_block)


class MergeResult(NamedTuple):
    """The rows of a table after a merge, split into rewritten and untouched partitions."""

    rewritten: DataFrame
    untouched: DataFrame


class VersionedTable:
    """A single-writer table stored as a folder of committed versions. Readers need only its path."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Folder(spark, path)
        self.partition_by = tuple(partition_by)
        self.file_format = file_format

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed."""
        name_parts = (name.partition("=") for name in self.root.names())
        return max(
            (int(value) for key, _, value in name_parts if key == "version"), default=0
        )

    def current_folders(self) -> list[str]:
        """Return the data folders of the current snapshot. Data in other folders is superseded."""
        return self._folders(self._manifest())

    def superseded_folders(self) -> list[str]:
        """Return version folders with no current data. They can expire once no reader uses them."""
        active_versions = {self.version(), *self._manifest()["partitions"].values()}
        all_versions = {
            int(name.removeprefix("version=")) for name in self.root.names()
        }
        return [
            f"{self.root.path}/version={version}"
            for version in sorted(all_versions - active_versions)
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._read(self._manifest())

    def replace(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._commit(df, df.schema, {})

    def replace_partitions(self, df: DataFrame) -> None:
        """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._commit(
            df, df.schema, self._manifest()["partitions"] if self.version() else {}
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> MergeResult:
        """Rewrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        Other partitions are neither read nor written. Columns added by ``merge_fn``, such as the
        action applied to each row, appear in the result but not in the table schema.
        ``changes_df`` is evaluated more than once.
        """
        manifest = (
            self._manifest()
            if self.version()
            else self._describe(changes_df.schema, {})
        )
        existing_df = self._read(manifest)
        partition_filter = self._partitions_touched_by(changes_df)
        merged_df = merge_fn(existing_df.filter(partition_filter), changes_df)
        written_partitions = self._commit(
            merged_df, existing_df.schema, manifest["partitions"]
        )
        rewritten_df = self._read(self._describe(merged_df.schema, written_partitions))
        return MergeResult(rewritten_df, existing_df.filter(~partition_filter))

    def _partitions_touched_by(self, changes_df: DataFrame) -> Column:
        """Build a filter that prunes a scan to the partitions affected by ``changes_df``."""
        partition_filter = lit(True)
        if self.partition_by:
            partition_values = changes_df.agg(
                *map(collect_set, self.partition_by)
            ).first()
            for name, values in zip(self.partition_by, partition_values):
                partition_filter &= col(name).isin(values)
        return partition_filter

    def _commit(
        self, df: DataFrame, schema: StructType, base_partitions: dict[str, int]
    ) -> dict[str, int]:
        version = self.version() + 1
        if self.partition_by:
            # AQE splits skewed partitions and coalesces small ones, producing fewer, larger files.
            df = df.hint("rebalance", *self.partition_by)
        with (self.root / f"version={version}").publishing() as staging:
            df.write.format(self.file_format).partitionBy(*self.partition_by).save(
                staging.path
            )
            leaf_dirs = [""]
            for _ in self.partition_by:
                leaf_dirs = [
                    f"{prefix}{name}/"
                    for prefix in leaf_dirs
                    for name in (staging / prefix).names()
                ]
            written_partitions = dict.fromkeys(leaf_dirs, version)
            staging.write_note(
                _MANIFEST_FILE,
                json.dumps(
                    self._describe(schema, base_partitions | written_partitions)
                ),
            )
        return written_partitions

    def _describe(self, schema: StructType, partitions: dict[str, int]) -> dict:
        return {
            "format": self.file_format,
            "schema": schema.jsonValue(),
            "partitions": partitions,
        }

    def _manifest(self) -> dict:
        version = self.version()
        if not version:
            raise FileNotFoundError(f"no table at {self.root.path}")
        return json.loads((self.root / f"version={version}").read_note(_MANIFEST_FILE))

    def _folders(self, manifest: dict) -> list[str]:
        return [
            f"{self.root.path}/version={version}/{partition}"
            for partition, version in manifest["partitions"].items()
        ]

    def _read(self, manifest: dict) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.format(manifest["format"]).schema(schema)
        if manifest["partitions"]:
            reader = reader.option("basePath", self.root.path)
        return reader.load(self._folders(manifest)).select(*schema.names)
