"""Compute the Gram matrix (A^T A) of a tall sparse matrix without exploding rows into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of rows and distinct keys in each dense block that a task multiplies.
_BLOCK_ROWS = 8192
_BLOCK_KEYS = 1024


def gram_matrix(df: DataFrame) -> DataFrame:
    """Return ``key, other_key, total``: the dot product across rows for every pair of keys.

    Each input row has ``entries``, an array of ``struct<key, value>``. Tasks multiply blocks of
    rows and emit one partial sum per key pair and block. Partial sums of zero are omitted.
    """
    key_type = df.schema["entries"].dataType.elementType["key"].dataType.simpleString()
    schema = f"key {key_type}, other_key {key_type}, total double"
    partial_sums = df.select("entries").mapInArrow(_multiply_blocks, schema)
    return partial_sums.groupBy("key", "other_key").agg(F.sum("total").alias("total"))


def _multiply_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _multiply(batch["entries"])


def _multiply(rows: pa.ListArray) -> Iterator[pa.RecordBatch]:
    entries = rows.flatten()
    encoded_keys = entries.field("key").dictionary_encode()
    keys = encoded_keys.dictionary
    if len(rows) > _BLOCK_ROWS or (len(keys) > _BLOCK_KEYS and len(rows) > 1):
        yield from _multiply(rows[: len(rows) // 2])
        yield from _multiply(rows[len(rows) // 2 :])
        return
    row_indices = np.repeat(np.arange(len(rows)), rows.value_lengths().fill_null(0))
    matrix = np.zeros((len(rows), len(keys)))
    np.add.at(
        matrix, (row_indices, encoded_keys.indices), entries.field("value").to_numpy()
    )
    for start in range(0, len(keys), _BLOCK_KEYS):
        totals = matrix[:, start : start + _BLOCK_KEYS].T @ matrix
        left, right = np.nonzero(totals)
        columns = [keys.take(left + start), keys.take(right), totals[left, right]]
        yield pa.record_batch(columns, names=["key", "other_key", "total"])
