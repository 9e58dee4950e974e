"""Join strategies that handle skewed keys."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tremorline.runtime import checkpointed

# Maximum rows of a narrow table to broadcast (tens of megabytes).
BROADCAST_ROW_LIMIT = 500_000
# Maximum rows of a narrow table to inline in the query plan (about one megabyte).
INLINE_ROW_LIMIT = 20_000
# Target maximum rows per key in each task of a shuffle join.
PIECE_ROWS = 100_000
_SALTS = 32

_ColumnNames = str | Sequence[str]


def has_at_most(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` has at most ``limit`` rows, reading only just past the limit."""
    return df.select().offset(limit).isEmpty()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow table is small enough to broadcast."""
    return has_at_most(df, BROADCAST_ROW_LIMIT)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: _ColumnNames,
    how: str = "inner",
    *,
    spread_by: _ColumnNames = "event_id",
    small: bool | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a large, possibly skewed table to a narrow lookup table with few rows per key.

    The lookup is broadcast if it passes :func:`fits_broadcast`. Pass ``small`` to skip that check
    when the result is already known. Larger lookups use :func:`join_splitting_hot_keys`, to which
    ``tasks`` is forwarded, or a uniformly salted join if ``df`` is streaming.
    """
    if fits_broadcast(lookup) if small is None else small:
        return df.join(broadcast(lookup), _as_list(on), how)
    if df.isStreaming:
        return _join_salted(df, lookup, on, how, spread_by)
    return join_splitting_hot_keys(
        df, lookup, on, how, spread_by=spread_by, tasks=tasks
    )


def inline_lookup(lookup: DataFrame, key: str) -> Callable[[Column], Column] | None:
    """Return a function mapping a key to an array of its rows, or None if ``lookup`` is too large.

    Unlike a join, the function can be applied to array elements, which avoids exploding the array
    and shuffling to regroup it. The rows are embedded in the query plan as a hash table.
    """
    hashed = lookup.filter(col(key).isNotNull()).select(F.hash(key), struct("*"))
    rows = hashed.take(INLINE_ROW_LIMIT + 1)
    if len(rows) > INLINE_ROW_LIMIT:
        return None
    buckets = [[] for _ in range(2 * len(rows) + 1)]
    for key_hash, row in rows:
        buckets[key_hash % len(buckets)].append(row.asDict())
    hash_table = from_json(
        lit(json.dumps(buckets)), ArrayType(ArrayType(lookup.schema))
    )

    def get_matching_rows(value: Column) -> Column:
        bucket = hash_table[pmod(F.hash(value), lit(len(buckets)))]
        return F.filter(bucket, lambda row: row[key] == value)

    return get_matching_rows


def join_splitting_hot_keys(
    left_df: DataFrame,
    right_df: DataFrame,
    on: _ColumnNames,
    how: str = "inner",
    *,
    spread_by: _ColumnNames = "event_id",
    piece_rows: int = PIECE_ROWS,
    tasks: int | None = None,
) -> DataFrame:
    """Inner- or left-join two large tables with about ``piece_rows`` rows per key in each task.

    A first pass counts rows per key in ``left_df``. Hot keys, including null, are salted with a
    hash of ``spread_by``, and only their matches in ``right_df`` are replicated. Neither table is
    broadcast, because Spark's size estimates ignore rows generated by ``explode``. The join runs in
    ``tasks`` tasks if given, and otherwise in at most the session's number of shuffle partitions.
    """

    def sort_merge_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *keys)
            right = right.repartition(tasks, *keys)
        return left.hint("merge").join(right, keys, how)

    key = xxhash64(*_as_list(on)).alias("_key")
    salts_per_key = ceil(count("*") / piece_rows).alias("_pieces")
    hot_keys = checkpointed(
        left_df.groupBy(key).agg(salts_per_key).filter(col("_pieces") > 1)
    )
    if hot_keys.isEmpty():
        return sort_merge_join(left_df, right_df, _as_list(on))
    can_broadcast_hot_keys = fits_broadcast(hot_keys)

    def add_salt(df: DataFrame, salt_by: _ColumnNames, salt: Column) -> DataFrame:
        if can_broadcast_hot_keys:
            with_counts = df.select("*", key).join(broadcast(hot_keys), "_key", "left")
        else:
            with_counts = _join_salted(
                df.select("*", key), hot_keys, "_key", "left", salt_by
            )
        return with_counts.select(*df.columns, salt.alias("_piece"))

    n_salts = coalesce("_pieces", lit(1))
    salted = add_salt(left_df, spread_by, _hash_salt(spread_by, n_salts))
    replicated = add_salt(right_df, on, _explode_salts(n_salts))
    return sort_merge_join(salted, replicated, [*_as_list(on), "_piece"]).drop("_piece")


def _join_salted(
    df: DataFrame,
    lookup: DataFrame,
    on: _ColumnNames,
    how: str,
    spread_by: _ColumnNames,
) -> DataFrame:
    """Join with a fixed number of salts per key, for inputs whose keys cannot be counted first."""
    salted = df.withColumn("_piece", _hash_salt(spread_by, lit(_SALTS)))
    replicated = lookup.withColumn("_piece", _explode_salts(lit(_SALTS)))
    return salted.join(replicated, [*_as_list(on), "_piece"], how).drop("_piece")


def _hash_salt(spread_by: _ColumnNames, n_salts: Column) -> Column:
    return pmod(xxhash64(*_as_list(spread_by)), n_salts)


def _explode_salts(n_salts: Column) -> Column:
    return explode(sequence(lit(0), n_salts - 1))


def _as_list(names: _ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
