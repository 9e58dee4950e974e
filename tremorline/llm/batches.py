"""Utilities for running vectorised code on size-bounded slices of Arrow batches."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**20


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about :data:`SLICE_BYTES` each, without splitting any text."""
    _, offsets = to_utf8_buffer(texts)
    starts = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1))
    for bounds in pairwise([*starts.tolist(), len(texts)]):
        yield slice(*bounds)
        # Workers are reused across tasks and stages, so return unused memory to the OS.
        pa.default_memory_pool().release_unused()


def map_texts(
    text: Column | str, kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``kernel`` to slices of texts in an Arrow UDF. It must return one value per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts):
                yield kernel(texts[row_slice])

    # Kernels are deterministic; the flag only stops Catalyst from duplicating the UDF in filters.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()(text)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast a factory of bounded size and cache its result per Python worker, across tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            # Objects cached by an earlier job may only be freed by a full garbage collection.
            gc.collect()
            cache["built"] = cloudpickle.loads(cache["recipe"])()
        return cache["built"]

    return get_or_create


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no group spans two batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_lists(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list lengths, return each element's parent list index and position within that list."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - counts_to_offsets(counts)[parent_indices],
    )


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def slice_byte_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Build an Arrow binary array from the byte ranges ``[start, end)``, which may overlap."""
    return pa.array(
        [data[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )
