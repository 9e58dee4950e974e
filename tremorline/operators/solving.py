"""Run vectorised NumPy solvers over the nested picks of batches of events.

Spark does the unnesting, joining and grouping. Evaluating hundreds of grid nodes per pick as rows
would cause a row explosion, so that last step runs on Arrow batches inside each task.
"""

import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tremorline.functions.misfit import Grid

# Values per temporary array: 256 KiB, small enough to fit in the CPU cache.
_BLOCK_VALUES = 2**15

Solver = Callable[..., tuple[np.ndarray, ...]]


def solve_events(
    events: DataFrame,
    solver: Solver,
    result_schema: str,
    values_per_pick: int = Grid().size,
    keep_picks: bool = False,
) -> DataFrame:
    """Append the columns that ``solver`` computes from each event's array of ``picks``.

    The solver is called on blocks of events with the same pick count. Each parameter receives the
    pick field of the same name as an ``(events, picks)`` array. The solver returns one array per
    result column, with a second axis for array columns. ``values_per_pick`` controls block size.
    """
    pick_fields = list(inspect.signature(solver).parameters)
    passthrough_fields = [
        field for field in events.schema if keep_picks or field.name != "picks"
    ]
    result_fields = StructType.fromDDL(result_schema).fields
    passthrough_names = [field.name for field in passthrough_fields]
    result_types = {
        field.name: to_arrow_type(field.dataType) for field in result_fields
    }

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            picks = batch["picks"]
            offsets = picks.offsets.to_numpy()
            values = [
                picks.values.field(name).to_numpy(zero_copy_only=False)
                for name in pick_fields
            ]
            row_order, results = [], []
            for row_indices, n_picks in _iter_blocks_by_pick_count(
                np.diff(offsets), values_per_pick
            ):
                pick_indices = offsets[row_indices, None] + np.arange(n_picks)
                results.append(solver(*(column[pick_indices] for column in values)))
                row_order.append(row_indices)
            output = batch.select(passthrough_names).take(np.concatenate(row_order))
            for (name, dtype), chunks in zip(
                result_types.items(), zip(*results), strict=True
            ):
                output = output.append_column(
                    name, _to_arrow(np.concatenate(chunks)).cast(dtype)
                )
            yield output

    return events.mapInArrow(solve, StructType(passthrough_fields + result_fields))


def _iter_blocks_by_pick_count(
    pick_counts: np.ndarray, values_per_pick: int
) -> Iterator[tuple[np.ndarray, int]]:
    for n_picks in np.unique(pick_counts).tolist():
        row_indices = np.flatnonzero(pick_counts == n_picks)
        block_size = max(1, _BLOCK_VALUES // (max(n_picks, 1) * values_per_pick))
        for start in range(0, len(row_indices), block_size):
            yield row_indices[start : start + block_size], n_picks


def _to_arrow(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
