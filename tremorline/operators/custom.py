"""Run user-defined pandas location functions over a whole archive."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from numbers import Real
from types import MappingProxyType

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tremorline.operators.picks import LOCATOR_COLUMNS
from tremorline.runtime import get_shuffle_partition_count
from tremorline.schemas import LOCATION_SCHEMA, LOCATION_COLUMNS

LocationRows = pd.DataFrame | Iterable[Sequence] | None
Locator = Callable[[pd.DataFrame, Mapping], LocationRows]


def locate_with(
    picks: DataFrame, *locators: Locator, parameters: Mapping | None = None
) -> DataFrame:
    """Call each locator once per event and return the combined location rows.

    A locator receives one event's picks as a pandas DataFrame with :data:`LOCATOR_COLUMNS`, and the
    read-only ``parameters``. It returns any number of ``(event_id, longitude, latitude, method)``
    rows, as tuples or as a DataFrame with those columns. Invalid output fails the job. Parameters
    may be large: they are sent to each executor once, in the task closure.

    Picks are sorted by event and streamed through Python in large batches, which is much cheaper
    than one round trip per event. A locator receives all of an event's picks at once, so each
    event must fit in a worker's memory; the built-in methods have no such limit.
    """
    shared_params = dict(parameters or {})

    def apply_locators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frozen_params = _freeze(shared_params)
        for events in _rebatch_by_event(batches):
            rows = [
                _validate_row(row, locator)
                for locator in locators
                for event_picks in _split_by_event(events)
                for row in _result_to_rows(locator(event_picks, frozen_params), locator)
            ]
            if rows:
                dtypes = (pa.int64(), pa.float64(), pa.float64(), pa.int32())
                columns = [
                    pa.array(values, dtype) for values, dtype in zip(zip(*rows), dtypes)
                ]
                yield pa.record_batch(columns, names=LOCATION_COLUMNS)

    # The compute cost per byte is high, so adaptive execution must not coalesce small partitions.
    partitioned = picks.select(*LOCATOR_COLUMNS).repartition(
        get_shuffle_partition_count(picks.sparkSession), "event_id"
    )
    return partitioned.sortWithinPartitions("event_id").mapInArrow(
        apply_locators, LOCATION_SCHEMA
    )


def station_centroid(picks: pd.DataFrame, parameters: Mapping) -> LocationRows:
    """Locate an event at the mean station position over all of its picks (method 1)."""
    longitude = picks["station_longitude"].mean()
    latitude = picks["station_latitude"].mean()
    return [(picks["event_id"].iat[0], longitude, latitude, 1)]


def earliest_stations(picks: pd.DataFrame, parameters: Mapping) -> LocationRows:
    """Locate an event at the mean station position of its ``k`` earliest P picks (method 3).

    Returns no rows if the event has fewer than ``k`` usable P picks.
    """
    k = parameters["k"]
    columns = ("phase", "arrival_time", "sta", "station_longitude", "station_latitude")
    earliest_picks = sorted(
        (time, code, longitude, latitude)
        for phase, time, code, longitude, latitude in zip(
            *(picks[c].tolist() for c in columns)
        )
        if phase == "P" and pd.notna(time + longitude + latitude)
    )[:k]
    if len(earliest_picks) < k:
        return []
    _, _, longitudes, latitudes = zip(*earliest_picks)
    return [(picks["event_id"].iat[0], sum(longitudes) / k, sum(latitudes) / k, 3)]


def _rebatch_by_event(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign sorted batches to event boundaries, buffering the last event until it is complete."""
    buffer = []
    for batch in filter(len, batches):
        event_ids = batch["event_id"].to_numpy()
        last_event_start = int(np.searchsorted(event_ids, event_ids[-1]))
        if last_event_start or (
            buffer and buffer[-1]["event_id"][0].as_py() != event_ids[0]
        ):
            yield pa.Table.from_batches([*buffer, batch.slice(0, last_event_start)])
            buffer = []
        buffer.append(batch.slice(last_event_start))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _split_by_event(events: pa.Table) -> Iterator[pd.DataFrame]:
    """Yield a separate pandas DataFrame per event, which a locator can safely mutate."""
    pdf = events.to_pandas()
    boundaries = [0, *(np.flatnonzero(np.diff(pdf["event_id"])) + 1), len(pdf)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield pdf.iloc[start:end].reset_index(drop=True)


def _freeze(value: object) -> object:
    """Return a read-only view of shared parameters so that state cannot leak between events."""
    if isinstance(value, Mapping):
        return MappingProxyType({key: _freeze(item) for key, item in value.items()})
    if isinstance(value, list):
        return tuple(map(_freeze, value))
    if isinstance(value, np.ndarray):
        value = value.view()
        value.flags.writeable = False
    return value


def _result_to_rows(result: LocationRows, locator: Locator) -> Iterable[Sequence]:
    if not isinstance(result, pd.DataFrame):
        return () if result is None else result
    if result.empty:
        return ()
    column_lookup = {str(name).lower(): name for name in result.columns}
    if sorted(column_lookup) != sorted(LOCATION_COLUMNS):
        raise ValueError(
            f"{locator} returned the columns {list(result.columns)}, not {LOCATION_SCHEMA}"
        )
    return zip(*(result[column_lookup[name]].tolist() for name in LOCATION_COLUMNS))


def _validate_row(row: Sequence, locator: Locator) -> tuple:
    match row:
        case (
            int() | np.integer() as event_id,
            longitude,
            latitude,
            int() | np.integer() as method,
        ):
            position = [
                None if pd.isna(value) else value for value in (longitude, latitude)
            ]
            if all(value is None or isinstance(value, Real) for value in position):
                return event_id, *position, method
    raise ValueError(
        f"{locator} returned the row {row!r}, which does not fit {LOCATION_SCHEMA}"
    )
