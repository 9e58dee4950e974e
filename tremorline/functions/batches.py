"""Helpers for batch ids, archive month partitions and map periods.

A batch is one perturbed copy of the catalog, identified by a ``yyyyMMdd`` integer. Its events have
the id ``batch * 10^8 + source id`` and are stored in the month partition ``yyyyMM01``.
"""

from typing import NamedTuple

from pyspark.sql import Column

from tremorline.functions.numbers import integer_divide

IDS_PER_BATCH = 10**8

# The archive has ten batches per month starting in January 1980. The map shows them as 600
# periods, labelled as months starting in January 1970.
FIRST_ARCHIVE_YEAR = 1980
BATCHES_PER_MONTH = 10
PERIOD_COUNT = 600
FIRST_LABEL_YEAR = 1970


class Period(NamedTuple):
    """One position on the map's time slider."""

    period: int
    label: str
    batch: int


def batch_of(event_id: Column) -> Column:
    """Extract the batch id from an archive event id."""
    return integer_divide(event_id, IDS_PER_BATCH)


def source_id_of(event_id: Column) -> Column:
    """Extract the source catalog id from an archive event id."""
    return event_id % IDS_PER_BATCH


def month_of(batch: Column) -> Column:
    """Return the ``yyyyMM01`` partition of a batch."""
    return integer_divide(batch, 100) * 100 + 1


def make_archive_id(source_id: Column, batch: Column) -> Column:
    """Build an archive event id from a source id and a batch id."""
    return batch.cast("bigint") * IDS_PER_BATCH + source_id


def fits_in_batch(source_id: Column) -> Column:
    """Check whether an id can be re-keyed without colliding with another batch's ids."""
    return source_id.between(0, IDS_PER_BATCH - 1)


def archive_month(index: int) -> int:
    """Convert a zero-based archive month index to its ``yyyyMM01`` partition value."""
    years, month = divmod(index, 12)
    return (FIRST_ARCHIVE_YEAR + years) * 10_000 + (month + 1) * 100 + 1


def leading_months(months_per_year: int, years: int) -> list[int]:
    """Return the first ``months_per_year`` months in each of the first ``years`` archive years."""
    if not 1 <= months_per_year <= 12 or years < 1:
        raise ValueError("choose 1 to 12 months in each of at least one year")
    return [
        archive_month(12 * year + month)
        for year in range(years)
        for month in range(months_per_year)
    ]


def batches_of_month(month: int, num_batches: int = BATCHES_PER_MONTH) -> list[int]:
    """Return a month's batch ids, which are the dates of its first ``num_batches`` days."""
    if not 1 <= num_batches <= 28:
        raise ValueError(f"a month holds 1 to 28 batches, not {num_batches}")
    return list(range(month, month + num_batches))


def get_map_period(period: int) -> Period:
    """Return the label and batch of a map period."""
    if not 0 <= period < PERIOD_COUNT:
        raise ValueError(f"period must lie from 0 to {PERIOD_COUNT - 1}, not {period}")
    month, day = divmod(period, BATCHES_PER_MONTH)
    label = f"{FIRST_LABEL_YEAR + period // 12}-{period % 12 + 1:02d}"
    return Period(period, label, archive_month(month) + day)


def id_range(batch: int) -> tuple[int, int]:
    """Return the inclusive id range that the map shows for a batch.

    The upper bound is source id 0 of the next batch, which the map also shows.
    """
    return batch * IDS_PER_BATCH, (batch + 1) * IDS_PER_BATCH
