"""Array column expressions that run in near-linear time, even on very long texts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    call_function,
    concat,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by stride doubling. ``combine`` must be associative."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan_array(array: Column) -> Column:
        last_step = floor(log2(greatest(size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), last_step), array, apply_step)

    return let(values, scan_array)


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open range ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def drop_empty_spans(spans: Column) -> Column:
    """Keep only spans with ``start < end``."""
    return F.filter(spans, lambda s: s["start"] < s["end"])


def merge_adjacent_spans(starts: Column, ends: Column) -> Column:
    """Merge adjacent spans and sort the result. Input spans may be unsorted but must not overlap."""
    return zip_with(
        sort_array(array_except(starts, ends)),
        sort_array(array_except(ends, starts)),
        span,
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint ``spans`` within ``[0, length)``."""
    starts = concat(F.array(lit(0)), spans["end"])
    return drop_empty_spans(
        zip_with(starts, concat(spans["start"], F.array(length)), span)
    )


def cut(value: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice ``[start, end)`` of a string or binary column."""
    return substring(value, start + 1, end - start)
