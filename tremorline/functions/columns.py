"""General helpers for building projections."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, inline, lit, struct


def all_not_null(*names: str) -> Column:
    """Return true where all of the named columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in names))


def length_or_zero(array: Column | str) -> Column:
    """Return the length of an array, or 0 if it is null."""
    return coalesce(array_size(array), lit(0))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not recompute them.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse
    each string once per condition. Wrapping the columns in a generator blocks that pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(c for c in df.columns if c not in columns), inline(F.array(values))
    )
