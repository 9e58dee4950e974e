"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tremorline.queries import (
    archive,
    dashboard,
    feed,
    locators,
    models,
    pickfiles,
    relocation,
    seismicity,
    stations,
    streams,
    travel_times,
)

TOPICS = (
    pickfiles,
    archive,
    relocation,
    stations,
    dashboard,
    locators,
    travel_times,
    seismicity,
    feed,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the :data:`TOPICS` modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
