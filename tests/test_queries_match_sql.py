"""Every query expressible in SQL must match its DuckDB reference result, including on edge-case rows."""

import importlib
import importlib.util

import pytest

from tests.comparing import assert_same_rows, run_sql
from tremorline.queries.index import all_queries


def _get_reference_sql(name: str) -> str | None:
    module_name = f"{all_queries()[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


@pytest.fixture(scope="module")
def result_of(run_ahead, awkward_dir):
    return run_ahead(awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if _get_reference_sql(name)]
)
def test_query_matches_sql(name, result_of, awkward_dir):
    expected = run_sql(_get_reference_sql(name), awkward_dir)
    assert expected.num_rows
    assert_same_rows(result_of(name), expected)
