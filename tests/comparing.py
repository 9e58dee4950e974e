"""Compare results as multisets of rows, with a tolerance for floating-point columns."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tremorline.sources.tables import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order."""
    actual = _normalise_table(actual)
    expected = _normalise_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=tolerance,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        matches = (
            matches | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        mismatches = np.flatnonzero(~matches)
        assert not len(mismatches), (
            f"{len(mismatches)} rows differ in {name}: "
            f"{actual.take(mismatches[:2]).to_pylist()} != {expected.take(mismatches[:2]).to_pylist()}"
        )


def _normalise_table(table: pa.Table) -> pa.Table:
    columns, exact_keys, rounded_keys = {}, {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.timestamp("us"))
        elif pa.types.is_large_string(column.type) or pa.types.is_string_view(
            column.type
        ):
            column = column.cast(pa.string())
        columns[name] = column
        if pa.types.is_floating(column.type):
            # An irrational scale factor keeps short decimal values away from rounding boundaries.
            rounded_keys[name] = pc.floor(
                pc.add(pc.multiply(column, np.pi * 1e5), 0.37)
            )
        else:
            exact_keys[name] = column
    sort_keys = pa.table(exact_keys | rounded_keys)
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    )
    return pa.table(columns).take(order)
