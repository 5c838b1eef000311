"""Helpers for comparing a job's output with a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOLERANCE = 1e-10


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run ``sql`` with the tables in ``data_dir`` registered as views. ``extra_tables`` add to or override them."""
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem not in extra_tables:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = TOLERANCE
) -> None:
    """Assert that both tables have the same schema and rows, ignoring row order. Null and NaN are distinct."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert left.equals(right), f"{name} differs: {left} instead of {right}"


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the exact-valued columns first, so that floating-point error can't change the row order."""
    sort_keys = sorted(
        table.column_names,
        key=lambda name: pa.types.is_floating(table[name].type) and name != "rating",
    )
    return table.take(
        pc.sort_indices(table, [(name, "ascending") for name in sort_keys])
    )
