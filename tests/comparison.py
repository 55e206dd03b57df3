"""Helpers for comparing a DataFrame with DuckDB's result on the same landing data."""

import json
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tapelake.sources.landing import INPUT_SCHEMAS


def run_duckdb(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the inputs in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's, ignoring row order. Return the row count."""
    actual = _normalize_table(result_df.toArrow())
    expected = _normalize_table(run_duckdb(query, data_dir))
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema}\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.schema.names:
        mismatches = np.flatnonzero(~_null_safe_equal(actual[name], expected[name]))
        assert not mismatches.size, (
            f"{mismatches.size} rows differ in {name}: {actual.take(mismatches[:2]).to_pylist()}"
            f" instead of {expected.take(mismatches[:2]).to_pylist()}"
        )
    return len(actual)


def _normalize_table(table: pa.Table) -> pa.Table:
    def normalize_column(column: pa.ChunkedArray):
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.timestamp("us"))
        if pa.types.is_list(column.type):
            return pa.array(map(json.dumps, column.to_pylist()), pa.string())
        return column

    table = pa.table(
        {name: normalize_column(table[name]) for name in table.schema.names}
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _null_safe_equal(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    nulls_match = pc.equal(left.is_null(), right.is_null()).to_numpy()
    if pa.types.is_floating(left.type):
        return nulls_match & np.isclose(
            left.to_numpy(), right.to_numpy(), 1e-11, 1e-9, True
        )
    return nulls_match & pc.equal(left, right).fill_null(True).to_numpy()
