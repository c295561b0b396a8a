"""Helpers for comparing tables regardless of row order and running DuckDB queries over a data directory."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from agelens.statements import build_statement

# Force large-data query plans on small tables by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 3,
}


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(sql).arrow())


def run_reference_query(data_dir: str | Path, query_name: str) -> pa.Table:
    return run_sql(data_dir, build_statement(query_name))


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, name: str
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} has other lengths"
        _assert_same_values(pc.list_flatten(actual), pc.list_flatten(expected), name)
    elif pa.types.is_floating(actual.type):
        arrays = (column.drop_null().to_numpy() for column in (actual, expected))
        np.testing.assert_allclose(
            *arrays, rtol=1e-9, atol=1e-9, equal_nan=False, err_msg=name
        )
    else:
        mismatches = pa.table({"actual": actual, "expected": expected}).filter(
            pc.not_equal(actual, expected)
        )
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows: {mismatches[:5].to_pylist()}"


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    schemas = [
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns differ: {schemas}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        _assert_same_values(actual[name], expected[name], name)
