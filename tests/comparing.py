"""Order-insensitive result comparison, with a tolerance for floating-point columns only."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from floorcost.plain_sql import build_statement
from floorcost.sources.schemas import COLUMNS


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with one view per source table."""
    with duckdb.connect() as connection:
        for table in COLUMNS:
            path = f"{source_dir}/{table}.parquet"
            file_glob = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.sql(f"CREATE VIEW {table} AS FROM read_parquet('{file_glob}')")
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(query_name: str, source_dir: str) -> pa.Table:
    return run_sql(source_dir, build_statement(query_name))


def _group_rows(
    table: pa.Table, exact_cols: list[str], float_cols: list[str]
) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in table.to_pylist():
        groups[tuple(row[name] for name in exact_cols)].append(
            tuple(row[name] for name in float_cols)
        )
    return groups


def _all_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            a is b
            if a is None or b is None
            else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7)
        )
        for a, b in zip(left, right)
    )


def _approx_sort_key(values: tuple) -> list[float]:
    return [-math.inf if value is None else float(f"{value:.6e}") for value in values]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    dtypes = {field.name: field.type for field in actual.schema}
    assert dtypes == {field.name: field.type for field in expected.schema}
    float_cols = [name for name, dtype in dtypes.items() if pa.types.is_floating(dtype)]
    exact_cols = [name for name in dtypes if name not in float_cols]
    actual_groups = _group_rows(actual, exact_cols, float_cols)
    expected_groups = _group_rows(expected, exact_cols, float_cols)
    extra = list(actual_groups.keys() - expected_groups.keys())
    missing = list(expected_groups.keys() - actual_groups.keys())
    assert (
        not extra and not missing
    ), f"{exact_cols}: extra {extra[:3]}, missing {missing[:3]}"
    for key, rows in actual_groups.items():
        unmatched = sorted(expected_groups[key], key=_approx_sort_key)
        assert len(rows) == len(
            unmatched
        ), f"{key} comes {len(rows)} times, not {len(unmatched)}"
        for row in sorted(rows, key=_approx_sort_key):
            match_idx = next(
                (
                    i
                    for i, candidate in enumerate(unmatched)
                    if _all_close(row, candidate)
                ),
                None,
            )
            assert (
                match_idx is not None
            ), f"{key}: {float_cols} are {row}, expected one of {unmatched[:3]}"
            del unmatched[match_idx]
