"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.runtime import create_local_frame
from riskloom.sources.schemas import SCHEMAS

INF, NAN = math.inf, math.nan


def data_folder(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def table(spark: SparkSession, name: str, *rows: Mapping) -> DataFrame:
    """Build a source table from the given rows, filling unspecified columns with NULL."""
    schema = SCHEMAS[name]
    assert all(set(row) <= set(schema.names) for row in rows)
    return create_local_frame(
        spark, [[row.get(column) for column in schema.names] for row in rows], schema
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against views of the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def rows_of(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect a result as a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _row_sort_key(row: tuple) -> list[str]:
    """Build a sort key from exact values first, then floats rounded to ignore precision noise."""
    exact = [
        repr(value)
        for value in row
        if not isinstance(value, (float, list)) and value is not None
    ]
    approximate = [
        f"{value + 0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact + approximate


def _is_close(left: object, right: object, absolute: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, absolute) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=absolute)
    return left == right


def assert_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, absolute: float = 1e-9
) -> None:
    """Assert rows match in any order, comparing doubles to nine digits. NaN never matches."""
    actual_rows = sorted(rows_of(actual), key=_row_sort_key)
    expected_rows = sorted(rows_of(expected), key=_row_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right, absolute), f"{left} differs from {right}"


def assert_matches_sql(
    actual: DataFrame, query: str, data_dir: str, absolute: float = 1e-9
) -> None:
    """Assert that column names, types and rows match the result of the DuckDB query."""
    expected = run_sql(query, data_dir)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_rows(actual, expected, absolute)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute the AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float((positives > negatives).mean() + (positives == negatives).mean() / 2)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
