"""Select, add and melt (unpivot) columns, each in a single projection."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.scalar import number
from riskloom.functions.sql import array, literal_array, alias_expressions, quote


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of string columns, in schema order."""
    return _columns_of_type(df, StringType, exclude)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of numeric columns, in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names containing a match for the regex, in schema order."""
    return [name for name in df.columns if re.search(pattern, name)]


def _columns_of_type(
    df: DataFrame, data_type: type | tuple, exclude: Iterable[str] = ()
) -> list[str]:
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in excluded
    ]


def project(
    df: DataFrame, columns: Iterable[str], exprs: Mapping[str, str] | None = None
) -> DataFrame:
    """Select ``columns``, quoted to allow special characters, followed by the aliased ``exprs``."""
    return df.selectExpr(*map(quote, columns), *alias_expressions(exprs or {}))


def with_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Replace columns in place and append new ones, evaluating all expressions against the input."""
    if not exprs:
        return df
    select_exprs = {name: quote(name) for name in df.columns} | dict(
        zip(exprs, alias_expressions(exprs))
    )
    return df.selectExpr(*select_exprs.values())


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with NULL in all floating-point columns."""
    float_columns = _columns_of_type(df, (FloatType, DoubleType))
    return with_columns(df, {name: number(quote(name)) for name in float_columns})


def melt(
    df: DataFrame,
    value_exprs: Iterable[str],
    id_columns: Sequence[str] = (),
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and expression: ``id_columns``, ``column_no`` and ``value``.

    This lets one job process any number of columns. Columns are identified by a 0-based index, which
    is far cheaper to hash and shuffle than a name. Use ``attach_column_names`` to restore the names.
    """
    array_expr = array(f"CAST({expr} AS {value_type})" for expr in value_exprs)
    packed_df = project(
        df, id_columns, {"_values": f"CAST({array_expr} AS ARRAY<{value_type}>)"}
    )
    return melt_array(packed_df, "_values", id_columns)


def melt_array(
    df: DataFrame, array_col: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode an existing array column into the same long format as ``melt``."""
    # Before a non-outer explode, Spark adds an empty-array filter that evaluates each array again.
    explode_expr = f"posexplode_outer({quote(array_col)}) AS (column_no, value)"
    return df.selectExpr(*map(quote, id_columns), explode_expr).filter(
        "column_no IS NOT NULL"
    )


def attach_column_names(
    df: DataFrame, names: Iterable[str], name_col: str = "column_name"
) -> DataFrame:
    """Replace ``column_no`` in a melted DataFrame with a leading column of names."""
    name_expr = f"string({literal_array(names)}[column_no]) AS {quote(name_col)}"
    return df.selectExpr(name_expr, "* EXCEPT (column_no)")


def pad_missing_columns(melted_df: DataFrame, column_count: int) -> DataFrame:
    """Add an all-NULL row per column, so that a column without values still forms a group."""
    indices_df = melted_df.sparkSession.range(column_count, numPartitions=1)
    return melted_df.unionByName(
        indices_df.selectExpr("int(id) AS column_no"), allowMissingColumns=True
    )
