"""Filters, unions and top-k selections."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from riskloom.functions.sql import Scalar, literal, quote


def equals(column: str, value: Scalar) -> str:
    """Build a null-safe SQL equality predicate; None matches NULL."""
    return f"({quote(column)} <=> {literal(value)})"


def filter_by_value(df: DataFrame, column: str, value: Scalar) -> DataFrame:
    """Keep rows where the column equals ``value``, using null-safe equality."""
    return df.filter(equals(column, value))


def exclude_value(df: DataFrame, column: str, value: Scalar) -> DataFrame:
    """Drop rows matching ``value``. Unlike ``!=``, this keeps NULLs unless ``value`` is None."""
    return df.filter(f"NOT {equals(column, value)}")


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a NULL in any of the given columns."""
    return df.filter(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns) or "true"
    )


def split_by_label(df: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into labeled rows for training and unlabeled rows for scoring."""
    return exclude_value(df, label_col, None), filter_by_value(df, label_col, None)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_tagged(dfs: Mapping[Scalar, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(tag)} AS {quote(tag_col)}", "*")
        for tag, df in dfs.items()
    )


def sort_descending(df: DataFrame, order_col: str, tiebreak_col: str) -> DataFrame:
    """Sort by ``order_col`` descending with NULLs last, then by ``tiebreak_col`` ascending."""
    return df.orderBy(desc(quote(order_col)), asc(quote(tiebreak_col)))


def top_k(
    df: DataFrame, k: int, order_col: str, tiebreak_col: str, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of ``sort_descending``, with a 1-based rank in ``rank_col``.

    Each task keeps only its local top ``k``, and only the global top ``k`` rows reach the window.
    """
    row_number = F.row_number().over(
        Window.orderBy(desc(quote(order_col)), asc(quote(tiebreak_col)))
    )
    return (
        sort_descending(df, order_col, tiebreak_col)
        .limit(k)
        .withColumn(rank_col, row_number)
    )
