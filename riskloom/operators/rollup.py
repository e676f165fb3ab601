"""Aggregation to one row per key.

The ``build_*_aggregates`` functions return mappings of output name to aggregate expression. Any
number of these can be passed to ``roll_up``, which computes them all in one pass and one shuffle.
Map-side partial aggregation means that even a heavily skewed key shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import aggregate, indicator_aggregate
from riskloom.functions.sql import alias_expressions, quote
from riskloom.operators.columns import nan_to_null
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rows import drop_null_rows

# Aggregate functions to apply to each column, such as {"amount": ("max", "mean")}.
AggregationSpec = Mapping[str, Sequence[str]]


def feature_name(prefix: str, column: str, function: str) -> str:
    """Return ``PREFIX_COLUMN_FUNCTION``, or ``COLUMN_FUNCTION`` if the prefix is empty."""
    return "_".join(filter(None, (prefix, column, function)))


def build_spec_aggregates(
    spec: AggregationSpec, prefix: str = "", condition: str | None = None
) -> dict[str, str]:
    """Build one aggregate per column and function in the spec, with an optional row filter.

    A key with no rows matching ``condition`` gets NULL for all of them, including sums and counts.
    """
    return {
        feature_name(prefix, column, function): aggregate(
            function, quote(column), condition
        )
        for column, functions in spec.items()
        for function in functions
    }


def build_level_aggregates(
    vocabulary: Vocabulary, prefix: str = "", functions: Sequence[str] = ("mean",)
) -> dict[str, str]:
    """Build aggregates of each level's 0/1 indicator; the mean is its fraction of the key's rows.

    Each level needs only one counter, regardless of how many functions are requested.
    """
    return {
        feature_name(prefix, level.name, function): indicator_aggregate(
            function, f"count(if({level.condition}, 1, NULL))", "count(1)"
        )
        for level in vocabulary
        for function in functions
    }


def summarize(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys``, including NULL keys, and compute the named aggregates."""
    return df.groupBy(*map(quote, keys)).agg(*map(F.expr, alias_expressions(agg_exprs)))


def roll_up(df: DataFrame, key: str, *aggregations: Mapping[str, str]) -> DataFrame:
    """Compute all the named aggregates for each non-null key, treating NaN as missing."""
    agg_exprs = {name: expr for exprs in aggregations for name, expr in exprs.items()}
    return summarize(nan_to_null(drop_null_rows(df, [key])), [key], agg_exprs)
