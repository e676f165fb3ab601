"""Joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import NumericType

from riskloom.functions.sql import quote
from riskloom.operators.skew import SALT, HotKeys

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def star_join(
    base_df: DataFrame, feature_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left join DataFrames with one row per key to ``base_df``. Unmatched keys get NULLs.

    Inputs grouped by ``key`` are already partitioned on it, so only ``base_df`` is shuffled.
    """
    return reduce(
        lambda left, right: left.join(right, key, "left"), feature_dfs, base_df
    )


def outer_join_on_key(dfs: Iterable[DataFrame], key: str) -> DataFrame:
    """Full outer join DataFrames that each have one row per non-null key."""
    return reduce(lambda left, right: left.join(right, key, "full"), dfs)


def size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame by scanning all of its rows."""
    non_numeric_cols = [
        f.name for f in df.schema if not isinstance(f.dataType, NumericType)
    ]
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    size_exprs += [
        f"coalesce(octet_length(string({quote(name)})), 0)" for name in non_numeric_cols
    ]
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


class LookupTable:
    """A table with one or a few rows per key, to be joined to large and possibly skewed tables.

    Its size is estimated once. A small table is broadcast to avoid shuffling the large side.
    Otherwise both sides are shuffled, with the hot keys of the large side salted across all
    tasks. The table is read more than once, so checkpoint it if it is expensive to compute.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], broadcast_limit: int | None = None
    ) -> None:
        limit = BROADCAST_LIMIT_BYTES if broadcast_limit is None else broadcast_limit
        self.table = table
        self.keys = list(keys)
        self.is_small = size_in_bytes(table) <= limit

    def attach_to(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the table to ``df`` using an "inner", "left", "left_semi" or "left_anti" join."""
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = HotKeys(df, self.keys)
        replicated_df = hot_keys.replicated(self.table).hint("merge")
        return (
            hot_keys.salted(df).join(replicated_df, [*self.keys, SALT], how).drop(SALT)
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the keys in the table with a semi join, preserving column order."""
        return self.attach_to(df, "left_semi").selectExpr(*map(quote, df.columns))
