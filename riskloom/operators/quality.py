"""Referential integrity and grain checks that detect rows a rollup would drop or double-count."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import quote
from riskloom.operators.columns import (
    melt,
    attach_column_names,
    nan_to_null,
    project,
    with_columns,
    pad_missing_columns,
)
from riskloom.operators.joins import LookupTable
from riskloom.operators.rollup import summarize
from riskloom.operators.rows import union_all, union_tagged
from riskloom.runtime import checkpoint_frame

_PARENT = -1


def check_referential_integrity(
    parent_df: DataFrame, child_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Report null keys, orphans, childless parents and max rows per key by child ``table_name``.

    Keys from the parent and all child tables are counted in one aggregation, without a join.
    """
    dfs_by_side = {_PARENT: parent_df} | dict(enumerate(child_dfs.values()))
    keys_df = union_tagged(
        {side: project(df, [key]) for side, df in dfs_by_side.items()}, "_side"
    )
    count_exprs = {
        f"_child_{side}": f"count_if(_side = {side})" for side in range(len(child_dfs))
    }
    per_key_df = summarize(
        keys_df, [key], {"_has_parent": f"bool_or(_side = {_PARENT})"} | count_exprs
    )
    has_key = f"{quote(key)} IS NOT NULL"
    is_orphan = f"{has_key} AND NOT _has_parent AND value > 0"
    metrics = {
        "row_count": "sum(value)",
        "null_key_rows": f"sum(if({has_key}, 0, value))",
        "orphan_rows": f"sum(if({is_orphan}, value, 0))",
        "orphan_keys": f"count_if({is_orphan})",
        "childless_parents": f"count_if({has_key} AND _has_parent AND value = 0)",
        "max_rows_per_key": f"max(if({has_key}, value, 0))",
    }
    child_counts_df = pad_missing_columns(
        melt(per_key_df, count_exprs, [key, "_has_parent"], "bigint"), len(child_dfs)
    )
    totals_df = summarize(
        child_counts_df,
        ["column_no"],
        {n: f"coalesce({sql}, 0)" for n, sql in metrics.items()},
    )
    return attach_column_names(totals_df, child_dfs, "table_name")


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting rows, distinct keys, exact duplicates and keys with conflicting rows.

    A row with a unique key hash cannot be a duplicate, so most rows are only counted. The rest
    are compared on all columns, which keeps the result exact even with hash collisions.
    """
    hashed_df = with_columns(
        nan_to_null(df), {"_hash": f"xxhash64({', '.join(map(quote, keys))})"}
    )
    duplicate_hashes_df = checkpoint_frame(
        hashed_df.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    candidates_df = LookupTable(duplicate_hashes_df, ["_hash"]).restrict(hashed_df)
    distinct_rows_df = summarize(candidates_df, df.columns, {"_copies": "count(1)"})
    per_key_df = summarize(
        distinct_rows_df, keys, {"_rows": "sum(_copies)", "_variants": "count(1)"}
    )
    counts_df = union_all(
        [per_key_df.select("_rows", "_variants"), df.selectExpr("count(1) AS _total")]
    )
    metrics = {
        "row_count": "sum(_total)",
        "key_count": "sum(_total) - coalesce(sum(_rows - 1), 0)",
        "repeated_rows": "coalesce(sum(_rows - _variants), 0)",
        "differing_keys": "count_if(_variants > 1)",
    }
    return summarize(counts_df, [], metrics)
