"""Deterministic cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.functions.sql import quote
from riskloom.operators.columns import project, with_columns
from riskloom.operators.ordering import bucket_count, with_row_index

FOLD = "fold"


def assign_folds(
    df: DataFrame, key: str, folds: int, seed: int, stratify_by: str | None = None
) -> DataFrame:
    """Add a ``fold`` column with values from 1 to ``folds``. The key must be unique.

    Rows are ordered by a seeded hash of the key and assigned round-robin, so fold sizes differ by
    at most one and the result is independent of input order and partitioning. If ``stratify_by``
    names a non-null label column, classes are assigned one at a time, so each is also balanced.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {folds}")
    hash_expr = f"xxhash64({int(seed)}L, {quote(key)})"
    bucket_expr = f"shiftright(shiftright({hash_expr}, 32) * {bucket_count(df)}, 32)"
    hashed_df = with_columns(df, {"_draw": hash_expr, "_bucket": bucket_expr})
    bucket_cols = [stratify_by, "_bucket"] if stratify_by else ["_bucket"]
    indexed_df = with_row_index(hashed_df, "_turn", ["_draw", key], bucket_cols)
    return project(indexed_df, df.columns, {FOLD: f"int(_turn % {folds}) + 1"})


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for a fold."""
    return df.filter(f"{FOLD} <> {fold}"), df.filter(f"{FOLD} = {fold}")
