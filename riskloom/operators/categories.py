"""Reports on categorical columns, derived from a single frequency table.

Only ``count_categories`` scans the input rows, and it also supports streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from riskloom.functions.sql import quote
from riskloom.operators.columns import project
from riskloom.operators.encoding import count_levels
from riskloom.operators.rollup import summarize
from riskloom.operators.rows import union_tagged

_CATEGORY_KEYS = ("column_name", "category")


def count_categories(
    df: DataFrame, columns: Sequence[str], label_col: str | None = None
) -> DataFrame:
    """Compute the ``frequency`` of each ``column_name`` and ``category``, optionally per label."""
    return count_levels(df, columns, [label_col] if label_col else [])


def rank_frequencies(counts_df: DataFrame) -> DataFrame:
    """Return each non-NULL category's ``frequency`` and ``frequency_rank`` within its column.

    The window ranks only distinct frequencies, of which ``n`` rows have fewer than ``sqrt(2n)``.
    """
    non_null_df = counts_df.filter("category IS NOT NULL")
    frequencies_df = summarize(
        non_null_df, _CATEGORY_KEYS, {"frequency": "sum(frequency)"}
    )
    tie_counts_df = frequencies_df.groupBy("column_name", "frequency").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("column_name").orderBy(desc("frequency"))
    )
    ranks_df = tie_counts_df.withColumn(
        "frequency_rank", (cumulative_count - col("count") + 1).cast("int")
    )
    joined_df = frequencies_df.join(ranks_df, ["column_name", "frequency"])
    return joined_df.select(*_CATEGORY_KEYS, "frequency", "frequency_rank")


def frequencies_by_label(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Return the ``frequency`` of each observed category and label pair where neither is NULL."""
    return counts_df.filter(f"category IS NOT NULL AND {quote(label_col)} IS NOT NULL")


def label_rates(counts_df: DataFrame, label_col: str) -> DataFrame:
    """Compute each category's ``frequency``, ``total_rows``, percentage ``ratio`` and mean label.

    The NULL category is included, but its ``ratio`` and ``target_mean`` are NULL.
    """
    quoted_label = quote(label_col)
    agg_exprs = {
        "frequency": "sum(frequency)",
        "_mean": f"sum({quoted_label} * frequency) / sum(if({quoted_label} IS NULL, NULL, frequency))",
    }
    totals_df = summarize(counts_df, ["column_name"], {"total_rows": "sum(frequency)"})
    rate_exprs = {
        "ratio": "if(category IS NULL, NULL, 100D * frequency / total_rows)",
        "target_mean": "if(category IS NULL, NULL, _mean)",
    }
    joined_df = summarize(counts_df, _CATEGORY_KEYS, agg_exprs).join(
        totals_df, "column_name"
    )
    return project(joined_df, [*_CATEGORY_KEYS, "frequency", "total_rows"], rate_exprs)


def category_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return train and test counts, shares and the change in share per category, including NULL."""
    combined_df = union_tagged(
        {"train": project(train_df, columns), "test": project(test_df, columns)},
        "_side",
    )
    count_exprs = {
        f"{split}_count": f"sum(if(_side = '{split}', frequency, 0))"
        for split in ("train", "test")
    }
    counts_df = summarize(
        count_levels(combined_df, columns, ["_side"]), _CATEGORY_KEYS, count_exprs
    )
    totals_df = summarize(
        counts_df,
        ["column_name"],
        {"_train": "sum(train_count)", "_test": "sum(test_count)"},
    )
    train_share = "try_divide(train_count, _train)"
    test_share = "try_divide(test_count, _test)"
    share_exprs = {
        "train_share": train_share,
        "test_share": test_share,
        "share_change": f"{test_share} - {train_share}",
    }
    return project(
        counts_df.join(totals_df, "column_name"),
        [*_CATEGORY_KEYS, *count_exprs],
        share_exprs,
    )
