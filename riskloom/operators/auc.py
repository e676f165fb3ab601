"""ROC AUC: the probability that a positive row outscores a negative one, counting ties as half."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from riskloom.functions.scalar import finite, number
from riskloom.functions.sql import quote
from riskloom.operators.columns import attach_column_names, project, pad_missing_columns
from riskloom.operators.rollup import summarize
from riskloom.runtime import run_concurrently, create_local_frame

# Number of evenly spaced quantiles used to approximate each class's distribution. The error per
# class is at most 1 / (2 * points) + 1 / accuracy, so the AUC estimate is within 0.0023.
_ESTIMATE_POINTS = 500
_ESTIMATE_ACCURACY = 10_000

_TIED_WINS = "double(positives) * negatives / 2"
_AUC = "try_divide(_wins, double(positives) * negatives)"


def exact_auc(
    df: DataFrame, score_expr: str, label_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` of a score expression per group.

    Rows with a missing score or label are ignored, and the AUC is NULL if either class is absent.
    No pairwise join is needed. Rows are first aggregated by score, so ties cause no skew. Distinct
    scores are then range-partitioned and ranked in parallel, and the partition totals are merged
    the same way.
    """
    scored_df = project(
        df, group_keys, {"_score": number(score_expr), "_label": quote(label_col)}
    )
    count_exprs = {
        "positives": "count(if(_label = 1, _score, NULL))",
        "negatives": "count(if(_label = 0, _score, NULL))",
    }
    counts_df = summarize(
        scored_df, [*group_keys, "_score"], count_exprs
    ).repartitionByRange(*group_keys, "_score")
    counts_df = counts_df.withColumns(
        {"_range": spark_partition_id(), "_wins": expr(_TIED_WINS)}
    )
    range_totals_df = _merge_ordered_partials(
        counts_df, [*group_keys, "_range"], "_score"
    )
    totals_df = _merge_ordered_partials(range_totals_df, group_keys, "_range")
    return project(totals_df, [*group_keys, "positives", "negatives"], {"auc": _AUC})


def _merge_ordered_partials(
    partials_df: DataFrame, group_keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ordered partial aggregates, where each one's positives outrank all preceding negatives."""
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*group_keys).orderBy(order_col)
    ) - col("negatives")
    agg_exprs = {
        "_wins": "sum(_wins + double(positives) * _below)",
        "positives": "coalesce(sum(positives), 0)",
        "negatives": "coalesce(sum(negatives), 0)",
    }
    return summarize(
        partials_df.withColumn("_below", negatives_below), group_keys, agg_exprs
    )


def exact_auc_by_column(
    melted_df: DataFrame, names: Sequence[str], label_col: str, name_col: str
) -> DataFrame:
    """Compute ``exact_auc`` for each column of a melted DataFrame, including those with no values."""
    values_df = pad_missing_columns(melted_df.filter("value IS NOT NULL"), len(names))
    return attach_column_names(
        exact_auc(values_df, "value", label_col, ["column_no"]), names, name_col
    )


def estimate_auc(df: DataFrame, columns: Sequence[str], label_col: str) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` over each column's finite values.

    Each class's distribution is approximated by a quantile sketch. Per-task sketches are merged by
    tree aggregation, so no rows are shuffled.
    """
    class_exprs = {
        f"_{i}_{label}": f"if({quote(label_col)} = {label}, {finite(quote(name))}, NULL)"
        for i, name in enumerate(columns)
        for label in (1, 0)
    }
    values_df = project(df, [], class_exprs)
    probabilities = [(i + 0.5) / _ESTIMATE_POINTS for i in range(_ESTIMATE_POINTS)]
    counts, quantiles = run_concurrently(
        df.sparkSession,
        values_df.select(*map(count, class_exprs)).first,
        lambda: values_df.approxQuantile(
            list(class_exprs), probabilities, 1 / _ESTIMATE_ACCURACY
        ),
    )
    rows = [
        (name, *class_counts, _auc_from_sorted_scores(*class_quantiles))
        for name, class_counts, class_quantiles in zip(
            columns, batched(counts, 2), batched(quantiles, 2)
        )
    ]
    schema = (
        "column_name string, positives bigint, negatives bigint, auc_estimate double"
    )
    return create_local_frame(df.sparkSession, rows, schema)


def _auc_from_sorted_scores(
    positives: Sequence[float], negatives: Sequence[float]
) -> float | None:
    """Compute the AUC from sorted lists of positive and negative scores."""
    if not positives or not negatives:
        return None
    doubled_u_statistic = sum(
        bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives
    )
    return doubled_u_statistic / (2 * len(positives) * len(negatives))
