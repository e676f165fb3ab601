"""Distributed quantiles for groups of any size.

Spark's ``median`` and ``percentile`` hold all of a group's distinct values in one task. This module
refines a histogram instead. Each pass counts values into a bounded number of ordered bins (cells)
and finds the bin containing the target rank; the next pass searches only that bin. Two passes
handle groups of millions of rows, three handle billions, and only bin counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.scalar import number
from riskloom.functions.sql import literal, literal_array
from riskloom.operators.columns import project, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.operators.rollup import summarize
from riskloom.operators.rows import drop_null_rows, union_all
from riskloom.runtime import checkpoint_frame

MEDIAN = {"median_value": 0.5}

# A bin with at most this many rows is split into its distinct values, which ends the search.
FINAL_CELL_ROWS = 200_000

# Larger bins are split into this many equal-width sub-bins.
_SPLITS = 4096

# The initial bins are independent of the data: there are this many per power of two and sign.
# Approximate quantiles start with finer bins, so that one pass is usually enough.
_FIRST_CELLS = 16
_FIRST_CELLS_FOR_ESTIMATES = 1024

_CELL_AGGREGATES = {
    "_rows": "count(_value)",
    "_low": "min(_value)",
    "_high": "max(_value)",
}


def group_quantiles(
    df: DataFrame,
    value_expr: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    relative_error: float = 0.0,
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles of ``value_expr`` for each group.

    Quantile ``p`` is linearly interpolated at position ``p * (n - 1)``, and is NULL for a group
    with no values. It is exact, or off by at most ``relative_error * n`` positions. Missing values
    and NULL groups are skipped; infinities are included. The input is read once per pass and must
    be deterministic, so checkpoint it if it contains floating-point sums.
    """
    values_df = project(
        drop_null_rows(df, group_cols), group_cols, {"_value": number(value_expr)}
    )
    initial_bins = _FIRST_CELLS_FOR_ESTIMATES if relative_error else _FIRST_CELLS
    searches_df = _init_searches(
        values_df, group_cols, list(quantiles.values()), initial_bins
    )
    early_stop_exprs = {
        "_high": f"if(_rows <= {literal(relative_error)} * value_count, _low, _high)"
    }
    converged_dfs = []
    while True:
        searches_df = checkpoint_frame(with_columns(searches_df, early_stop_exprs))
        converged_dfs.append(searches_df.filter("_low <=> _high"))
        pending_df = searches_df.filter("_low < _high")
        max_bin_rows = pending_df.agg(F.max("_rows")).first()[0]
        if max_bin_rows is None:
            break
        searches_df = _narrow_searches(values_df, pending_df, group_cols)
        if max_bin_rows <= FINAL_CELL_ROWS:
            converged_dfs.append(searches_df)
            break
    return _interpolate(union_all(converged_dfs), group_cols, quantiles)


def _init_searches(
    values_df: DataFrame,
    group_cols: Sequence[str],
    probabilities: list[float],
    initial_bins: int,
) -> DataFrame:
    """Initialize two rank searches per quantile, for the floor and ceiling of its position."""
    # log2 of a double is never below -1100, so bin IDs increase from negative to positive values.
    bin_expr = f"coalesce(sign(_value) * rint({initial_bins} * (log2(abs(_value)) + 1100)), 0D)"
    bins_df = summarize(
        with_columns(values_df, {"_cell": bin_expr}),
        [*group_cols, "_cell"],
        _CELL_AGGREGATES,
    )
    group_total = F.sum("_rows").over(Window.partitionBy(*group_cols))
    histogram_df = _with_row_offsets(bins_df, group_cols).withColumn(
        "value_count", group_total
    )
    position_expr = f"{literal_array(map(float, probabilities))}[int(_search / 2)] * (value_count - 1)"
    rank_expr = f"if(_search % 2 = 0, floor({position_expr}), ceil({position_expr}))"
    searches_df = histogram_df.selectExpr(
        "*", f"explode(sequence(0, {2 * len(probabilities) - 1})) AS _search"
    )
    return _select_rank_cells(
        with_columns(searches_df, {"_rank": rank_expr}), group_cols
    )


def _narrow_searches(
    values_df: DataFrame, searches_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Split each search's current bin and select the sub-bin containing its target rank."""
    in_range_df = (
        LookupTable(searches_df, group_cols)
        .attach_to(values_df)
        .filter("_value BETWEEN _low AND _high")
    )
    sub_bin_expr = f"rint((_value - _low) / (_high - _low) * {_SPLITS})"
    binned_df = with_columns(
        in_range_df,
        {"_cell": f"if(_rows <= {FINAL_CELL_ROWS}, _value, {sub_bin_expr})"},
    )
    bins_df = summarize(
        binned_df,
        [*group_cols, "_search", "value_count", "_rank", "_cell"],
        _CELL_AGGREGATES,
    )
    return _select_rank_cells(
        _with_row_offsets(bins_df, [*group_cols, "_search"]), group_cols
    )


def _with_row_offsets(bins_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    running_total = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_cell"))
    return bins_df.withColumn("_before", running_total - col("_rows"))


def _select_rank_cells(bins_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Select the bin containing each rank. A rank at either end of its bin resolves immediately."""
    target_bins_df = bins_df.filter(
        "value_count = 0 OR (_before <= _rank AND _rank < _before + _rows)"
    )
    update_exprs = {
        "_rank": "_rank - _before",
        "_low": "if(_rank = _before + _rows - 1, _high, _low)",
        "_high": "if(_rank = _before, _low, _high)",
    }
    return project(
        target_bins_df, [*group_cols, "_search", "value_count", "_rows"], update_exprs
    )


def _interpolate(
    converged_df: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    agg_exprs = {}
    for quantile_index, (name, probability) in enumerate(quantiles.items()):
        lower = f"max(if(_search = {2 * quantile_index}, _low, NULL))"
        upper = f"max(if(_search = {2 * quantile_index + 1}, _low, NULL))"
        weight = f"({literal(float(probability))} * (value_count - 1) % 1)"
        interpolated = f"(1 - {weight}) * {lower} + {weight} * {upper}"
        agg_exprs[name] = number(f"if({lower} = {upper}, {lower}, {interpolated})")
    return summarize(converged_df, [*group_cols, "value_count"], agg_exprs)
