"""Column-level data profiling. Each profile runs the same few jobs regardless of table width."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, rank, spark_partition_id
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StructField,
)

from riskloom.functions.scalar import finite, number
from riskloom.functions.sql import array, literal, quote
from riskloom.operators.columns import (
    matching_columns,
    melt,
    attach_column_names,
    nan_to_null,
    numeric_columns,
    project,
)
from riskloom.operators.rollup import summarize
from riskloom.operators.rows import union_all, union_tagged
from riskloom.runtime import create_local_frame

# A column is categorical, regardless of type, if its name contains one of these substrings.
CATEGORICAL_NAME_PARTS = (
    "rating",
    "flag",
    "status",
    "type",
    "code",
    "not",
    "appr",
    "amt_req",
    "bureau_hour",
    "bureau_day",
    "bureau_week",
    "def",
    "fondkapremont_mode",
    "wallsmaterial_mode",
    "emergencystate_mode",
)

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14
_SKETCH_GROUPS = 256


def infer_column_roles(
    df: DataFrame,
    ignore: Iterable[str],
    name_parts: Sequence[str] = CATEGORICAL_NAME_PARTS,
) -> dict[str, str]:
    """Classify columns as "categorical" or "numeric"; all others and ``ignore`` get "none"."""
    roles = dict.fromkeys(df.columns, "none")
    roles |= dict.fromkeys(numeric_columns(df), "numeric")
    roles |= dict.fromkeys(
        matching_columns(df, "|".join(map(re.escape, name_parts))), "categorical"
    )
    return roles | {name: "none" for name in ignore if name in roles}


def override_roles(
    roles: Mapping[str, str], overrides: Mapping[str, Sequence[str] | None]
) -> dict[str, str]:
    """Replace each role's columns with those in ``overrides``; None means no override."""
    explicit_roles = {
        name: role for role, names in overrides.items() for name in names or ()
    }
    if unknown_cols := sorted(explicit_roles.keys() - roles.keys()):
        raise ValueError(f"the table has no columns {', '.join(unknown_cols)}")
    return {
        name: explicit_roles.get(name, role if overrides.get(role) is None else "none")
        for name, role in roles.items()
    }


def columns_with_role(roles: Mapping[str, str], role: str) -> list[str]:
    """Return the columns that ``infer_column_roles`` assigned this role, in table order."""
    return [name for name, column_role in roles.items() if column_role == role]


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``total_rows`` and ``total_columns`` for each ``table_name``."""
    shape_dfs = {
        name: df.selectExpr(
            "count(1) AS total_rows", f"{len(df.columns)} AS total_columns"
        )
        for name, df in tables.items()
    }
    return union_tagged(shape_dfs, "table_name")


def _aggregate_per_column(
    tables: Mapping[str, DataFrame],
    build_metrics: Callable[[StructField], dict[str, str]],
) -> DataFrame:
    """Run one aggregation per table and unpivot the result to one row per column.

    ``build_metrics`` returns a field's named aggregates. NaN is converted to NULL beforehand.
    """
    summary_dfs = {}
    for table_name, df in tables.items():
        struct_exprs = []
        for field in df.schema:
            output_exprs = {"column_name": literal(field.name)} | build_metrics(field)
            struct_exprs.append(
                f"struct({', '.join(f'{sql} AS {name}' for name, sql in output_exprs.items())})"
            )
        summary_df = nan_to_null(df).selectExpr(f"{array(struct_exprs)} AS entries")
        summary_dfs[table_name] = summary_df.selectExpr("inline(entries)")
    return union_tagged(summary_dfs, "table_name")


def count_missing_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, percentage and rank of NULL or NaN values per table and column."""

    def build_metrics(field: StructField) -> dict[str, str]:
        return {
            "total_rows": "count(1)",
            "missing_count": f"count(1) - count({quote(field.name)})",
        }

    rank_window = Window.partitionBy("table_name").orderBy(desc("missing_count"))
    return _aggregate_per_column(tables, build_metrics).withColumns(
        {
            "missing_percent": expr("try_divide(100D * missing_count, total_rows)"),
            "missing_rank": rank().over(rank_window),
        }
    )


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute control totals per table and column, for reconciling a load with its source."""

    def build_metrics(field: StructField) -> dict[str, str]:
        column = quote(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        return {
            "row_count": "count(1)",
            "null_count": f"count(1) - count({column})",
            "min_value": f"double(min({column}))" if is_numeric else "double(NULL)",
            "max_value": f"double(max({column}))" if is_numeric else "double(NULL)",
            "text_length": (
                "bigint(NULL)" if is_numeric else f"coalesce(sum(length({column})), 0)"
            ),
        }

    return _aggregate_per_column(tables, build_metrics)


def estimate_distinct_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact ``value_count`` and a ``distinct_estimate`` per table and column.

    Runs in one pass. HyperLogLog sketches are merged in two stages so no task receives them all.
    """

    def build_partial_sketches(df: DataFrame) -> DataFrame:
        agg_exprs = {}
        for name, column in zip(df.columns, map(quote, df.columns)):
            hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
            sketch_expr = f"hll_sketch_agg({hash_expr}, {_SKETCH_BITS})"
            agg_exprs[name] = f"struct(count({column}) AS n, {sketch_expr} AS sketch)"
        grouped_df = nan_to_null(df).withColumn(
            "_group", spark_partition_id() % _SKETCH_GROUPS
        )
        return summarize(grouped_df, ["_group"], agg_exprs).drop("_group")

    def build_metrics(field: StructField) -> dict[str, str]:
        column = quote(field.name)
        return {
            "value_count": f"coalesce(sum({column}.n), 0)",
            "distinct_estimate": f"hll_sketch_estimate(hll_union_agg({column}.sketch, true))",
        }

    return _aggregate_per_column(
        {name: build_partial_sketches(df) for name, df in tables.items()}, build_metrics
    )


def _lossless_type(field: StructField) -> str:
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, (FloatType, DoubleType)) else "string"


def count_distinct_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the exact ``distinct_count`` per table and column, excluding NULL and NaN.

    Columns from all tables share one aggregation per type, so numbers are not cast to strings.
    """
    column_refs, distinct_dfs = [], []
    for data_type in ("bigint", "double", "string"):
        value_dfs = []
        for table_name, df in tables.items():
            names = [
                field.name for field in df.schema if _lossless_type(field) == data_type
            ]
            if names:
                melted_df = melt(
                    nan_to_null(project(df, names)), map(quote, names), (), data_type
                )
                value_dfs.append(
                    melted_df.selectExpr(
                        f"column_no + {len(column_refs)} AS column_no", "value"
                    )
                )
                column_refs += [(table_name, name) for name in names]
        if value_dfs:
            distinct_dfs.append(
                union_all(value_dfs)
                .filter("value IS NOT NULL")
                .distinct()
                .drop("value")
            )
    counts_df = union_all(distinct_dfs).groupBy("column_no").count()
    columns_df = create_local_frame(
        counts_df.sparkSession,
        [(column_no, *column_ref) for column_no, column_ref in enumerate(column_refs)],
        "column_no int, table_name string, column_name string",
    )
    joined_df = columns_df.join(counts_df, "column_no", "left")
    return joined_df.selectExpr(
        "table_name", "column_name", "coalesce(count, 0) AS distinct_count"
    )


def value_ranges(
    melted_df: DataFrame, columns: Sequence[str], name_col: str
) -> DataFrame:
    """Compute each melted column's missing and infinite counts and its finite min, max and mean."""
    value_count = f"count({number('value')})"
    finite_value = finite("value")
    metrics = {
        "total_rows": "count(1)",
        "missing_count": f"count(1) - {value_count}",
        "missing_percent": f"100D * (count(1) - {value_count}) / count(1)",
        "infinite_count": f"{value_count} - count({finite_value})",
        "min_value": f"min({finite_value})",
        "max_value": f"max({finite_value})",
        "mean_value": number(f"avg({finite_value})"),
    }
    return attach_column_names(
        summarize(melted_df, ["column_no"], metrics), columns, name_col
    )
