"""Global row numbering without moving all rows to a single partition.

Rows are split into range buckets on the sort order and numbered within each bucket. Each bucket's
offset comes from the small table of bucket sizes. Bucket assignment is a pure function of the row,
so it is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, shiftright
from pyspark.sql.types import LongType, NumericType

from riskloom.functions.sql import quote
from riskloom.operators.columns import with_columns
from riskloom.operators.joins import LookupTable
from riskloom.runtime import (
    checkpoint_frame,
    collect_bounded,
    get_shuffle_partitions,
    create_local_frame,
)

MAX_BUCKETS = 1 << 15

# Use several buckets per task to reduce skew when buckets are hash partitioned.
_BUCKETS_PER_TASK = 4

# Unique integers that differ only in this many low bits share a bucket, which bounds its size.
_SERIAL_BUCKET_BITS = 14

_EDGE_ACCURACY = 10_000


def bucket_count(df: DataFrame) -> int:
    """Return a bucket count suited to the session's parallelism. Affects performance only."""
    return min(_BUCKETS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_BUCKETS)


def with_range_bucket(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Add ascending range buckets of roughly equal size over an integer column, with NULLs last.

    One pass over the column finds the boundaries; rows are then assigned by binary search.
    """
    num_buckets = bucket_count(df)
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    boundaries = sorted(
        set(_approx_quantiles(df, column, probabilities, 4 * num_buckets) or [0.0])
    )
    splits = [-math.inf, *boundaries, math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol=column, outputCol=output_col
    ).transform(df)
    return with_columns(
        bucketed_df, {output_col: f"int(coalesce({quote(output_col)}, {len(splits)}))"}
    )


def _approx_quantiles(
    df: DataFrame, column: str, probabilities: list[float], accuracy: int
) -> list[float]:
    """Estimate quantiles with relative rank error ``1 / accuracy`` by tree-aggregating sketches."""
    values_df = df.selectExpr(f"double({quote(column)}) AS value")
    return values_df.approxQuantile("value", probabilities, 1 / accuracy)


def compute_bucket_offsets(
    df: DataFrame, bucket_cols: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute each bucket's ``_start`` offset: the row count of earlier buckets in its group."""
    sizes_df = df.groupBy(*group_cols, *bucket_cols).agg(count("*").alias("_size"))
    if group_cols:
        running_total = F.sum("_size").over(
            Window.partitionBy(*group_cols).orderBy(*bucket_cols)
        )
        return sizes_df.select(
            *group_cols, *bucket_cols, (running_total - col("_size")).alias("_start")
        )
    sorted_buckets = sorted(collect_bounded(sizes_df, 32 * MAX_BUCKETS, "buckets"))
    offsets = accumulate((row["_size"] for row in sorted_buckets), initial=0)
    schema = sizes_df.select(*bucket_cols).schema.add("_start", LongType())
    rows = [(*row[:-1], offset) for row, offset in zip(sorted_buckets, offsets)]
    return create_local_frame(df.sparkSession, rows, schema)


def with_row_index(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    bucket_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row index within each group, ordered by ``bucket_cols``, then ``order_cols``.

    The group and bucket columns must not be NULL, and ``order_cols`` should leave no ties.
    """
    keys = [*group_cols, *bucket_cols]
    numbered_df = df.withColumn(
        "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    )
    joined_df = numbered_df.join(
        compute_bucket_offsets(df, bucket_cols, group_cols), keys
    )
    return joined_df.selectExpr(
        *map(quote, df.columns), f"_start + _place - 1 AS {quote(output_col)}"
    )


def first_n_per_group(
    df: DataFrame, group_col: str, order_col: str, n: int, index_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_col``, with their 0-based index.

    ``order_col`` must be an integer that is unique within its group. Buckets are pruned by offset,
    so only those that can contain the first ``n`` rows are shuffled and sorted.
    """
    keys = [group_col, "_bucket"]
    bucketed_df = df.withColumn("_bucket", shiftright(order_col, _SERIAL_BUCKET_BITS))
    offsets_df = checkpoint_frame(
        compute_bucket_offsets(bucketed_df, ["_bucket"], [group_col]).filter(
            f"_start < {n}"
        )
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    indexed_df = (
        LookupTable(offsets_df, keys)
        .attach_to(bucketed_df)
        .withColumn(index_col, col("_start") + row_number - 1)
    )
    return indexed_df.filter(col(index_col) < n).selectExpr(
        *map(quote, [*df.columns, index_col])
    )


def first_n_rows(df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` rows sorted ascending by all columns, left to right, NULLs last."""
    order_cols = [asc_nulls_last(quote(name)) for name in df.columns]
    return _prefilter_candidates(df, n).orderBy(*order_cols).limit(n)


def _prefilter_candidates(df: DataFrame, n: int) -> DataFrame:
    """Filter out rows whose first column is too large for them to be among the first ``n``.

    The cutoff is an approximate quantile plus an error margin, and is pushed down to the scan.
    """
    first_field = df.schema[0]
    if not isinstance(first_field.dataType, NumericType):
        return df
    column = quote(first_field.name)
    non_null_count = df.filter(f"{column} IS NOT NULL").count()
    if non_null_count <= 100 * n:
        return df
    probability = n / non_null_count + 2 / _EDGE_ACCURACY
    (cutoff,) = _approx_quantiles(df, first_field.name, [probability], _EDGE_ACCURACY)
    cutoff = math.nextafter(cutoff, math.inf)
    return df.filter(f"{column} <= {math.ceil(cutoff)}") if abs(cutoff) < 2**63 else df
