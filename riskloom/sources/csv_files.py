"""Read and write CSV files with headers using Spark's built-in CSV data source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.csv_text import TYPE_NAMES, missing_to_null, type_rank
from riskloom.functions.sql import quote
from riskloom.operators.columns import nan_to_null, with_columns

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is part of the value.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file or directory as string columns, converting missing values to NULL.

    A malformed line or mismatched header fails the job; use ``riskloom.sources.deliveries`` for
    input that may contain either. ``multi_line`` allows line breaks inside quoted fields, but
    prevents Spark from splitting a file across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    raw = reader.csv(path, mode="FAILFAST", enforceSchema=False, multiLine=multi_line)
    return with_columns(
        raw, {name: missing_to_null(quote(name)) for name in raw.columns}
    )


def with_inferred_types(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each of the given string columns to the narrowest type that fits all its values."""
    if not columns:
        return frame
    ranks = frame.selectExpr(
        *(f"max({type_rank(quote(name))})" for name in columns)
    ).first()
    types = ["double" if rank is None else TYPE_NAMES[rank] for rank in ranks]
    return with_columns(
        frame,
        {
            name: f"CAST({quote(name)} AS {dtype})"
            for name, dtype in zip(columns, types)
        },
    )


def write_csv(frame: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, with uppercase headers and missing values left empty."""
    renamed = nan_to_null(frame).toDF(*(name.upper() for name in frame.columns))
    renamed.write.options(**CSV_OPTIONS).csv(path)
