"""Read a job's input tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    StructField,
    StructType,
)

from riskloom.functions.scalar import number
from riskloom.functions.sql import literal, alias_expressions, quote
from riskloom.runtime import map_concurrently
from riskloom.sources.csv_files import read_csv_text, with_inferred_types
from riskloom.sources.files import join_path, list_names
from riskloom.sources.schemas import SCHEMAS, SOURCE_TABLES
from riskloom.sources.store import StoredTable

Tables = Mapping[str, DataFrame]


class MissingColumnError(ValueError):
    """Raised when an input is missing a column declared in its schema."""


def conform_to_schema(
    df: DataFrame, schema: StructType, source_name: str = "the input"
) -> DataFrame:
    """Cast to ``schema``, lowercase the column names and replace NaN with NULL.

    Declared columns come first, followed by any extra columns. A missing column raises
    immediately, while a value that cannot be cast fails the job that reads it.
    """
    input_fields = {field.name.lower(): field for field in df.schema}
    missing = [name for name in schema.names if name not in input_fields]
    if missing:
        raise MissingColumnError(
            f"{source_name} lacks the columns {', '.join(missing)}"
        )
    target_types = {field.name: field.dataType for field in schema}
    target_types |= {
        name: _undeclared_column_type(field.dataType)
        for name, field in input_fields.items()
        if name not in target_types
    }
    return df.selectExpr(
        *alias_expressions(
            {
                name: _checked_cast(input_fields[name], dtype)
                for name, dtype in target_types.items()
            }
        )
    )


def _undeclared_column_type(dtype: DataType) -> DataType:
    """Return an undeclared column's target type. Booleans become 0 or 1 for use as features."""
    return IntegerType() if isinstance(dtype, BooleanType) else dtype


def _checked_cast(field: StructField, target_type: DataType) -> str:
    """Build a SQL cast that raises an error naming any invalid value, regardless of ANSI mode."""
    value = _nan_to_null(quote(field.name), field.dataType)
    type_name = target_type.simpleString()
    if field.dataType == target_type:
        return value
    cast_exprs = []
    if not (
        isinstance(target_type, IntegralType)
        and isinstance(field.dataType, FractionalType)
    ):
        cast_exprs.append(f"try_cast({value} AS {type_name})")
    if isinstance(target_type, IntegralType):
        # Many tools write an integer column that contains nulls as 1.0, 2.0 and so on.
        decimal_expr = f"try_cast({value} AS DECIMAL(38, 18))"
        cast_exprs.append(
            f"if({decimal_expr} % 1 = 0, try_cast({decimal_expr} AS {type_name}), NULL)"
        )
    message_expr = (
        f"concat({literal(f'{field.name} is not a {type_name}: ')}, string({value}))"
    )
    error_expr = f"if({value} IS NULL, NULL, raise_error({message_expr}))"
    return _nan_to_null(f"coalesce({', '.join(cast_exprs)}, {error_expr})", target_type)


def _nan_to_null(value: str, dtype: DataType) -> str:
    return number(value) if isinstance(dtype, (FloatType, DoubleType)) else value


def is_csv(path: str) -> bool:
    """Return whether ``read_path`` treats the path as CSV."""
    return str(path).rstrip("/").lower().endswith(".csv")


def read_path(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a ``.csv`` path as CSV with a header, and any other as a stored table or plain Parquet.

    Types are inferred for CSV columns that ``schema`` does not declare.
    """
    path, schema = str(path).rstrip("/"), schema or StructType()
    if is_csv(path):
        raw_df = read_csv_text(spark, path, multi_line)
        undeclared = [
            name for name in raw_df.columns if name.lower() not in schema.names
        ]
        df = with_inferred_types(raw_df, undeclared)
    elif not path.lower().endswith(".parquet") and StoredTable(spark, path).exists():
        df = StoredTable(spark, path).read()
    else:
        df = spark.read.parquet(path)
    return conform_to_schema(df, schema, path)


def read_tables(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = SOURCE_TABLES,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Read each named table from ``NAME.parquet``, ``NAME`` or ``NAME.csv`` in ``data_dir``.

    File name matching is case-insensitive.
    """
    entries = {entry.lower(): entry for entry in list_names(spark, str(data_dir))}

    def load_table(name: str) -> DataFrame:
        for candidate in (f"{name}.parquet", name, f"{name}.csv"):
            if candidate in entries:
                path = join_path(data_dir, entries[candidate])
                return read_path(spark, path, SCHEMAS[name], multi_line)
        raise FileNotFoundError(f"{data_dir} has no table {name}")

    names = list(names)
    return dict(zip(names, map_concurrently(spark, load_table, names)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table from ``data_dir``; see ``read_tables``."""
    return read_tables(spark, data_dir, [name])[name]
