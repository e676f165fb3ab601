"""Shared SQL builders for the DuckDB reference queries.

Only column lists are taken from the library. All logic is reimplemented in SQL so that the
queries verify the Spark code independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from riskloom.sources.schemas import APPLICATION_TEST, SCHEMAS, declared_columns

CODED = ["code_gender", "flag_own_car", "flag_own_realty"]
APPLICATION_TEXTS = declared_columns(APPLICATION_TEST, "string")
APPLICATION_DOUBLES = declared_columns(APPLICATION_TEST, "double")
APPLICATION_INTS = declared_columns(APPLICATION_TEST, "int")
APPLICATION_BIGINTS = ["cnt_children", "days_birth", "days_employed"]
NUMERIC = [*APPLICATION_BIGINTS, *APPLICATION_DOUBLES]
CATEGORICAL = [
    name for name in APPLICATION_TEXTS + APPLICATION_INTS if name != "sales_channel"
]


def comma_join(items: Iterable[str]) -> str:
    """Join the items with commas."""
    return ", ".join(items)


def select_list(columns: Mapping[str, str]) -> str:
    """Build a select list from a mapping of alias to expression."""
    return comma_join(f"{expression} AS {name}" for name, expression in columns.items())


def union_all_sql(queries: Iterable[str]) -> str:
    """Combine the queries with UNION ALL."""
    return "\nUNION ALL ".join(f"({query})" for query in queries)


def to_double(expression: str) -> str:
    """Cast an expression to DOUBLE, replacing NaN with NULL."""
    return f"if(isnan(({expression})::DOUBLE), NULL, ({expression})::DOUBLE)"


def ieee_divide(numerator: str, denominator: str) -> str:
    """Build a division expression where ``x / 0`` is a signed infinity and ``0 / 0`` is NULL."""
    return to_double(
        f"CASE WHEN {denominator} = 0 THEN ({numerator}) * 'inf'::DOUBLE ELSE ({numerator})::DOUBLE / {denominator} END"
    )


def agg(function: str, column: str) -> str:
    """Return the SQL expression that applies the named aggregate function to a column."""
    return {
        "min": f"min({column})::DOUBLE",
        "max": f"max({column})::DOUBLE",
        "mean": to_double(f"avg({column})"),
        "sum": to_double(f"coalesce(sum({column}), 0)"),
        "var": f"""CASE WHEN bool_and(isfinite({column}::DOUBLE))
                   THEN var_samp({column}) FILTER (isfinite({column}::DOUBLE)) END""",
        "size": "count(*)",
        "count": f"count({column})",
        "nunique": f"count(DISTINCT {column})",
    }[function]


def parse_aggregate_spec(prefix: str, spec: str) -> dict[str, str]:
    """Parse a spec such as ``"a b: min max; c: sum"`` into named aggregate expressions."""
    clauses = [clause.split(":") for clause in spec.split(";")]
    return {
        f"{prefix}{column}_{function}": agg(function, column)
        for columns, functions in clauses
        for column in columns.split()
        for function in functions.split()
    }


def aggregate_by_key(
    relation: str,
    aggregates: Mapping[str, str],
    where: str = "true",
    key: str = "sk_id_curr",
) -> str:
    """Build a subquery that computes the aggregates for each non-null key."""
    return f"""(SELECT {key}, {select_list(aggregates)} FROM {relation}
                WHERE {key} IS NOT NULL AND {where} GROUP BY 1)"""


def clean(table: str) -> str:
    """Return SQL for a table with NaN replaced by NULL in its double columns."""
    double_exprs = {
        name: to_double(name) for name in declared_columns(SCHEMAS[table], "double")
    }
    return (
        f"(SELECT * REPLACE ({select_list(double_exprs)}) FROM {table})"
        if double_exprs
        else table
    )


def unpivot_sql(
    relation: str,
    columns: Iterable[str],
    data_type: str,
    id_cols: str = "",
    value_col: str = "value",
) -> str:
    """Unpivot ``columns`` into ``column_name`` and ``value_col``, retaining ``id_cols``."""
    columns = list(columns)
    values = comma_join(f"{name}::{data_type}" for name in columns)
    return f"""(SELECT unnest({columns}) AS column_name, unnest([{values}]) AS {value_col}, {id_cols}
                FROM {relation})"""


def union_applications_sql(train: str, test: str) -> str:
    """Union the labelled and unlabelled applications, tagging each row with its ``source``."""
    return f"""(SELECT 'train' AS source, * FROM {train}
                UNION ALL BY NAME SELECT 'test' AS source, * FROM {test})"""


APPLICATIONS = union_applications_sql(
    clean("application_train"), clean("application_test")
)
IS_ELIGIBLE = "code_gender IS DISTINCT FROM 'XNA'"
ELIGIBLE_APPLICATIONS = f"(SELECT * FROM {APPLICATIONS} WHERE {IS_ELIGIBLE})"

AGE_BAND = """CASE WHEN -days_birth / 365 < 27 THEN 1 WHEN -days_birth / 365 < 40 THEN 2
                   WHEN -days_birth / 365 < 50 THEN 3 WHEN -days_birth / 365 < 65 THEN 4
                   WHEN -days_birth / 365 < 99 THEN 5 ELSE 0 END"""

READ_APPLICATIONS = f"SELECT * FROM {APPLICATIONS}"
