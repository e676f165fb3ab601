"""DuckDB reference queries for the source data quality checks."""

from __future__ import annotations

from riskloom.plans.inputs_sql import APPLICATIONS, clean, union_all_sql
from riskloom.sources.schemas import SCHEMAS, SOURCE_TABLES

_ALL_APPLICATIONS = f"(SELECT * EXCLUDE (source) FROM {APPLICATIONS})"
_COLUMNS = [(table, name) for table in SOURCE_TABLES for name in SCHEMAS[table].names]
_LOAN_TABLES = ["pos_cash_balance", "installments_payments", "credit_card_balance"]


def _referential_integrity_sql(table: str, key: str, parent: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (child IS NULL), 0)::BIGINT AS null_key_rows,
       coalesce(sum(n) FILTER (child IS NOT NULL AND parent IS NULL), 0)::BIGINT AS orphan_rows,
       count(child) FILTER (parent IS NULL) AS orphan_keys,
       count(parent) FILTER (child IS NULL) AS childless_parents,
       coalesce(max(n) FILTER (child IS NOT NULL), 0) AS max_rows_per_key
FROM (SELECT {key} AS child, count(*) AS n FROM {table} GROUP BY 1)
FULL JOIN (SELECT DISTINCT {key} AS parent FROM {parent}) ON child = parent"""


def _grain_sql(table: str, keys: str) -> str:
    relation = _ALL_APPLICATIONS if table == "application" else clean(table)
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {relation}) AS row_count, count(*) AS key_count,
       ((SELECT count(*) FROM {relation}) - coalesce(sum(variants), 0))::BIGINT AS repeated_rows,
       count(*) FILTER (variants > 1) AS differing_keys
FROM (SELECT count(*) AS variants FROM (SELECT DISTINCT * FROM {relation}) GROUP BY {keys})"""


SOURCE_SHAPES = union_all_sql(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
               {len(SCHEMAS[table])} AS total_columns
        FROM {table}""" for table in SOURCE_TABLES
)

_MISSING_COUNTS = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS total_rows,
               count(*) - count({name}) AS missing_count FROM {clean(table)}"""
    for table, name in _COLUMNS
)

MISSING_PROFILE = f"""
SELECT *, 100 * missing_count / nullif(total_rows, 0) AS missing_percent,
       rank() OVER (PARTITION BY table_name ORDER BY missing_count DESC)::INT AS missing_rank
FROM ({_MISSING_COUNTS})"""

DISTINCT_PROFILE = union_all_sql(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name,
               count(DISTINCT {name}) AS distinct_count
        FROM {clean(table)}""" for table, name in _COLUMNS
)

KEY_INTEGRITY_REPORT = union_all_sql(
    [
        *(
            _referential_integrity_sql(table, "sk_id_curr", APPLICATIONS)
            for table in ["bureau", "previous_application", *_LOAN_TABLES]
        ),
        _referential_integrity_sql("bureau_balance", "sk_id_bureau", "bureau"),
        *(
            _referential_integrity_sql(table, "sk_id_prev", "previous_application")
            for table in _LOAN_TABLES
        ),
    ]
)

GRAIN_REPORT = union_all_sql(
    [
        _grain_sql("application", "sk_id_curr"),
        _grain_sql("bureau", "sk_id_bureau"),
        _grain_sql("bureau_balance", "sk_id_bureau, months_balance"),
        _grain_sql("previous_application", "sk_id_prev"),
        _grain_sql("pos_cash_balance", "sk_id_prev, months_balance"),
        _grain_sql(
            "installments_payments",
            "sk_id_prev, num_instalment_version, num_instalment_number",
        ),
        _grain_sql("credit_card_balance", "sk_id_prev, months_balance"),
    ]
)
