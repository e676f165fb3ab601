"""Data quality checks to run on the source tables before aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.profile import (
    count_distinct_values,
    estimate_distinct_values,
    count_missing_values,
    table_shapes,
)
from riskloom.operators.quality import check_grain, check_referential_integrity
from riskloom.operators.rows import union_all, union_tagged
from riskloom.runtime import map_concurrently
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    BUREAU_CREDIT_KEY,
    HISTORY_TABLES,
    PREVIOUS_LOAN_KEY,
)
from riskloom.sources.tables import Tables, read_tables

_LOAN_HISTORIES = ("pos_cash_balance", "installments_payments", "credit_card_balance")

# Foreign key relationships: join key -> (parent table, child tables).
LINKS = {
    APPLICANT_KEY: (
        "application",
        ("bureau", "previous_application", *_LOAN_HISTORIES),
    ),
    BUREAU_CREDIT_KEY: ("bureau", ("bureau_balance",)),
    PREVIOUS_LOAN_KEY: ("previous_application", _LOAN_HISTORIES),
}

# Expected grain of each table: the columns that should uniquely identify a row.
GRAINS = {
    "application": (APPLICANT_KEY,),
    "bureau": (BUREAU_CREDIT_KEY,),
    "bureau_balance": (BUREAU_CREDIT_KEY, "months_balance"),
    "previous_application": (PREVIOUS_LOAN_KEY,),
    "pos_cash_balance": (PREVIOUS_LOAN_KEY, "months_balance"),
    "installments_payments": (
        PREVIOUS_LOAN_KEY,
        "num_instalment_version",
        "num_instalment_number",
    ),
    "credit_card_balance": (PREVIOUS_LOAN_KEY, "months_balance"),
}


def _with_all_applications(tables: Tables) -> Tables:
    return {
        **tables,
        "application": union_all(tables[name] for name in APPLICATION_TABLES),
    }


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of each source table."""
    return table_shapes(read_tables(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and rank the columns within each source table."""
    return count_missing_values(read_tables(spark, data_dir))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of every column in each source table."""
    return count_distinct_values(read_tables(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each history column's distinct count, shuffling sketches instead of values."""
    return estimate_distinct_values(read_tables(spark, data_dir, HISTORY_TABLES))


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and the maximum rows per key for each foreign key relationship."""
    tables = _with_all_applications(read_tables(spark, data_dir))
    reports = {
        key: check_referential_integrity(
            tables[parent], {name: tables[name] for name in children}, key
        )
        for key, (parent, children) in LINKS.items()
    }
    return union_tagged(reports, "key_column").selectExpr(
        "table_name", "* EXCEPT (table_name)"
    )


def grain_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source table's duplicate rows and keys, which aggregates would double-count."""
    tables = _with_all_applications(read_tables(spark, data_dir))
    reports = map_concurrently(
        spark, lambda name: check_grain(tables[name], GRAINS[name]), GRAINS
    )
    return union_tagged(dict(zip(GRAINS, reports)), "table_name")
