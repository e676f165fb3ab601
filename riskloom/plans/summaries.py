"""Lightweight per-applicant and per-loan aggregations that do not need a full feature block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import bureau, credit_card, previous
from riskloom.features.application import SOURCE
from riskloom.operators.columns import numeric_columns, string_columns
from riskloom.operators.encoding import count_levels
from riskloom.operators.joins import LookupTable, outer_join_on_key, star_join
from riskloom.operators.quantiles import MEDIAN, group_quantiles
from riskloom.operators.rollup import AggregationSpec, roll_up, build_spec_aggregates
from riskloom.plans.inputs import union_application_tables
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_CREDIT_KEY,
    HISTORY_TABLES,
    LABEL,
    PREVIOUS_LOAN_KEY,
)
from riskloom.sources.tables import read_table, read_tables


def _aggregate_per_applicant(
    spark: SparkSession,
    data_dir: str,
    table: str,
    spec: AggregationSpec,
    prefix: str = "",
) -> DataFrame:
    return roll_up(
        read_table(spark, data_dir, table),
        APPLICANT_KEY,
        build_spec_aggregates(spec, prefix),
    )


def credit_history_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start days of each applicant's earliest and latest bureau credits."""
    return _aggregate_per_applicant(
        spark, data_dir, "bureau", {"days_credit": ("min", "max")}
    )


def annuity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bureau credits with a non-null annuity per applicant."""
    return _aggregate_per_applicant(
        spark, data_dir, "bureau", {"amt_annuity": ("count",)}
    )


def annuity_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum bureau credit annuities per applicant, returning 0 if all are NULL."""
    return _aggregate_per_applicant(
        spark, data_dir, "bureau", {"amt_annuity": ("sum",)}
    )


def bureau_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bureau credit and debt per applicant, using the bureau block's column names."""
    spec = dict.fromkeys(("amt_credit_sum", "amt_credit_sum_debt"), ("max", "sum"))
    return _aggregate_per_applicant(spark, data_dir, "bureau", spec, prefix="buro")


def mean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean payment amount per applicant."""
    return _aggregate_per_applicant(
        spark, data_dir, "installments_payments", {"amt_payment": ("mean",)}
    )


def repaid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct loans with instalment records per applicant."""
    return _aggregate_per_applicant(
        spark, data_dir, "installments_payments", {PREVIOUS_LOAN_KEY: ("nunique",)}
    )


def balance_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of monthly credit card balances per applicant."""
    return _aggregate_per_applicant(
        spark, data_dir, "credit_card_balance", {"amt_balance": ("var",)}
    )


def loan_record_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly POS/cash records per applicant, including those with NULL days past due."""
    return _aggregate_per_applicant(
        spark, data_dir, "pos_cash_balance", {"sk_dpd": ("size",)}
    )


def loan_month_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five aggregates per applicant for each numeric non-key POS/cash balance column."""
    balances = read_table(spark, data_dir, "pos_cash_balance")
    spec = dict.fromkeys(
        numeric_columns(balances, exclude=[APPLICANT_KEY, PREVIOUS_LOAN_KEY]),
        credit_card.AGG_FUNCTIONS,
    )
    return roll_up(balances, APPLICANT_KEY, build_spec_aggregates(spec))


def loan_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each loan's last instalment number and amounts due and paid."""
    spec = {
        "num_instalment_number": ("max",),
        "amt_instalment": ("mean",),
        "amt_payment": ("min", "sum", "size"),
    }
    return roll_up(
        read_table(spark, data_dir, "installments_payments"),
        PREVIOUS_LOAN_KEY,
        build_spec_aggregates(spec),
    )


def amounts_by_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous application counts and totals per applicant: all, approved and refused."""
    spec = {"amt_application": ("size", "sum")}
    segment_aggs = [
        build_spec_aggregates(spec, name, condition)
        for name, condition in previous.SEGMENTS.items()
    ]
    return roll_up(
        read_table(spark, data_dir, "previous_application"),
        APPLICANT_KEY,
        *segment_aggs,
    )


def debts_overall_and_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each applicant's bureau debt, overall and on active credits (NULL if none are active)."""
    credits = read_table(spark, data_dir, "bureau")
    spec = {"amt_credit_sum_debt": ("sum",)}
    active_debt = roll_up(
        credits.filter(bureau.ACTIVE),
        APPLICANT_KEY,
        build_spec_aggregates(spec, "active"),
    )
    return star_join(
        roll_up(credits, APPLICANT_KEY, build_spec_aggregates(spec, "buro")),
        [active_debt],
        APPLICANT_KEY,
    )


def credit_month_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bureau credit with the range and count of its reported months."""
    enriched_credits = bureau.enrich_credits(
        *read_tables(spark, data_dir, ["bureau", "bureau_balance"]).values()
    )
    return enriched_credits.select(
        BUREAU_CREDIT_KEY, APPLICANT_KEY, *bureau.MONTH_SUMMARY
    )


def reported_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's earliest bureau month, mean months per credit and total months."""
    spec = {"months_balance_min": ("min",), "months_balance_size": ("mean", "sum")}
    return roll_up(
        credit_month_ranges(spark, data_dir), APPLICANT_KEY, build_spec_aggregates(spec)
    )


def history_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's rows in every history table keyed by applicant (NULL if none)."""
    tables = read_tables(spark, data_dir)
    joinable_tables = [
        name for name in HISTORY_TABLES if APPLICANT_KEY in tables[name].columns
    ]
    row_counts = [
        roll_up(tables[name], APPLICANT_KEY, {f"{name}_rows": "count(1)"})
        for name in joinable_tables
    ]
    return star_join(
        union_application_tables(tables).select(APPLICANT_KEY, SOURCE),
        row_counts,
        APPLICANT_KEY,
    )


def loan_and_card_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly POS/cash and credit card records for every applicant in either table."""
    tables = read_tables(spark, data_dir, ["pos_cash_balance", "credit_card_balance"])
    row_counts = [
        roll_up(df, APPLICANT_KEY, {f"{name}_rows": "count(1)"})
        for name, df in tables.items()
    ]
    return outer_join_on_key(row_counts, APPLICANT_KEY)


def payments_of_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past payments of applicants who defaulted on their current loan."""
    tables = read_tables(
        spark, data_dir, ["installments_payments", "application_train"]
    )
    defaulters = (
        tables["application_train"].filter(f"{LABEL} = 1").select(APPLICANT_KEY)
    )
    return LookupTable(defaulters, [APPLICANT_KEY]).restrict(
        tables["installments_payments"]
    )


def median_credit_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median bureau credit amount by credit type."""
    credits = read_table(spark, data_dir, "bureau")
    return group_quantiles(credits, "amt_credit_sum", ["credit_type"], MEDIAN)


def earlier_application_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts, including NULLs, for the string columns of previous applications."""
    applications = read_table(spark, data_dir, "previous_application")
    return count_levels(applications, string_columns(applications))
