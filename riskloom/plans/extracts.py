"""Row-level extracts, each showing one cleaning or derivation step alongside its input values.

Use them to trace a feature back to its inputs. They share their code with the feature blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import application, bureau, credit_card, installments, pos_cash
from riskloom.features.application import SOURCE
from riskloom.functions.sql import is_in, typed_array
from riskloom.operators.columns import (
    matching_columns,
    project,
    string_columns,
    with_columns,
)
from riskloom.operators.encoding import (
    MAX_LEVELS,
    build_codebook,
    fit_vocabulary,
    one_hot_encode,
    apply_codebook,
)
from riskloom.operators.rows import sort_descending, split_by_label, top_k, union_tagged
from riskloom.plans.inputs import read_applications
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_CREDIT_KEY,
    LABEL,
    PREVIOUS_LOAN_KEY,
)
from riskloom.sources.tables import read_table, read_tables

_APPLICATION = (SOURCE, APPLICANT_KEY)
_LOAN_MONTH = (PREVIOUS_LOAN_KEY, "months_balance")


def _application_details(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    details = application.enrich_applications(
        read_applications(spark, data_dir), true_age_bands=True
    )
    return details.select(*_APPLICATION, *columns)


def _credit_details(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    details = with_columns(
        bureau.recode_rare_values(read_table(spark, data_dir, "bureau")), bureau.DERIVED
    )
    return details.select(BUREAU_CREDIT_KEY, *columns)


def eligible_applications_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications eligible for modelling, with the gender code used to filter them."""
    eligible_df = application.filter_eligible(read_applications(spark, data_dir))
    return eligible_df.select(*_APPLICATION, "code_gender")


def modelling_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each application as ``learn`` (labelled) or ``score`` (unlabelled)."""
    labelled, unlabelled = split_by_label(read_applications(spark, data_dir), LABEL)
    roles = union_tagged({"learn": labelled, "score": unlabelled}, "role")
    return roles.select("role", APPLICANT_KEY, LABEL)


def application_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's row index within its source."""
    return application.with_index(
        read_applications(spark, data_dir).select(*_APPLICATION)
    )


def document_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted-document flags for each application."""
    applications = read_applications(spark, data_dir)
    return project(
        applications,
        [
            *_APPLICATION,
            *matching_columns(applications, application.DOCUMENT_FLAG_PREFIX),
        ],
    )


def application_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's string columns, the inputs to categorical encoding."""
    applications = read_applications(spark, data_dir)
    return project(
        applications, [*_APPLICATION, *string_columns(applications, exclude=[SOURCE])]
    )


def coded_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the binary categorical columns of each eligible application."""
    applications = application.filter_eligible(read_applications(spark, data_dir))
    ordered_df = application.with_source_order(applications)
    columns = application.LABEL_ENCODED_COLUMNS
    codebook = build_codebook(
        ordered_df, columns, application.SOURCE_ORDER, APPLICANT_KEY
    )
    return apply_codebook(
        applications.select(*_APPLICATION, *columns), columns, codebook
    )


def employment_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's job tenure in days and years, or NULL if the start is unknown."""
    return _application_details(
        spark, data_dir, "days_employed", "new_app_years_employed"
    )


def applicant_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's age in whole years."""
    return _application_details(spark, data_dir, "days_birth", "new_app_age")


def applicant_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's age band, computed with ``true_age_bands`` enabled."""
    return _application_details(spark, data_dir, "days_birth", "new_app_age_range")


def credits_above_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag applications whose credit amount exceeds the goods price."""
    return _application_details(
        spark, data_dir, "amt_credit", "amt_goods_price", "new_app_over_expect_credit"
    )


def submitted_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents submitted with each application."""
    return _application_details(spark, data_dir, "new_app_total_docs")


def combined_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product and weighted sum of each application's external scores."""
    return _application_details(
        spark, data_dir, "new_app_ext_sources_prod", "new_app_ext_sources_weighted"
    )


def recoded_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau credit's status, currency and extension count with rare values recoded."""
    return _credit_details(spark, data_dir, *bureau.RECODES)


def closed_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bureau credits treated as closed, including sold and written-off credits."""
    recoded_statuses, closed_status = bureau.RECODES["credit_active"]
    credits = read_table(spark, data_dir, "bureau")
    return bureau.recode_rare_values(
        credits.filter(is_in("credit_active", [closed_status, *recoded_statuses]))
    )


def credit_durations_and_dues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau credit's duration and amount due, both of which depend on its status."""
    return _credit_details(
        spark,
        data_dir,
        "credit_active",
        "new_kredi_suresi",
        "new_odenmesi_gereken_tutar",
    )


def early_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bureau credits that closed before their scheduled end date."""
    return _credit_details(spark, data_dir, "credit_active", "new_erken_kapama")


def credits_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bureau credits sorted by credit amount, descending."""
    credits = _credit_details(spark, data_dir, APPLICANT_KEY, "amt_credit_sum")
    return sort_descending(credits, "amt_credit_sum", BUREAU_CREDIT_KEY)


def largest_debts(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the top ``count`` bureau credits by outstanding debt."""
    debts = _credit_details(spark, data_dir, APPLICANT_KEY, "amt_credit_sum_debt")
    return top_k(debts, count, "amt_credit_sum_debt", BUREAU_CREDIT_KEY, "debt_rank")


def payment_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's due day, payment day, days past due and days before due."""
    details = installments.enrich_payments(
        read_table(spark, data_dir, "installments_payments")
    )
    return details.select(
        PREVIOUS_LOAN_KEY,
        "days_instalment",
        "days_entry_payment",
        "new_ins_dpd",
        "new_ins_dbd",
    )


def late_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the past-due months of each point-of-sale or cash loan."""
    return project(
        read_table(spark, data_dir, "pos_cash_balance"),
        [*_LOAN_MONTH, "sk_dpd"],
        pos_cash.DERIVED,
    )


def loan_status_indicators(
    spark: SparkSession, data_dir: str, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """One-hot encode each monthly loan status as ``indicators``; the last element flags NULL."""
    balances = read_table(spark, data_dir, "pos_cash_balance")
    vocabulary = fit_vocabulary(
        balances, ["status"], missing_level=True, max_levels=max_levels
    )
    encoded_df = one_hot_encode(balances, ["status"], vocabulary)
    return project(
        encoded_df, _LOAN_MONTH, {"indicators": typed_array(vocabulary.names, "int")}
    )


def all_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly days past due of all loans and cards, tagged by source table."""
    tables = read_tables(spark, data_dir, ["pos_cash_balance", "credit_card_balance"])
    return union_tagged(tables, "table_name").select(
        "table_name", *_LOAN_MONTH, "sk_dpd"
    )


def card_months_by_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly card balances without the card key, as the card block groups by applicant."""
    return read_table(spark, data_dir, "credit_card_balance").drop(PREVIOUS_LOAN_KEY)


def card_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's monthly utilization (balance / credit limit) and its inverse."""
    details = credit_card.enrich_card_months(
        read_table(spark, data_dir, "credit_card_balance")
    )
    return details.select(*_LOAN_MONTH, "new_cc_limit_use", "new_cc_limit_use2")
