"""Default risk reports by age, repayment behaviour and credit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.features.application import age_band
from riskloom.features.installments import DAYS_LATE
from riskloom.features.pos_cash import LATE_MONTH
from riskloom.functions.scalar import exceeds, first_match
from riskloom.functions.sql import quote
from riskloom.operators.columns import (
    melt,
    attach_column_names,
    project,
    string_columns,
    with_columns,
)
from riskloom.operators.joins import star_join
from riskloom.operators.quantiles import group_quantiles
from riskloom.operators.rollup import roll_up, summarize
from riskloom.operators.rows import drop_null_rows, top_k, union_tagged
from riskloom.plans.inputs import union_application_tables
from riskloom.runtime import checkpoint_frame
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_CREDIT_KEY,
    CATEGORICAL_HISTORY_TABLES,
    HISTORY_TABLES,
    LABEL,
    PREVIOUS_LOAN_KEY,
)
from riskloom.sources.tables import read_table, read_tables

SLOWEST_PAYERS = 100

# Output column -> (source table, 0/1 expression that flags a late row).
_REPAYMENT_RECORDS = {
    "installments_state": (
        "installments_payments",
        exceeds("days_entry_payment", "days_instalment"),
    ),
    "pos_state": ("pos_cash_balance", LATE_MONTH),
    "card_state": ("credit_card_balance", LATE_MONTH),
}


def default_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and default rate of labelled applicants by age band."""
    train = read_table(spark, data_dir, "application_train")
    with_age_band = with_columns(train, {"age_band": age_band("days_birth")})
    count_exprs = {"frequency": "count(1)", "defaults": f"count_if({LABEL} = 1)"}
    # The unpartitioned window is safe: its input is one row per band, six at most.
    rate_exprs = {
        "ratio": "100D * frequency / sum(frequency) OVER ()",
        "target_mean": "defaults / frequency",
    }
    return with_columns(summarize(with_age_band, ["age_band"], count_exprs), rate_exprs)


def default_rate_by_late_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by repayment status (late, on time or none) in three history tables."""
    history_tables = [table for table, _late_flag in _REPAYMENT_RECORDS.values()]
    tables = read_tables(spark, data_dir, ["application_train", *history_tables])
    state_rollups = [
        roll_up(
            tables[table],
            APPLICANT_KEY,
            {state_col: f"if(max({late_flag}) = 1, 'late', 'on_time')"},
        )
        for state_col, (table, late_flag) in _REPAYMENT_RECORDS.items()
    ]
    labels = tables["application_train"].select(APPLICANT_KEY, LABEL)
    applicant_states = star_join(labels, state_rollups, APPLICANT_KEY).fillna("none")
    rate_exprs = {"frequency": "count(1)", "target_mean": f"avg({LABEL})"}
    return summarize(applicant_states, list(_REPAYMENT_RECORDS), rate_exprs)


def default_rate_by_history_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by history category, counting each applicant once per category."""
    tables = read_tables(
        spark, data_dir, ["application_train", *CATEGORICAL_HISTORY_TABLES]
    )
    labels = tables.pop("application_train").select(APPLICANT_KEY, LABEL)
    balances = tables["bureau_balance"]
    statuses = project(
        balances, [BUREAU_CREDIT_KEY, *string_columns(balances)]
    ).distinct()
    credit_to_applicant = tables["bureau"].select(BUREAU_CREDIT_KEY, APPLICANT_KEY)
    tables["bureau_balance"] = statuses.join(credit_to_applicant, BUREAU_CREDIT_KEY)

    rate_exprs = {"applicants": "count(1)", "target_mean": f"avg({LABEL})"}
    reports = {}
    for name, df in tables.items():
        columns = string_columns(df)
        long_df = melt(df, map(quote, columns), [APPLICANT_KEY], "string")
        applicant_categories = (
            drop_null_rows(long_df, [APPLICANT_KEY, "value"])
            .distinct()
            .join(labels, APPLICANT_KEY)
        )
        reports[name] = attach_column_names(
            summarize(applicant_categories, ["column_no", "value"], rate_exprs), columns
        )
    return union_tagged(reports, "table_name").withColumnRenamed("value", "category")


def history_coverage_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history coverage and row counts for repaid, defaulted and unlabelled applications."""
    tables = read_tables(spark, data_dir)
    month_counts = roll_up(
        tables["bureau_balance"], BUREAU_CREDIT_KEY, {"months": "count(1)"}
    )
    credits = star_join(tables["bureau"], [month_counts], BUREAU_CREDIT_KEY)
    row_counts = [
        roll_up(
            credits,
            APPLICANT_KEY,
            {"bureau": "count(1)", "bureau_balance": "sum(months)"},
        )
    ]
    row_counts += [
        roll_up(tables[name], APPLICANT_KEY, {name: "count(1)"})
        for name in HISTORY_TABLES
        if name not in row_counts[0].columns
    ]
    cohort_expr = first_match(
        [(f"{LABEL} = 0", "'repaid'"), (f"{LABEL} = 1", "'defaulted'")], "'unlabelled'"
    )
    applications = project(
        union_application_tables(tables), [APPLICANT_KEY], {"cohort": cohort_expr}
    )
    wide_counts = checkpoint_frame(star_join(applications, row_counts, APPLICANT_KEY))
    long_counts = melt(wide_counts, HISTORY_TABLES, ["cohort"], "bigint")

    group_keys = ["column_no", "cohort"]
    coverage_exprs = {
        "applications": "count(1)",
        "covered": "count(value)",
        "coverage": "count(value) / count(1)",
        "mean_rows": "avg(value)",
    }
    coverage_stats = summarize(
        long_counts, group_keys, coverage_exprs | {"max_rows": "max(value)"}
    )
    medians = group_quantiles(long_counts, "value", group_keys, {"median_rows": 0.5})
    joined = coverage_stats.join(medians, group_keys, "left")
    report = joined.select(*group_keys, *coverage_exprs, "median_rows", "max_rows")
    return attach_column_names(report, HISTORY_TABLES, "table_name")


def slowest_payers_history(
    spark: SparkSession, data_dir: str, count: int = SLOWEST_PAYERS
) -> DataFrame:
    """Return all payments of the top ``count`` applicants by mean days late."""
    payments = read_table(spark, data_dir, "installments_payments")
    payments = with_columns(payments, {"days_late": DAYS_LATE})
    mean_days_late = roll_up(
        payments, APPLICANT_KEY, {"mean_days_late": "avg(days_late)"}
    )
    slowest_payers = top_k(
        mean_days_late, count, "mean_days_late", APPLICANT_KEY, "payer_rank"
    )
    # The broadcast side has at most ``count`` rows.
    history = payments.join(broadcast(slowest_payers), APPLICANT_KEY)
    payment_cols = [PREVIOUS_LOAN_KEY, "num_instalment_number", "days_late"]
    return history.select("payer_rank", APPLICANT_KEY, "mean_days_late", *payment_cols)
