"""DuckDB SQL equivalents of the simple aggregation jobs."""

from __future__ import annotations

from riskloom.plans.features_sql import BUREAU_CREDIT_DETAILS
from riskloom.plans.inputs_sql import (
    APPLICATIONS,
    parse_aggregate_spec,
    clean,
    unpivot_sql,
    aggregate_by_key,
)
from riskloom.plans.profiles_sql import medians
from riskloom.sources.schemas import PREVIOUS_APPLICATION, declared_columns


def _summary_sql(
    table: str,
    spec: str,
    prefix: str = "",
    where: str = "true",
    key: str = "sk_id_curr",
) -> str:
    return f"SELECT * FROM {aggregate_by_key(clean(table), parse_aggregate_spec(prefix, spec), where, key)}"


def _rows(table: str) -> str:
    return aggregate_by_key(table, {f"{table}_rows": "count(*)"})


def _application_amounts_sql(prefix: str, where: str = "true") -> str:
    return _summary_sql(
        "previous_application", "amt_application: size sum", prefix, where
    )


CREDIT_HISTORY_SPAN = _summary_sql("bureau", "days_credit: min max")

ANNUITY_COUNTS = _summary_sql("bureau", "amt_annuity: count")

ANNUITY_BURDEN = _summary_sql("bureau", "amt_annuity: sum")

BUREAU_EXPOSURE = _summary_sql(
    "bureau", "amt_credit_sum amt_credit_sum_debt: max sum", "buro_"
)

MEAN_PAYMENTS = _summary_sql("installments_payments", "amt_payment: mean")

REPAID_LOAN_COUNTS = _summary_sql("installments_payments", "sk_id_prev: nunique")

BALANCE_VARIANCE = _summary_sql("credit_card_balance", "amt_balance: var")

LOAN_RECORD_COUNTS = _summary_sql("pos_cash_balance", "sk_dpd: size")

LOAN_MONTH_STATISTICS = _summary_sql(
    "pos_cash_balance",
    "months_balance cnt_instalment cnt_instalment_future sk_dpd sk_dpd_def: min max mean sum var",
)

LOAN_REPAYMENTS = _summary_sql(
    "installments_payments",
    "num_instalment_number: max; amt_instalment: mean; amt_payment: min sum size",
    key="sk_id_prev",
)

AMOUNTS_BY_DECISION = f"""{_application_amounts_sql("prev_")}
LEFT JOIN ({_application_amounts_sql("approved_", "name_contract_status = 'Approved'")}) USING (sk_id_curr)
LEFT JOIN ({_application_amounts_sql("refused_", "name_contract_status = 'Refused'")}) USING (sk_id_curr)"""

DEBTS_OVERALL_AND_ACTIVE = f"""{_summary_sql("bureau", "amt_credit_sum_debt: sum", "buro_")}
LEFT JOIN ({_summary_sql("bureau", "amt_credit_sum_debt: sum", "active_", "credit_active = 'Active'")})
USING (sk_id_curr)"""

CREDIT_MONTH_RANGES = f"""
SELECT sk_id_bureau, sk_id_curr, COLUMNS('months_balance_.*') FROM ({BUREAU_CREDIT_DETAILS})"""

REPORTED_MONTHS = "SELECT * FROM " + aggregate_by_key(
    f"({CREDIT_MONTH_RANGES})",
    parse_aggregate_spec("", "months_balance_min: min; months_balance_size: mean sum"),
)

HISTORY_ROW_COUNTS = f"""
SELECT * FROM (SELECT sk_id_curr, source FROM {APPLICATIONS})
LEFT JOIN {_rows("bureau")} USING (sk_id_curr)
LEFT JOIN {_rows("previous_application")} USING (sk_id_curr)
LEFT JOIN {_rows("pos_cash_balance")} USING (sk_id_curr)
LEFT JOIN {_rows("installments_payments")} USING (sk_id_curr)
LEFT JOIN {_rows("credit_card_balance")} USING (sk_id_curr)"""

LOAN_AND_CARD_MONTHS = f"""
SELECT * FROM {_rows("pos_cash_balance")}
FULL JOIN {_rows("credit_card_balance")} USING (sk_id_curr)"""

PAYMENTS_OF_DEFAULTERS = f"""
SELECT * FROM {clean("installments_payments")}
WHERE sk_id_curr IN (SELECT sk_id_curr FROM application_train WHERE target = 1)"""

MEDIAN_CREDIT_BY_TYPE = medians(
    f"""(SELECT credit_type, amt_credit_sum AS value FROM {clean("bureau")}
         WHERE credit_type IS NOT NULL)""",
    "credit_type",
)

PREVIOUS_APPLICATION_CATEGORIES = f"""
SELECT column_name, value AS category, count(*) AS frequency
FROM {unpivot_sql("previous_application", declared_columns(PREVIOUS_APPLICATION, "string"), "VARCHAR")}
GROUP BY ALL"""
