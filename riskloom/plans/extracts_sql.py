"""DuckDB reference queries for the row-level extracts."""

from __future__ import annotations

from riskloom.plans import features_sql
from riskloom.plans.features_sql import add_columns
from riskloom.plans.inputs_sql import (
    AGE_BAND,
    APPLICATION_TEXTS,
    APPLICATIONS,
    CODED,
    ELIGIBLE_APPLICATIONS,
    clean,
    comma_join,
)

_APPLICATIONS = features_sql.detailed_applications(APPLICATIONS)
_RECODED = features_sql.recoded_credits(clean("bureau"))
_CREDITS = add_columns(_RECODED, features_sql.CREDIT_DERIVED)

ELIGIBLE_APPLICATIONS_BY_GENDER = f"""
SELECT source, sk_id_curr, code_gender FROM {ELIGIBLE_APPLICATIONS}"""

MODELLING_ROLES = f"""
SELECT if(target IS NULL, 'score', 'learn') AS role, sk_id_curr, target FROM {APPLICATIONS}"""

APPLICATION_POSITIONS = f"""
SELECT source, sk_id_curr,
       row_number() OVER (PARTITION BY source ORDER BY sk_id_curr) - 1 AS "index"
FROM {APPLICATIONS}"""

DOCUMENT_FLAGS = (
    f"SELECT source, sk_id_curr, COLUMNS('flag_document_.*') FROM {APPLICATIONS}"
)

APPLICATION_TEXT_VALUES = f"""
SELECT source, sk_id_curr, {comma_join(APPLICATION_TEXTS)} FROM {APPLICATIONS}"""

CODED_APPLICATIONS = f"""
SELECT source, sk_id_curr, {comma_join(CODED)} FROM ({features_sql.APPLICATION_FEATURES})"""

EMPLOYMENT_LENGTHS = f"""
SELECT source, sk_id_curr, days_employed, new_app_years_employed FROM {_APPLICATIONS}"""

APPLICANT_AGES = (
    f"SELECT source, sk_id_curr, days_birth, new_app_age FROM {_APPLICATIONS}"
)

APPLICANT_AGE_BANDS = f"""
SELECT source, sk_id_curr, days_birth, {AGE_BAND} AS new_app_age_range FROM {APPLICATIONS}"""

CREDITS_ABOVE_PRICE = f"""
SELECT source, sk_id_curr, amt_credit, amt_goods_price, new_app_over_expect_credit
FROM {_APPLICATIONS}"""

SUBMITTED_DOCUMENT_COUNTS = (
    f"SELECT source, sk_id_curr, new_app_total_docs FROM {_APPLICATIONS}"
)

COMBINED_EXTERNAL_SCORES = f"""
SELECT source, sk_id_curr, new_app_ext_sources_prod, new_app_ext_sources_weighted
FROM {_APPLICATIONS}"""

RECODED_CREDITS = f"""
SELECT sk_id_bureau, credit_active, credit_currency, cnt_credit_prolong FROM {_RECODED}"""

CLOSED_CREDITS = f"SELECT * FROM {_RECODED} WHERE credit_active = 'Closed'"

CREDIT_DURATIONS_AND_DUES = f"""
SELECT sk_id_bureau, credit_active, new_kredi_suresi, new_odenmesi_gereken_tutar FROM {_CREDITS}"""

EARLY_CLOSURES = f"SELECT sk_id_bureau, credit_active, new_erken_kapama FROM {_CREDITS}"

CREDITS_BY_SIZE = f"""
SELECT sk_id_bureau, sk_id_curr, amt_credit_sum FROM {clean("bureau")}
ORDER BY amt_credit_sum DESC NULLS LAST, sk_id_bureau"""

LARGEST_DEBTS = f"""
SELECT sk_id_bureau, sk_id_curr, amt_credit_sum_debt,
       row_number() OVER (ORDER BY amt_credit_sum_debt DESC NULLS LAST, sk_id_bureau)::INT
           AS debt_rank
FROM {clean("bureau")} QUALIFY debt_rank <= 100"""

PAYMENT_TIMING = f"""
SELECT sk_id_prev, days_instalment, days_entry_payment, new_ins_dpd, new_ins_dbd
FROM {add_columns(clean("installments_payments"), features_sql.PAYMENT_DERIVED)}"""

LATE_LOAN_MONTHS = f"""
SELECT sk_id_prev, months_balance, sk_dpd, {features_sql.LATE_MONTH} AS new_pos_late_payment
FROM pos_cash_balance"""

LOAN_STATUS_INDICATORS = """
SELECT sk_id_prev, months_balance,
       [(status IS NOT DISTINCT FROM known)::INT FOR known IN list_append(statuses, NULL)]
           AS indicators
FROM pos_cash_balance,
     (SELECT list_sort(list_distinct(list(status))) AS statuses FROM pos_cash_balance)"""

ALL_LOAN_MONTHS = """
SELECT 'pos_cash_balance' AS table_name, sk_id_prev, months_balance, sk_dpd FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance', sk_id_prev, months_balance, sk_dpd FROM credit_card_balance"""

CARD_MONTHS_BY_APPLICANT = (
    f"SELECT * EXCLUDE (sk_id_prev) FROM {clean('credit_card_balance')}"
)

CARD_UTILIZATION = f"""
SELECT sk_id_prev, months_balance, new_cc_limit_use, new_cc_limit_use2
FROM {add_columns(clean("credit_card_balance"), features_sql.CARD_DERIVED)}"""
