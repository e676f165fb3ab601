"""DuckDB reference queries for the default rate reports."""

from __future__ import annotations

from riskloom.plans.features_sql import PAYMENT_DERIVED
from riskloom.plans.inputs_sql import (
    AGE_BAND,
    APPLICATIONS,
    clean,
    unpivot_sql,
    union_all_sql,
)
from riskloom.sources.schemas import (
    CATEGORICAL_HISTORY_TABLES,
    HISTORY_TABLES,
    SCHEMAS,
    declared_columns,
)


def _with_applicant_id(table: str) -> str:
    if table != "bureau_balance":
        return table
    return "(SELECT sk_id_curr, status FROM bureau_balance JOIN bureau USING (sk_id_bureau))"


def _state(table: str, late_condition: str) -> str:
    return f"""CASE
        WHEN sk_id_curr IN (SELECT sk_id_curr FROM {clean(table)} WHERE {late_condition}) THEN 'late'
        WHEN sk_id_curr IN (SELECT sk_id_curr FROM {table}) THEN 'on_time' ELSE 'none' END"""


def _category_rates(table: str) -> str:
    string_cols = declared_columns(SCHEMAS[table], "string")
    unpivoted = unpivot_sql(
        _with_applicant_id(table), string_cols, "VARCHAR", "sk_id_curr", "category"
    )
    return f"""
SELECT '{table}' AS table_name, column_name, category,
       count(*) AS applicants, avg(target) AS target_mean
FROM (SELECT DISTINCT * FROM {unpivoted} WHERE category IS NOT NULL)
JOIN application_train USING (sk_id_curr) GROUP BY ALL"""


def _coverage(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name,
       CASE target WHEN 0 THEN 'repaid' WHEN 1 THEN 'defaulted' ELSE 'unlabelled' END AS cohort,
       count(*) AS applications, count(n) AS covered, count(n) / count(*) AS coverage,
       avg(n) AS mean_rows, median(n)::DOUBLE AS median_rows, max(n) AS max_rows
FROM {APPLICATIONS}
LEFT JOIN (SELECT sk_id_curr, count(*) AS n FROM {_with_applicant_id(table)} GROUP BY 1)
    USING (sk_id_curr)
GROUP BY ALL"""


DEFAULT_RATE_BY_AGE_BAND = f"""
SELECT {AGE_BAND} AS age_band, count(*) AS frequency, sum(target)::BIGINT AS defaults,
       100 * count(*) / (SELECT count(*) FROM application_train) AS ratio,
       avg(target) AS target_mean
FROM application_train GROUP BY 1"""

DEFAULT_RATE_BY_LATE_HISTORY = f"""
SELECT installments_state, pos_state, card_state, count(*) AS frequency, avg(target) AS target_mean
FROM (SELECT {_state("installments_payments", "days_entry_payment > days_instalment")}
                 AS installments_state,
             {_state("pos_cash_balance", "sk_dpd > 0")} AS pos_state,
             {_state("credit_card_balance", "sk_dpd > 0")} AS card_state, target
      FROM application_train)
GROUP BY ALL"""

DEFAULT_RATE_BY_HISTORY_CATEGORY = union_all_sql(
    map(_category_rates, CATEGORICAL_HISTORY_TABLES)
)

HISTORY_COVERAGE_BY_TARGET = union_all_sql(map(_coverage, HISTORY_TABLES))

SLOWEST_PAYERS_HISTORY = f"""
WITH payments AS (
    SELECT *, {PAYMENT_DERIVED["new_ins_dpd"]} AS days_late FROM {clean("installments_payments")}
), payers AS (
    SELECT row_number() OVER (ORDER BY avg(days_late) DESC, sk_id_curr)::INT AS payer_rank,
           sk_id_curr, avg(days_late) AS mean_days_late
    FROM payments WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
)
SELECT payers.*, sk_id_prev, num_instalment_number, days_late
FROM payers JOIN payments USING (sk_id_curr) WHERE payer_rank <= 100"""
