"""DuckDB reference queries for the feature jobs, run against views of the source tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from riskloom.plans.inputs_sql import (
    APPLICATION_BIGINTS,
    APPLICATION_DOUBLES,
    APPLICATION_INTS,
    CODED,
    ELIGIBLE_APPLICATIONS,
    IS_ELIGIBLE,
    NUMERIC,
    parse_aggregate_spec,
    select_list,
    union_applications_sql,
    clean,
    ieee_divide,
    comma_join,
    to_double,
    aggregate_by_key,
)

APPLICATION_DERIVED = {
    "new_app_age": "round_even(-days_birth / 365, 0)",
    "new_app_age_range": "(days_birth IS NOT NULL)::INT",
    "new_app_years_employed": "-days_employed / 365",
    "new_app_credit_term": ieee_divide("amt_credit", "amt_annuity"),
    "new_app_over_expect_credit": "coalesce(amt_credit > amt_goods_price, false)::INT",
    "new_app_annuity_income_ratio": ieee_divide("amt_annuity", "amt_income_total"),
    "new_app_employed_age_ratio": ieee_divide("days_employed", "days_birth"),
    "new_app_total_docs": " + ".join(
        f"coalesce(flag_document_{n}, 0)::BIGINT" for n in range(2, 22)
    ),
    "new_app_ext_sources_prod": to_double("ext_source_1 * ext_source_2 * ext_source_3"),
    "new_app_ext_sources_weighted": to_double("3 * ext_source_2 + 4 * ext_source_3"),
    "new_app_income_to_employed_ratio": "-"
    + ieee_divide("amt_income_total", "days_employed"),
    "new_app_income_to_birth_ratio": "-"
    + ieee_divide("amt_income_total", "days_birth"),
}

CREDIT_DERIVED = {
    "credit_duration": "days_credit_enddate - days_credit",
    "new_enddate_fark": to_double("days_credit_enddate - days_enddate_fact"),
    "debt_percentage": ieee_divide("amt_credit_sum", "amt_credit_sum_debt"),
    "debt_credit_diff": to_double("amt_credit_sum - amt_credit_sum_debt"),
    "new_kredi_yillik_oran": ieee_divide("amt_credit_sum", "amt_annuity"),
    "new_kredi_suresi": """CASE credit_active WHEN 'Active' THEN days_credit_enddate
                           WHEN 'Closed' THEN days_enddate_fact END - days_credit""",
    "new_odenmesi_gereken_tutar": """CASE WHEN credit_active = 'Closed' THEN 0
        WHEN amt_credit_sum_debt > amt_credit_sum THEN amt_credit_sum_debt END""",
    "new_erken_kapama": """CASE WHEN credit_active = 'Closed'
                           THEN (days_credit_enddate > days_enddate_fact)::INT END""",
}

PREVIOUS_DERIVED = {
    "new_prev_application_credit_diff": to_double("amt_application - amt_credit"),
    "new_prev_application_credit_ratio": ieee_divide("amt_application", "amt_credit"),
    "new_prev_credit_to_annuity_ratio": ieee_divide("amt_credit", "amt_annuity"),
    "new_prev_down_payment_to_credit": ieee_divide("amt_down_payment", "amt_credit"),
    "new_prev_simple_interests": ieee_divide(
        ieee_divide("amt_annuity * cnt_payment", "amt_credit") + " - 1", "cnt_payment"
    ),
    "new_prev_new_1": to_double("amt_down_payment * rate_down_payment"),
    "new_prev_new_2": to_double("amt_down_payment * amt_credit"),
    "new_prev_new_3": to_double("amt_application * amt_goods_price"),
    "new_prev_new_4": to_double("amt_down_payment * amt_application"),
    "new_prev_new_5": to_double("amt_down_payment * amt_annuity"),
}

PAYMENT_DERIVED = {
    "new_ins_payment_perc": ieee_divide("amt_payment", "amt_instalment"),
    "new_ins_payment_diff": to_double("amt_instalment - amt_payment"),
    "new_ins_dpd": """CASE WHEN days_entry_payment > days_instalment
                      THEN days_entry_payment - days_instalment ELSE 0 END""",
    "new_ins_dbd": """CASE WHEN days_instalment > days_entry_payment
                      THEN days_instalment - days_entry_payment ELSE 0 END""",
}

LATE_MONTH = "coalesce(sk_dpd > 0, false)::INT"

CARD_DERIVED = {
    "new_cc_limit_use": ieee_divide("amt_balance", "amt_credit_limit_actual"),
    "new_cc_limit_use2": ieee_divide("amt_credit_limit_actual", "amt_balance"),
    "new_cc_payment_div_min": ieee_divide(
        "amt_payment_current", "amt_inst_min_regularity"
    ),
    "new_cc_late_payment": LATE_MONTH,
    "new_cc_drawing_limit_ratio": ieee_divide(
        "amt_drawings_atm_current", "amt_credit_limit_actual"
    ),
}

# Aggregation specs for each history table, in output column order.
_CREDIT_SPEC = """
    days_credit: min max mean var; days_credit_enddate: min max mean; days_credit_update: mean;
    credit_day_overdue: max mean; amt_credit_max_overdue: mean;
    amt_credit_sum amt_credit_sum_debt: max mean sum; amt_credit_sum_overdue: mean;
    amt_credit_sum_limit: mean sum; amt_annuity: max mean; cnt_credit_prolong: sum mean max;
    months_balance_min: min; months_balance_max: max; months_balance_size: mean sum;
    new_odenmesi_gereken_tutar new_erken_kapama: max mean sum;
    new_kredi_yillik_oran new_enddate_fark new_kredi_suresi: min max mean"""

_PREVIOUS_SPEC = f"""
    amt_annuity amt_application amt_credit amt_down_payment amt_goods_price
    hour_appr_process_start rate_down_payment days_decision: min max mean;
    cnt_payment: mean sum; {" ".join(PREVIOUS_DERIVED)}: min max mean var"""

_POS_SPEC = "months_balance: max mean size; sk_dpd sk_dpd_def: max mean; new_pos_late_payment: mean"

_PAYMENT_SPEC = """
    num_instalment_version: nunique; new_ins_dpd new_ins_dbd: max mean sum;
    new_ins_payment_perc new_ins_payment_diff: max mean sum var; amt_instalment: max mean sum;
    amt_payment: min max mean sum; days_entry_payment: max mean sum"""

_CARD_COLUMNS = f"""
    months_balance amt_balance amt_credit_limit_actual amt_drawings_atm_current amt_drawings_current
    amt_inst_min_regularity amt_payment_current cnt_drawings_current sk_dpd sk_dpd_def
    {" ".join(CARD_DERIVED)}"""

HISTORY_FAMILIES = {
    **{
        name: parse_aggregate_spec(f"{name}_", _CREDIT_SPEC)
        for name in ("buro", "active", "closed")
    },
    **{
        name: parse_aggregate_spec(f"{name}_", _PREVIOUS_SPEC)
        for name in ("prev", "approved", "refused")
    },
    "pos": parse_aggregate_spec("pos_", _POS_SPEC) | {"pos_count": "count(*)"},
    "instal": parse_aggregate_spec("instal_", _PAYMENT_SPEC)
    | {"instal_count": "count(*)"},
    "cc": parse_aggregate_spec("cc_", f"{_CARD_COLUMNS}: min max mean sum var")
    | {"cc_count": "count(*)"},
}
FAMILIES = {
    "app": [*CODED, *NUMERIC, *APPLICATION_INTS, *APPLICATION_DERIVED],
    **HISTORY_FAMILIES,
}
MEASURES = [name for names in FAMILIES.values() for name in names]

HEADLINE_FEATURES = """
    buro_days_credit_mean, buro_months_balance_size_sum, active_amt_credit_sum_debt_sum,
    closed_new_erken_kapama_mean, prev_amt_credit_mean, approved_cnt_payment_sum,
    refused_days_decision_max, pos_sk_dpd_max, pos_count, instal_new_ins_dpd_mean,
    instal_amt_payment_sum, instal_count, cc_new_cc_limit_use_max, cc_count"""


def add_columns(relation: str, columns: Mapping[str, str]) -> str:
    """Build a subquery that appends the given columns to a relation."""
    return f"(SELECT *, {select_list(columns)} FROM {relation})"


def select_family_arrays(families: Iterable[str]) -> str:
    """Build a select list with one array column per feature family."""
    return comma_join(
        f"[{comma_join(FAMILIES[name])}]::DOUBLE[] AS {name}" for name in families
    )


def detailed_applications(relation: str) -> str:
    """Replace the ``days_employed`` sentinel with NULL and add the derived application columns."""
    cleaned = f"(SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM {relation})"
    return add_columns(cleaned, APPLICATION_DERIVED)


def application_block(train: str, test: str) -> str:
    """Select eligible applications with their row index, category codes and derived columns."""
    first_positions = {
        f"first_{name}": f"min(place) OVER (PARTITION BY {name})" for name in CODED
    }
    code_exprs = {
        name: f"""if({name} IS NULL, -1,
                     dense_rank() OVER (ORDER BY {name} IS NULL, first_{name}) - 1)::INT"""
        for name in CODED
    }
    indexed = f"""(SELECT *, row_number() OVER (ORDER BY source DESC, sk_id_curr) AS place,
                         row_number() OVER (PARTITION BY source ORDER BY sk_id_curr) - 1 AS "index"
                  FROM {union_applications_sql(train, test)} QUALIFY {IS_ELIGIBLE})"""
    return detailed_applications(
        f"(SELECT * REPLACE ({select_list(code_exprs)}) FROM {add_columns(indexed, first_positions)})"
    )


def recoded_credits(credits: str) -> str:
    """Select bureau credits with rare values merged into broader categories."""
    return f"""(SELECT * REPLACE (
        if(credit_active IN ('Sold', 'Bad debt'), 'Closed', credit_active) AS credit_active,
        if(credit_currency SIMILAR TO 'currency [234]', 'currency others', credit_currency)
            AS credit_currency,
        if(cnt_credit_prolong BETWEEN 2 AND 9, 1, cnt_credit_prolong) AS cnt_credit_prolong)
        FROM {credits})"""


def detailed_credits(credits: str, balances: str) -> str:
    """Join recoded credits to their monthly balance summary and add the derived columns."""
    balance_summary = f"""(SELECT sk_id_bureau, min(months_balance) AS months_balance_min,
                         max(months_balance) AS months_balance_max, count(*) AS months_balance_size
                  FROM {balances} GROUP BY 1)"""
    return add_columns(
        f"{recoded_credits(credits)} LEFT JOIN {balance_summary} USING (sk_id_bureau)",
        CREDIT_DERIVED,
    )


def _aggregate_by_segment(
    relation: str, overall_family: str, status_col: str, segments: Iterable[str]
) -> str:
    """Left-join overall aggregates to per-status ones; each segment names a feature family."""
    joins = [
        f"""LEFT JOIN {aggregate_by_key(relation, FAMILIES[name], f"{status_col} = '{name.title()}'")}
            USING (sk_id_curr)"""
        for name in segments
    ]
    return f"(SELECT * FROM {aggregate_by_key(relation, FAMILIES[overall_family])} {' '.join(joins)})"


def bureau_block(credits: str, balances: str) -> str:
    """Build a subquery that aggregates bureau credits by applicant."""
    return _aggregate_by_segment(
        detailed_credits(credits, balances),
        "buro",
        "credit_active",
        ["active", "closed"],
    )


def _previous_block(relation: str) -> str:
    return _aggregate_by_segment(
        add_columns(relation, PREVIOUS_DERIVED),
        "prev",
        "name_contract_status",
        ["approved", "refused"],
    )


def _pos_block(relation: str) -> str:
    return aggregate_by_key(
        add_columns(relation, {"new_pos_late_payment": LATE_MONTH}), FAMILIES["pos"]
    )


def _payment_block(relation: str) -> str:
    return aggregate_by_key(add_columns(relation, PAYMENT_DERIVED), FAMILIES["instal"])


def _card_block(relation: str) -> str:
    return aggregate_by_key(add_columns(relation, CARD_DERIVED), FAMILIES["cc"])


def _wide_table(table_sql: Callable[[str], str]) -> str:
    return f"""(SELECT *
        FROM {application_block(table_sql("application_train"), table_sql("application_test"))}
        LEFT JOIN {bureau_block(table_sql("bureau"), table_sql("bureau_balance"))} USING (sk_id_curr)
        LEFT JOIN {_previous_block(table_sql("previous_application"))} USING (sk_id_curr)
        LEFT JOIN {_pos_block(table_sql("pos_cash_balance"))} USING (sk_id_curr)
        LEFT JOIN {_payment_block(table_sql("installments_payments"))} USING (sk_id_curr)
        LEFT JOIN {_card_block(table_sql("credit_card_balance"))} USING (sk_id_curr))"""


def _first_rows(table: str) -> str:
    return f"(SELECT * FROM {clean(table)} ORDER BY ALL NULLS LAST LIMIT 10000)"


WIDE_TABLE = _wide_table(clean)

APPLICATION_VALUES = f"""{comma_join(APPLICATION_BIGINTS)},
    [{comma_join(APPLICATION_DOUBLES)}] AS double_values, [{comma_join(APPLICATION_INTS)}] AS int_values"""

APPLICATION_FEATURES = f"""
SELECT source, sk_id_curr, "index", target, {comma_join(CODED)}, {APPLICATION_VALUES},
       {comma_join(APPLICATION_DERIVED)}
FROM {application_block(clean("application_train"), clean("application_test"))}"""

BUREAU_FEATURES = f"""
SELECT sk_id_curr, {select_family_arrays(["buro", "active", "closed"])}
FROM {bureau_block(clean("bureau"), "bureau_balance")}"""

PREVIOUS_APPLICATION_FEATURES = f"""
SELECT sk_id_curr, {select_family_arrays(["prev", "approved", "refused"])}
FROM {_previous_block(clean("previous_application"))}"""

POS_CASH_FEATURES = f"SELECT * FROM {_pos_block('pos_cash_balance')}"

INSTALLMENT_FEATURES = f"SELECT * FROM {_payment_block(clean('installments_payments'))}"

_CARD_ARRAYS = {
    f"cc_{name}": f"[{comma_join(parse_aggregate_spec('cc_', f'{name}: min max mean sum var'))}]"
    for name in _CARD_COLUMNS.split()
}

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr, {select_list(_CARD_ARRAYS)}, cc_count
FROM {_card_block(clean("credit_card_balance"))}"""

FEATURE_TABLE = f"""
SELECT source, sk_id_curr, "index", target, {select_family_arrays(FAMILIES)} FROM {WIDE_TABLE}"""

DEBUG_FEATURE_TABLE = f"""
SELECT source, sk_id_curr, "index", target, code_gender, new_app_credit_term, {HEADLINE_FEATURES}
FROM {_wide_table(_first_rows)}"""

BUREAU_CREDIT_DETAILS = f"""
SELECT sk_id_bureau, sk_id_curr, credit_active, credit_currency, cnt_credit_prolong,
       {comma_join(CREDIT_DERIVED)}, months_balance_min, months_balance_max, months_balance_size
FROM {detailed_credits(clean("bureau"), "bureau_balance")}"""

PREVIOUS_APPLICATION_DETAILS = f"""
SELECT sk_id_prev, sk_id_curr,
       nullif(days_first_drawing, 365243) AS days_first_drawing,
       nullif(days_first_due, 365243) AS days_first_due,
       nullif(days_last_due_1st_version, 365243) AS days_last_due_1st_version,
       nullif(days_last_due, 365243) AS days_last_due,
       nullif(days_termination, 365243) AS days_termination,
       {select_list(PREVIOUS_DERIVED)}
FROM {clean("previous_application")}"""

INSTALLMENT_PAYMENT_DETAILS = f"""
SELECT sk_id_prev, sk_id_curr, num_instalment_version, num_instalment_number,
       {select_list(PAYMENT_DERIVED)}
FROM {clean("installments_payments")}"""

APPLICANT_PAYMENT_BEHAVIOUR = f"""
SELECT source, sk_id_curr, target, instal_count, instal_new_ins_dpd_max, instal_new_ins_dpd_mean,
       instal_new_ins_payment_perc_mean, instal_new_ins_payment_diff_sum
FROM {ELIGIBLE_APPLICATIONS} LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)"""
