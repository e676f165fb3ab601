"""Declared schemas of the lender's tables.

``days_*`` and ``months_balance`` are offsets from the current application date; negative values
are in the past. ``amt_*`` columns are monetary amounts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

APPLICANT_KEY = "sk_id_curr"
BUREAU_CREDIT_KEY = "sk_id_bureau"
PREVIOUS_LOAN_KEY = "sk_id_prev"
LABEL = "target"

# Sentinel value for an unknown date in the day offset columns.
UNKNOWN_DAY = 365243

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()


def _schema(*groups: tuple[DataType, str]) -> StructType:
    """Build a schema from (data type, space-separated column names) pairs."""
    return StructType(
        [StructField(name, dtype) for dtype, names in groups for name in names.split()]
    )


def declared_columns(schema: StructType, type_name: str) -> list[str]:
    """Return the names of the columns with the given SQL type, in schema order."""
    return [
        field.name for field in schema if field.dataType.simpleString() == type_name
    ]


APPLICATION_TRAIN = _schema(
    (_BIGINT, "sk_id_curr"),
    (_INT, "target"),
    (
        _STRING,
        "name_contract_type code_gender flag_own_car flag_own_realty name_income_type",
    ),
    (
        _STRING,
        "name_education_type name_family_status occupation_type organization_type",
    ),
    (_STRING, "weekday_appr_process_start sales_channel"),
    (_STRING, "fondkapremont_mode wallsmaterial_mode emergencystate_mode"),
    (_BIGINT, "cnt_children days_birth days_employed"),
    (_DOUBLE, "amt_income_total amt_credit amt_annuity amt_goods_price own_car_age"),
    (_DOUBLE, "ext_source_1 ext_source_2 ext_source_3"),
    (_DOUBLE, "commonarea_avg landarea_avg elevators_mode years_build_medi"),
    (_INT, "hour_appr_process_start region_rating_client def_30_cnt_social_circle"),
    (
        _INT,
        " ".join(
            f"amt_req_credit_bureau_{period}"
            for period in ("hour", "day", "week", "mon")
        ),
    ),
    (_INT, "flag_mobil flag_emp_phone flag_phone flag_email"),
    (_INT, "reg_region_not_live_region reg_city_not_work_city"),
    (_INT, " ".join(f"flag_document_{document}" for document in range(2, 22))),
)

APPLICATION_TEST = StructType(
    [field for field in APPLICATION_TRAIN if field.name != LABEL]
)

BUREAU = _schema(
    (_BIGINT, "sk_id_bureau sk_id_curr"),
    (_STRING, "credit_active credit_currency credit_type"),
    (_BIGINT, "days_credit"),
    (_DOUBLE, "days_credit_enddate days_enddate_fact"),
    (_BIGINT, "days_credit_update credit_day_overdue cnt_credit_prolong"),
    (
        _DOUBLE,
        "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit amt_credit_sum_overdue",
    ),
    (_DOUBLE, "amt_credit_max_overdue amt_annuity"),
)

BUREAU_UPDATES = StructType([StructField("update_id", _BIGINT), *BUREAU])

BUREAU_BALANCE = _schema((_BIGINT, "sk_id_bureau months_balance"), (_STRING, "status"))

PREVIOUS_APPLICATION = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr"),
    (_STRING, "name_contract_type name_contract_status code_reject_reason"),
    (_STRING, "name_goods_category channel_type"),
    (
        _DOUBLE,
        "amt_application amt_credit amt_annuity amt_down_payment amt_goods_price",
    ),
    (_DOUBLE, "rate_down_payment cnt_payment"),
    (_BIGINT, "hour_appr_process_start days_decision"),
    (
        _DOUBLE,
        "days_first_drawing days_first_due days_last_due_1st_version days_last_due",
    ),
    (_DOUBLE, "days_termination"),
)

POS_CASH_BALANCE = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr months_balance"),
    (_DOUBLE, "cnt_instalment cnt_instalment_future"),
    (_STRING, "status"),
    (_BIGINT, "sk_dpd sk_dpd_def"),
)

INSTALLMENTS_PAYMENTS = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr num_instalment_version num_instalment_number"),
    (_DOUBLE, "days_instalment days_entry_payment amt_instalment amt_payment"),
)

CREDIT_CARD_BALANCE = _schema(
    (_BIGINT, "sk_id_prev sk_id_curr months_balance"),
    (
        _DOUBLE,
        "amt_balance amt_credit_limit_actual amt_drawings_atm_current amt_drawings_current",
    ),
    (_DOUBLE, "amt_inst_min_regularity amt_payment_current"),
    (_BIGINT, "cnt_drawings_current"),
    (_STRING, "status"),
    (_BIGINT, "sk_dpd sk_dpd_def"),
)

CSV_LINES = _schema(
    (_STRING, "file_name"), (_BIGINT, "line_no"), (_STRING, "feed line_text")
)

SCHEMAS = {
    "application_train": APPLICATION_TRAIN,
    "application_test": APPLICATION_TEST,
    "bureau": BUREAU,
    "bureau_balance": BUREAU_BALANCE,
    "previous_application": PREVIOUS_APPLICATION,
    "pos_cash_balance": POS_CASH_BALANCE,
    "installments_payments": INSTALLMENTS_PAYMENTS,
    "credit_card_balance": CREDIT_CARD_BALANCE,
    "bureau_updates": BUREAU_UPDATES,
    "csv_lines": CSV_LINES,
}

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
SOURCE_TABLES = APPLICATION_TABLES + HISTORY_TABLES
CATEGORICAL_HISTORY_TABLES = tuple(
    name for name in HISTORY_TABLES if declared_columns(SCHEMAS[name], "string")
)

# Expected schema for each CSV feed.
FEED_SCHEMAS = {"application": APPLICATION_TRAIN, "payment": INSTALLMENTS_PAYMENTS}
