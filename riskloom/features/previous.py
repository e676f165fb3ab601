"""Features from previous applications at this lender."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.features.block import Block, level_features
from riskloom.functions.scalar import difference, product, ratio, sentinel_to_null
from riskloom.operators.columns import with_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import (
    build_level_aggregates,
    roll_up,
    build_spec_aggregates,
)
from riskloom.operators.rows import equals
from riskloom.sources.schemas import APPLICANT_KEY, UNKNOWN_DAY

# Day-offset columns that may contain the ``UNKNOWN_DAY`` sentinel.
SCHEDULE_DAYS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Row filter for each feature family.
SEGMENTS = {
    "prev": None,
    "approved": equals("name_contract_status", "Approved"),
    "refused": equals("name_contract_status", "Refused"),
}

_REPAYMENT_TO_CREDIT_RATIO = ratio(product("amt_annuity", "cnt_payment"), "amt_credit")

DERIVED = {
    "new_prev_application_credit_diff": difference("amt_application", "amt_credit"),
    "new_prev_application_credit_ratio": ratio("amt_application", "amt_credit"),
    "new_prev_credit_to_annuity_ratio": ratio("amt_credit", "amt_annuity"),
    "new_prev_down_payment_to_credit": ratio("amt_down_payment", "amt_credit"),
    "new_prev_simple_interests": ratio(
        difference(_REPAYMENT_TO_CREDIT_RATIO, "1"), "cnt_payment"
    ),
    "new_prev_new_1": product("amt_down_payment", "rate_down_payment"),
    "new_prev_new_2": product("amt_down_payment", "amt_credit"),
    "new_prev_new_3": product("amt_application", "amt_goods_price"),
    "new_prev_new_4": product("amt_down_payment", "amt_application"),
    "new_prev_new_5": product("amt_down_payment", "amt_annuity"),
}

# Per-applicant aggregates of previous applications, in output order.
SPEC = {
    **dict.fromkeys(
        (
            "amt_annuity",
            "amt_application",
            "amt_credit",
            "amt_down_payment",
            "amt_goods_price",
            "hour_appr_process_start",
            "rate_down_payment",
            "days_decision",
        ),
        ("min", "max", "mean"),
    ),
    "cnt_payment": ("mean", "sum"),
    **dict.fromkeys(DERIVED, ("min", "max", "mean", "var")),
}


def enrich_previous_applications(applications: DataFrame) -> DataFrame:
    """Replace unknown-day sentinels with NULL and add the derived columns."""
    cleaned_day_exprs = {
        name: sentinel_to_null(name, UNKNOWN_DAY) for name in SCHEDULE_DAYS
    }
    return with_columns(applications, cleaned_day_exprs | DERIVED)


def build_previous_block(
    applications: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> Block:
    """Aggregate previous applications per applicant: overall, approved and refused."""
    families = {
        name: build_spec_aggregates(SPEC, name, condition)
        for name, condition in SEGMENTS.items()
    }
    shares = build_level_aggregates(vocabulary, "prev")
    return Block(
        "previous_application_features",
        roll_up(
            enrich_previous_applications(applications),
            APPLICANT_KEY,
            *families.values(),
            shares,
        ),
        families,
        level_features("previous_application", vocabulary, "prev", ["mean"]),
    )
