"""Credit card features: min, max, mean, sum and variance of the monthly balance columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.features.block import Block, level_features
from riskloom.features.pos_cash import LATE_MONTH
from riskloom.functions.scalar import ratio
from riskloom.operators.columns import numeric_columns, with_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import (
    build_level_aggregates,
    roll_up,
    build_spec_aggregates,
)
from riskloom.sources.schemas import APPLICANT_KEY, PREVIOUS_LOAN_KEY

PREFIX = "cc"
ROW_COUNT = "cc_count"
AGG_FUNCTIONS = ("min", "max", "mean", "sum", "var")

DERIVED = {
    "new_cc_limit_use": ratio("amt_balance", "amt_credit_limit_actual"),
    "new_cc_limit_use2": ratio("amt_credit_limit_actual", "amt_balance"),
    "new_cc_payment_div_min": ratio("amt_payment_current", "amt_inst_min_regularity"),
    "new_cc_late_payment": LATE_MONTH,
    "new_cc_drawing_limit_ratio": ratio(
        "amt_drawings_atm_current", "amt_credit_limit_actual"
    ),
}


def enrich_card_months(balances: DataFrame) -> DataFrame:
    """Add credit utilization, payment ratio and late-payment columns to monthly card balances."""
    return with_columns(balances, DERIVED)


def get_measure_columns(balances: DataFrame) -> list[str]:
    """Return all raw and derived numeric columns except ids, including undeclared columns."""
    return [
        *numeric_columns(balances, exclude=[APPLICANT_KEY, PREVIOUS_LOAN_KEY]),
        *DERIVED,
    ]


def build_credit_card_block(
    balances: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> Block:
    """Aggregate monthly card balances per applicant. ``cc_count`` counts months, not cards."""
    spec = dict.fromkeys(get_measure_columns(balances), AGG_FUNCTIONS)
    measures = build_spec_aggregates(spec, PREFIX) | {ROW_COUNT: "count(1)"}
    status_aggregates = build_level_aggregates(vocabulary, PREFIX, AGG_FUNCTIONS)
    return Block(
        "credit_card_features",
        roll_up(
            enrich_card_months(balances), APPLICANT_KEY, measures, status_aggregates
        ),
        {PREFIX: measures},
        level_features("credit_card_balance", vocabulary, PREFIX, AGG_FUNCTIONS),
    )
