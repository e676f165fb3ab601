"""Installment features: timeliness and completeness of each applicant's payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.features.block import Block, level_features
from riskloom.functions.scalar import clip_at_zero, difference, ratio
from riskloom.operators.columns import with_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import (
    build_level_aggregates,
    roll_up,
    build_spec_aggregates,
)
from riskloom.sources.schemas import APPLICANT_KEY

# A missed payment has a NULL payment day, so it counts as neither late nor early.
DAYS_LATE = clip_at_zero(difference("days_entry_payment", "days_instalment"))
DAYS_EARLY = clip_at_zero(difference("days_instalment", "days_entry_payment"))

DERIVED = {
    "new_ins_payment_perc": ratio("amt_payment", "amt_instalment"),
    "new_ins_payment_diff": difference("amt_instalment", "amt_payment"),
    "new_ins_dpd": DAYS_LATE,
    "new_ins_dbd": DAYS_EARLY,
}

# Per-applicant aggregates of payments, in output order.
SPEC = {
    "num_instalment_version": ("nunique",),
    "new_ins_dpd": ("max", "mean", "sum"),
    "new_ins_dbd": ("max", "mean", "sum"),
    "new_ins_payment_perc": ("max", "mean", "sum", "var"),
    "new_ins_payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}

MEASURES = build_spec_aggregates(SPEC, "instal") | {
    # Plan versions have low cardinality per applicant, so the set stays small. Unlike
    # COUNT(DISTINCT), collect_set needs no extra shuffle and also works in streaming queries.
    "instal_num_instalment_version_nunique": "bigint(size(collect_set(num_instalment_version)))",
    "instal_count": "count(1)",
}


def enrich_payments(payments: DataFrame) -> DataFrame:
    """Add the paid fraction, shortfall, days late and days early to each made or missed payment."""
    return with_columns(payments, DERIVED)


def build_installment_block(
    payments: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> Block:
    """Aggregate payments per applicant. Each part of a split payment is counted separately."""
    shares = build_level_aggregates(vocabulary, "instal")
    return Block(
        "installment_features",
        roll_up(enrich_payments(payments), APPLICANT_KEY, MEASURES, shares),
        {"instal": MEASURES},
        level_features("installments_payments", vocabulary, "instal", ["mean"]),
    )
