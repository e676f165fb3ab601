"""Point-of-sale and cash loan features, computed from monthly balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.features.block import Block, level_features
from riskloom.functions.scalar import exceeds
from riskloom.operators.columns import with_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.rollup import (
    build_level_aggregates,
    roll_up,
    build_spec_aggregates,
)
from riskloom.sources.schemas import APPLICANT_KEY

# 1 if the month has any days past due, otherwise 0 (including when ``sk_dpd`` is NULL).
LATE_MONTH = exceeds("sk_dpd", "0")

DERIVED = {"new_pos_late_payment": LATE_MONTH}

# Per-applicant aggregates of monthly loan balances, in output order.
SPEC = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
    "new_pos_late_payment": ("mean",),
}


def build_pos_cash_block(
    balances: DataFrame, vocabulary: Vocabulary = Vocabulary()
) -> Block:
    """Aggregate recency, days past due and the share of late months per applicant."""
    measures = build_spec_aggregates(SPEC, "pos") | {"pos_count": "count(1)"}
    shares = build_level_aggregates(vocabulary, "pos")
    return Block(
        "pos_cash_features",
        roll_up(with_columns(balances, DERIVED), APPLICANT_KEY, measures, shares),
        {"pos": measures},
        level_features("pos_cash_balance", vocabulary, "pos", ["mean"]),
    )
