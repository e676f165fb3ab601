"""Bureau features: credits at other lenders and their monthly balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskloom.features.block import Block, level_features
from riskloom.functions.scalar import difference, first_match, number, ratio, recode
from riskloom.operators.columns import with_columns
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.joins import star_join
from riskloom.operators.rollup import (
    build_level_aggregates,
    roll_up,
    build_spec_aggregates,
)
from riskloom.operators.rows import equals
from riskloom.sources.schemas import APPLICANT_KEY, BUREAU_CREDIT_KEY

BLOCK = "bureau_features"

# Maps each column to (rare values, replacement value).
RECODES = {
    "credit_active": (("Bad debt", "Sold"), "Closed"),
    "credit_currency": (("currency 2", "currency 3", "currency 4"), "currency others"),
    "cnt_credit_prolong": (range(2, 10), 1),
}

ACTIVE = equals("credit_active", "Active")
CLOSED = equals("credit_active", "Closed")

# Row filter for each feature family.
SEGMENTS = {"buro": None, "active": ACTIVE, "closed": CLOSED}

# Per-credit aggregates of the monthly balances.
MONTH_SUMMARY = {
    "months_balance_min": "min(months_balance)",
    "months_balance_max": "max(months_balance)",
    "months_balance_size": "count(1)",
}

# Per-applicant aggregates of credits, in output order.
CREDIT_SPEC = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum", "mean", "max"),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
    "new_odenmesi_gereken_tutar": ("max", "mean", "sum"),
    "new_erken_kapama": ("max", "mean", "sum"),
    "new_kredi_yillik_oran": ("min", "max", "mean"),
    "new_enddate_fark": ("min", "max", "mean"),
    "new_kredi_suresi": ("min", "max", "mean"),
}

FEATURE_FAMILIES = {
    name: build_spec_aggregates(CREDIT_SPEC, name, condition)
    for name, condition in SEGMENTS.items()
}

_PLANNED_DURATION = difference("days_credit_enddate", "days_credit")
_ACTUAL_DURATION = difference("days_enddate_fact", "days_credit")
_DURATION = first_match([(ACTIVE, _PLANNED_DURATION), (CLOSED, _ACTUAL_DURATION)])
_DAYS_CLOSED_EARLY = difference("days_credit_enddate", "days_enddate_fact")
_ENDED_BEFORE_PLAN = f"{number('days_enddate_fact')} < {number('days_credit_enddate')}"
_CLOSED_EARLY = first_match([(CLOSED, f"int({_ENDED_BEFORE_PLAN})")])
_DEBT_EXCEEDS_CREDIT = f"{number('amt_credit_sum_debt')} > {number('amt_credit_sum')}"
_AMOUNT_DUE = first_match(
    [(CLOSED, "0D"), (_DEBT_EXCEEDS_CREDIT, "amt_credit_sum_debt")]
)
_CREDIT_TO_ANNUITY = ratio("amt_credit_sum", "amt_annuity")

# Existing models and reports depend on the ``new_`` names, some of which are Turkish.
DERIVED = {
    "credit_duration": _PLANNED_DURATION,
    "new_enddate_fark": _DAYS_CLOSED_EARLY,
    "debt_percentage": ratio("amt_credit_sum", "amt_credit_sum_debt"),
    "debt_credit_diff": difference("amt_credit_sum", "amt_credit_sum_debt"),
    "new_kredi_yillik_oran": _CREDIT_TO_ANNUITY,
    "new_kredi_suresi": _DURATION,
    "new_odenmesi_gereken_tutar": _AMOUNT_DUE,
    "new_erken_kapama": _CLOSED_EARLY,
}


def recode_rare_values(credits: DataFrame) -> DataFrame:
    """Collapse rare statuses, currencies and extension counts according to ``RECODES``."""
    return with_columns(
        credits, {name: recode(name, *rule) for name, rule in RECODES.items()}
    )


def enrich_credits(
    credits: DataFrame, balances: DataFrame, statuses: Vocabulary = Vocabulary()
) -> DataFrame:
    """Recode credits, join their monthly balance aggregates and add the derived columns."""
    balance_summary_df = roll_up(
        balances, BUREAU_CREDIT_KEY, MONTH_SUMMARY, build_level_aggregates(statuses)
    )
    return with_columns(
        star_join(recode_rare_values(credits), [balance_summary_df], BUREAU_CREDIT_KEY),
        DERIVED,
    )


def status_share_columns(statuses: Vocabulary) -> dict[str, str]:
    """Return expressions averaging per-credit status shares, so all credits have equal weight."""
    return build_spec_aggregates(
        dict.fromkeys(build_level_aggregates(statuses), ("mean",)), "buro"
    )


def build_bureau_block(
    credits: DataFrame,
    balances: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    statuses: Vocabulary = Vocabulary(),
) -> Block:
    """Aggregate balances per credit, then credits per applicant: overall, active and closed."""
    shares = build_level_aggregates(vocabulary, "buro") | status_share_columns(statuses)
    enriched_df = enrich_credits(credits, balances, statuses)
    return Block(
        BLOCK,
        roll_up(enriched_df, APPLICANT_KEY, *FEATURE_FAMILIES.values(), shares),
        FEATURE_FAMILIES,
        level_features("bureau", vocabulary, "buro", ["mean"])
        | level_features("bureau_balance", statuses, "buro", ["mean_mean"]),
    )
