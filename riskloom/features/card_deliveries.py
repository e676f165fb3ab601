"""Incrementally merge deliveries of monthly card balances into the stored card features.

The stored table is the credit card block plus a value count for each aggregated column. That state
is enough to merge new months exactly, including variances, without rereading earlier months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.features.credit_card import (
    AGG_FUNCTIONS,
    PREFIX,
    ROW_COUNT,
    enrich_card_months,
    build_credit_card_block,
    get_measure_columns,
)
from riskloom.functions.aggregates import indicator_aggregate, merge_aggregates
from riskloom.functions.sql import quote
from riskloom.operators.columns import project, string_columns, with_columns
from riskloom.operators.encoding import Vocabulary, fit_vocabulary
from riskloom.operators.rollup import (
    feature_name,
    build_level_aggregates,
    roll_up,
    build_spec_aggregates,
)
from riskloom.runtime import checkpoint_frame
from riskloom.sources.schemas import APPLICANT_KEY
from riskloom.sources.store import StoredTable

_STATE_AGGREGATES = (*AGG_FUNCTIONS, "count")


def merge_card_delivery(
    features: StoredTable, balances: DataFrame, delivery: str
) -> DataFrame:
    """Merge a named delivery into the stored features and return them; skip it if already merged."""
    metadata = features.notes()
    merged_deliveries = metadata.get("deliveries", [])
    if delivery in merged_deliveries:
        return features.read()

    stored_vocab = Vocabulary.from_json(metadata.get("levels", []))
    batch_vocab = fit_vocabulary(balances, string_columns(balances), missing_level=True)
    vocabulary = stored_vocab.extended_by(batch_vocab)
    columns = get_measure_columns(balances)
    state_df = roll_up(
        enrich_card_months(balances),
        APPLICANT_KEY,
        build_spec_aggregates(dict.fromkeys(columns, _STATE_AGGREGATES), PREFIX),
        {ROW_COUNT: "count(1)"},
        build_level_aggregates(vocabulary, PREFIX, AGG_FUNCTIONS),
    )
    if merged_deliveries:
        if len(vocabulary) > len(stored_vocab):
            new_level_counts = dict.fromkeys(
                vocabulary.names[len(stored_vocab) :], "0L"
            )
            backfilled_df = with_columns(
                features.read(), _level_aggregates(new_level_counts, ROW_COUNT)
            )
            features.replace(
                backfilled_df,
                metadata | {"levels": vocabulary.to_json()},
                APPLICANT_KEY,
            )
        applicants_df = checkpoint_frame(balances.select(APPLICANT_KEY).distinct())
        stored_df = features.snapshot().rows_of(applicants_df)
        state_df = _merge_aggregate_state(stored_df, state_df, columns, vocabulary)
    metadata = {
        "deliveries": [*merged_deliveries, delivery],
        "levels": vocabulary.to_json(),
    }
    layout = build_credit_card_block(balances, vocabulary).layout()
    features.upsert(state_df, [APPLICANT_KEY], notes=layout | metadata)
    return features.read()


def _level_aggregates(level_counts: dict[str, str], total: str) -> dict[str, str]:
    return {
        feature_name(PREFIX, level, function): indicator_aggregate(
            function, count, total
        )
        for level, count in level_counts.items()
        for function in AGG_FUNCTIONS
    }


def _merge_aggregate_state(
    stored_df: DataFrame,
    batch_df: DataFrame,
    columns: Sequence[str],
    vocabulary: Vocabulary,
) -> DataFrame:
    """Merge the stored and incoming aggregate state for the applicants in ``batch_df``."""

    def get_state_columns(alias: str, column: str) -> dict[str, str]:
        return {
            function: f"{alias}.{quote(feature_name(PREFIX, column, function))}"
            for function in _STATE_AGGREGATES
        }

    def sum_counts(name: str) -> str:
        return f"coalesce(earlier.{quote(name)}, 0) + later.{quote(name)}"

    exprs = {}
    for column in columns:
        merged = merge_aggregates(
            get_state_columns("earlier", column), get_state_columns("later", column)
        )
        exprs |= {
            feature_name(PREFIX, column, function): merged[function]
            for function in _STATE_AGGREGATES
        }
    exprs[ROW_COUNT] = sum_counts(ROW_COUNT)
    level_counts = {
        level: sum_counts(feature_name(PREFIX, level, "sum"))
        for level in vocabulary.names
    }
    exprs |= _level_aggregates(level_counts, sum_counts(ROW_COUNT))
    joined_df = batch_df.alias("later").join(
        stored_df.alias("earlier"), APPLICANT_KEY, "left"
    )
    return project(joined_df, [APPLICANT_KEY], exprs)
