"""Tests for scoring with the best saved tuning result and the settings such a run accepts."""

from __future__ import annotations

import pytest
from riskloom.features.encoding import get_history_categoricals
from riskloom.features.settings import FeatureSettings
from riskloom.sources.tables import read_tables


def test_missing_level_can_be_overridden_per_block(spark, sample_dir):
    tables = read_tables(spark, sample_dir)

    def get_tables_with_missing_level(**overrides: bool) -> set[str]:
        categoricals = get_history_categoricals(tables, FeatureSettings(**overrides))
        return {name for name, columns in categoricals.items() if columns.missing_level}

    disabled = get_tables_with_missing_level() - get_tables_with_missing_level(
        bureau_missing_level=False
    )
    assert disabled == {"bureau", "bureau_balance"}
    for setting, table in {
        "previous_missing_level": "previous_application",
        "pos_cash_missing_level": "pos_cash_balance",
        "credit_card_missing_level": "credit_card_balance",
    }.items():
        assert get_tables_with_missing_level(
            history_missing_level=False, **{setting: True}
        ) == {table}
