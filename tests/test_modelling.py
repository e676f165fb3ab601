"""Test cross-validation and scoring on sample tables against accuracy thresholds and invariants."""

from __future__ import annotations

import pytest
from riskloom.features.table import prefilter_history_tables
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_table, read_tables

MAX_ROUNDS = 3
ELIGIBILITY_FILTER = "code_gender IS DISTINCT FROM 'XNA'"


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory) -> OutputFolder:
    return OutputFolder(spark, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def arrivals(spark, sample_dir):
    return read_table(spark, sample_dir, "application_test")


def test_skips_history_prefilter_when_applicants_exceed_broadcast_limit(
    spark, sample_dir, arrivals, as_if_large
):
    tables = read_tables(spark, sample_dir)
    assert prefilter_history_tables(tables, arrivals) is tables
