"""Tests for merging bureau updates and incremental card batches into stored tables."""

from __future__ import annotations

import pytest

from riskloom.features.block import Block
from riskloom.features.bureau_updates import (
    merge_updates,
    refresh_bureau_features,
    store_bureau_features,
    with_lineage_columns,
)
from riskloom.features.card_deliveries import merge_card_delivery
from riskloom.features.credit_card import build_credit_card_block, get_measure_columns
from riskloom.operators.columns import project
from riskloom.operators.encoding import Vocabulary
from riskloom.plans import updates, updates_sql
from riskloom.plans.features import card_aggregates_by_column
from riskloom.plans.features_sql import CREDIT_CARD_FEATURES
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_table
from tests.support import assert_matches_sql, assert_rows, table


def make_credit_row(credit_id, applicant_id, day, **fields) -> dict:
    return {
        "sk_id_bureau": credit_id,
        "sk_id_curr": applicant_id,
        "days_credit_update": day,
    } | fields


@pytest.fixture
def credits(spark):
    rows = [
        make_credit_row(1, 10, -5),
        make_credit_row(2, 20, -5),
        make_credit_row(3, 30, None),
        make_credit_row(4, 40, -5),
        make_credit_row(6, 60, -5),
    ]
    return table(spark, "bureau", *rows)


@pytest.fixture
def reports(spark):
    return table(
        spark,
        "bureau_updates",
        make_credit_row(1, 10, -9, update_id=1),
        make_credit_row(1, 10, None, update_id=9),
        make_credit_row(2, 20, -5, update_id=2),
        make_credit_row(2, 10, -5, update_id=3, credit_type="Never seen before"),
        make_credit_row(3, 30, None, update_id=4),
        make_credit_row(5, 50, -1, update_id=5),
        make_credit_row(5, 51, -2, update_id=6),
        make_credit_row(None, 40, 0, update_id=7),
    )


@pytest.mark.parametrize(
    "parts", [["true", "true"], ["update_id % 2 = 0", "update_id % 2 = 1"]]
)
def test_upsert_keeps_latest_record_regardless_of_batching(
    output, credits, reports, parts
):
    output["bureau"].replace(with_lineage_columns(credits), key="sk_id_bureau")
    for predicate in parts:
        merged_df = merge_updates(
            output["bureau"], reports.filter(predicate), output["quarantine"]
        )
    assert_rows(
        merged_df.select("sk_id_bureau", "sk_id_curr", "update_id", "outcome"),
        [
            (1, 10, None, "kept"),
            (2, 10, 3, "updated"),
            (3, 30, 4, "updated"),
            (4, 40, None, "kept"),
            (5, 50, 5, "inserted"),
            (6, 60, None, "kept"),
        ],
    )
    assert_rows(output["quarantine"].read().select("update_id"), [(7,)])


def test_refresh_rewrites_only_affected_applicants_and_matches_full_rebuild(
    spark, output, credits, reports
):
    rows = [{"sk_id_bureau": n, "months_balance": -1, "status": "C"} for n in (2, 4, 5)]
    store_bureau_features(output, credits, table(spark, "bureau_balance", *rows))
    balances_df = table(
        spark,
        "bureau_balance",
        *rows,
        rows[-1] | {"months_balance": 0, "status": "new"},
    )
    output["credits"].replace(with_lineage_columns(credits))
    refreshed_df = refresh_bureau_features(
        output, output["credits"], reports, balances_df
    )

    written_df = spark.read.parquet(output["bureau_features"].folders()[-1])
    assert_rows(
        written_df.select("sk_id_curr", "_deleted"),
        [(10, False), (20, True), (30, False), (50, False)],
    )
    merged_df = output["credits"].read().select(credits.columns)
    rebuilt = store_bureau_features(OutputFolder(spark), merged_df, balances_df)
    assert set(Block.load(output, "bureau_features").feature_names) == set(
        rebuilt.feature_names
    )
    assert_rows(project(refreshed_df, rebuilt.frame.columns), rebuilt.frame)


def test_successive_refreshes_are_cumulative(spark, output, credits):
    balances_df = table(spark, "bureau_balance")
    store_bureau_features(output, credits, balances_df)
    output["credits"].replace(with_lineage_columns(credits))
    for row in (
        make_credit_row(1, 11, -3, update_id=1),
        make_credit_row(1, 12, -2, update_id=2),
    ):
        update_df = table(spark, "bureau_updates", row)
        refreshed_df = refresh_bureau_features(
            output, output["credits"], update_df, balances_df
        )
    assert_rows(refreshed_df.select("sk_id_curr"), [(12,), (20,), (30,), (40,), (60,)])


@pytest.mark.parametrize(
    "job", [updates.bureau_upsert, updates.bureau_features_refresh]
)
def test_update_job_is_idempotent(spark, odd_dir, output, job):
    job(spark, odd_dir, output.path)
    assert_matches_sql(
        job(spark, odd_dir, output.path),
        getattr(updates_sql, job.__name__.upper()),
        odd_dir,
    )


@pytest.mark.parametrize(
    "parts",
    [
        ["status <=> 'Running'", "false", "NOT status <=> 'Running'"],
        [
            f"pmod(hash(months_balance, sk_id_prev), 3) = {bucket}"
            for bucket in range(3)
        ],
        ["months_balance = -1", "months_balance = -2", "months_balance < -2"],
    ],
)
def test_incremental_card_features_match_full_build_regardless_of_batching(
    spark, odd_dir, output, parts
):
    balances_df = read_table(spark, odd_dir, "credit_card_balance")
    target = output["cards"]
    for predicate in [*parts, parts[0]]:
        merged_df = merge_card_delivery(
            target, balances_df.filter(predicate), delivery=predicate
        )
    expected_df = build_credit_card_block(
        balances_df, Vocabulary.from_json(target.notes()["levels"])
    ).frame
    assert_rows(project(merged_df, expected_df.columns), expected_df, absolute=1e-12)


def test_incremental_card_features_load_as_feature_block(spark, odd_dir, output):
    for _run in range(2):
        updates.add_card_months(
            spark, f"{odd_dir}/credit_card_balance.parquet", "all", output.path
        )
    block = Block.load(output, "credit_card_features")
    assert "cc_status_Running_mean" in block.feature_names
    columns = get_measure_columns(read_table(spark, odd_dir, "credit_card_balance"))
    assert_matches_sql(
        card_aggregates_by_column(block.frame, columns), CREDIT_CARD_FEATURES, odd_dir
    )
