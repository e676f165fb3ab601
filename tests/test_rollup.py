"""Tests for rollup aggregations and feature block rules against hand-calculated results."""

from __future__ import annotations

import pytest

from riskloom.features import application, bureau, credit_card, installments, previous
from riskloom.features.encoding import fit_encoding, fit_history_encoding
from riskloom.features.settings import FeatureSettings
from riskloom.features.table import encode_applications
from riskloom.operators.encoding import fit_vocabulary
from riskloom.operators.rollup import (
    build_level_aggregates,
    roll_up,
    build_spec_aggregates,
)
from riskloom.runtime import create_local_frame
from tests.support import INF, NAN, assert_rows, table

FUNCTIONS = ("min", "max", "mean", "sum", "var", "size", "count", "nunique")


def test_aggregates_skip_missing_values_and_keep_infinities(spark):
    groups = {
        1: [1.0, NAN, 3.0],
        2: [None, None],
        3: [2.0],
        4: [INF, 1.0],
        5: [INF, -INF],
        None: [9.0],
    }
    df = create_local_frame(
        spark, [(key, x) for key, xs in groups.items() for x in xs], "k int, x double"
    )
    assert_rows(
        roll_up(df, "k", build_spec_aggregates({"x": FUNCTIONS})),
        [
            (1, 1.0, 3.0, 2.0, 4.0, 2.0, 3, 2, 2),
            (2, None, None, None, 0.0, None, 2, 0, 0),
            (3, 2.0, 2.0, 2.0, 2.0, None, 1, 1, 1),
            (4, 1.0, INF, INF, INF, None, 2, 2, 2),
            (5, -INF, INF, None, None, None, 2, 2, 2),
        ],
    )


def test_empty_segment_is_null_and_all_null_segment_sums_to_zero(spark):
    df = create_local_frame(
        spark,
        [(1, True, None), (1, False, 5.0), (2, False, 5.0)],
        "k int, s boolean, x double",
    )
    aggregated_df = roll_up(
        df,
        "k",
        build_spec_aggregates({"x": ("sum", "size", "count", "nunique")}, "seg", "s"),
    )
    assert aggregated_df.columns[:2] == ["k", "seg_x_sum"]
    assert_rows(aggregated_df, [(1, 0.0, 1, 0, 0), (2, None, None, None, None)])


def test_level_aggregates_match_aggregated_one_hot_columns(spark):
    df = create_local_frame(
        spark,
        [(1, "a"), (1, "a"), (1, None), (2, "b"), (3, "b"), (3, "b")],
        "k int, c string",
    )
    vocabulary = fit_vocabulary(df, ["c"], missing_level=True)
    functions = FUNCTIONS[:5]
    encoded_df = df.selectExpr(
        "k", *(f"{sql} AS {name}" for name, sql in vocabulary.indicators().items())
    )
    expected_df = roll_up(
        encoded_df,
        "k",
        build_spec_aggregates(dict.fromkeys(vocabulary.names, functions)),
    )
    actual_df = roll_up(
        df, "k", build_level_aggregates(vocabulary, functions=functions)
    )
    assert_rows(actual_df.to(expected_df.schema), expected_df)


def test_application_feature_rules(spark):
    train_df = table(
        spark,
        "application_train",
        {
            "sk_id_curr": 5,
            "target": 0,
            "code_gender": "F",
            "days_employed": 365243,
            "amt_income_total": 9.0,
        },
        {"sk_id_curr": 3, "target": 0, "code_gender": "XNA"},
        {
            "sk_id_curr": 2,
            "target": 1,
            "code_gender": "M",
            "days_birth": -16425,
            "amt_credit": 9.0,
        },
    )
    test_df = table(
        spark,
        "application_test",
        {"sk_id_curr": 1, "days_employed": 0, "amt_income_total": 9.0},
    )
    applications = application.union_applications(train_df, test_df)
    block = encode_applications(
        application.with_index(applications), fit_encoding(applications, {})
    )
    derived_features = [
        "age",
        "age_range",
        "over_expect_credit",
        "income_to_employed_ratio",
    ]
    assert_rows(
        block.frame.select(
            "sk_id_curr",
            "index",
            "code_gender",
            *(f"new_app_{name}" for name in derived_features),
        ),
        [
            (2, 0, 0, 45.0, 1, 0, None),
            (5, 2, 1, None, 0, 0, None),
            (1, 0, -1, None, 0, 0, -INF),
        ],
    )

    settings = FeatureSettings(application_missing_level=True, true_age_bands=True)
    encoding = fit_encoding(applications, {}, settings)
    row = (
        encode_applications(applications, encoding)
        .frame.filter("sk_id_curr = 2")
        .first()
    )
    assert (row.new_app_age_range, row.sales_channel_nan) == (3, 1)


def test_credit_features_use_recoded_status(spark):
    base_credit = {
        "days_credit": -500,
        "days_credit_enddate": -100.0,
        "amt_credit_sum": 100.0,
    }
    credits = table(
        spark,
        "bureau",
        base_credit
        | {"sk_id_bureau": 1, "credit_active": "Sold", "days_enddate_fact": -150.0},
        base_credit
        | {"sk_id_bureau": 2, "credit_active": "Active", "amt_credit_sum_debt": 120.0},
        base_credit
        | {"sk_id_bureau": 3, "credit_active": "Closed ", "amt_credit_sum_debt": 80.0},
        base_credit
        | {"sk_id_bureau": 4, "credit_active": "Closed", "amt_credit_sum_debt": 120.0},
    )
    enriched_df = bureau.enrich_credits(credits, table(spark, "bureau_balance"))
    assert_rows(
        enriched_df.select(
            "sk_id_bureau",
            "new_kredi_suresi",
            "new_odenmesi_gereken_tutar",
            "new_erken_kapama",
        ),
        [
            (1, 350.0, 0.0, 1),
            (2, 400.0, 120.0, None),
            (3, None, None, None),
            (4, None, 0.0, None),
        ],
    )


def test_status_shares_weight_credits_with_balance_history_equally(spark):
    base_credit = {"sk_id_curr": 1, "credit_active": "Active"}
    credits = table(
        spark,
        "bureau",
        *(base_credit | {"sk_id_bureau": credit_id} for credit_id in (1, 2, 3)),
    )
    monthly_statuses = [(1, "C"), (2, "X"), (2, "X"), (2, "C")]
    balances = table(
        spark,
        "bureau_balance",
        *({"sk_id_bureau": n, "status": s} for n, s in monthly_statuses),
    )
    statuses = fit_vocabulary(balances, ["status"], missing_level=True)
    row = bureau.build_bureau_block(credits, balances, statuses=statuses).frame.first()
    assert row.buro_status_C_mean_mean == pytest.approx(2 / 3)
    assert (row.active_new_erken_kapama_sum, row.closed_new_erken_kapama_sum) == (
        0,
        None,
    )


def test_simple_interest(spark):
    loans = (
        {"amt_annuity": 110.0, "amt_credit": 1000.0, "cnt_payment": term}
        for term in (10.0, 0.0)
    )
    enriched_df = previous.enrich_previous_applications(
        table(spark, "previous_application", *loans)
    )
    assert_rows(enriched_df.select("new_prev_simple_interests"), [(0.01,), (-INF,)])


def test_missed_payment_is_neither_late_nor_early(spark):
    payments = (
        {"days_instalment": -30.0, "days_entry_payment": day}
        for day in (-25.0, -35.0, None)
    )
    enriched_df = installments.enrich_payments(
        table(spark, "installments_payments", *payments)
    )
    assert_rows(
        enriched_df.select("new_ins_dpd", "new_ins_dbd"),
        [(5.0, 0.0), (0.0, 5.0), (0.0, 0.0)],
    )


def test_extra_credit_card_columns_are_aggregated(spark):
    balances = table(
        spark,
        "credit_card_balance",
        *({"sk_id_curr": 1, "sk_id_prev": n} for n in (1, 3)),
    )
    balances = balances.selectExpr("*", "sk_id_prev * 2 AS points", "'gold' AS tier")
    vocabulary = fit_history_encoding({"credit_card_balance": balances}).vocabulary(
        "credit_card_balance"
    )
    block = credit_card.build_credit_card_block(balances, vocabulary)
    row = block.frame.first()
    assert (row.cc_points_var, row.cc_tier_gold_sum, row.cc_status_nan_min) == (8, 2, 1)
    assert set(block.feature_names) == set(block.frame.columns) - {"sk_id_curr"}
    assert not any("sk_id_prev" in name for name in block.feature_names)
