"""Tests for exact and approximate quantiles, AUC and distributions against brute-force results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.auc import estimate_auc, exact_auc
from riskloom.operators.categories import count_categories, label_rates
from riskloom.operators.distributions import Distributions
from riskloom.operators.profile import infer_column_roles, estimate_distinct_values
from riskloom.operators.quantiles import group_quantiles
from riskloom.plans import profiles, quality, quality_sql, screening
from riskloom.plans.profiles_sql import density_curves
from riskloom.runtime import create_local_frame
from tests.support import INF, NAN, assert_rows, pairwise_auc, rows_of, run_sql


@pytest.fixture(scope="module")
def shapes() -> dict[str, np.ndarray]:
    """Return samples from distributions that stress binning and sketch algorithms."""
    rng, size = np.random.default_rng(3), 6000
    return {
        "normal": rng.normal(size=size),
        "heavy_tail": np.exp(rng.normal(0, 30, size)) * rng.choice([-1, 1], size),
        "narrow": 1e9 + rng.random(size) * 1e-3,
        "nested": 1 + rng.random(size) ** 40,
        "one_third_tied": np.where(rng.random(size) < 1 / 3, 0.5, rng.random(size)),
        "few_values": rng.integers(-1, 3, size).astype(float),
        "constant": np.full(size, 4.0),
    }


@pytest.fixture(scope="module")
def labelled(shapes) -> pd.DataFrame:
    """Return the samples as sorted columns, with label 1 more likely at higher values."""
    rng = np.random.default_rng(4)
    columns = {name: np.sort(values) for name, values in shapes.items()}
    positive_prob = np.linspace(0, 0.25, len(shapes["normal"]))
    return pd.DataFrame(
        columns | {"y": (rng.random(len(positive_prob)) < positive_prob).astype(int)}
    )


@pytest.mark.parametrize("final_cell_rows", [3, 200_000])
def test_quantiles_are_exact_regardless_of_pass_count(
    spark, shapes, monkeypatch, final_cell_rows
):
    monkeypatch.setattr("riskloom.operators.quantiles.FINAL_CELL_ROWS", final_cell_rows)
    df = create_local_frame(
        spark,
        [(name, x) for name, xs in shapes.items() for x in xs],
        "g string, x double",
    )
    probabilities = {"low": 0, "tenth": 0.1, "median": 0.5, "upper": 0.75, "high": 1}
    results = group_quantiles(df, "x", ["g"], probabilities).collect()
    assert len(results) == len(shapes)
    for name, count, *quantiles in results:
        assert count == len(shapes[name])
        assert quantiles == pytest.approx(
            np.quantile(shapes[name], list(probabilities.values())), rel=1e-15, abs=0
        )


@pytest.mark.parametrize("rank_error", [0.001, 0.05])
def test_estimated_quantiles_are_within_rank_error(spark, shapes, labelled, rank_error):
    distributions = Distributions(spark.createDataFrame(labelled), list(shapes))
    estimates = distributions.estimated_quartiles(rank_error).collect()
    assert len(estimates) == len(shapes)
    for name, count, *quartiles in estimates:
        assert quartiles == sorted(quartiles)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (shapes[name] < quartile).sum() <= (
                probability + rank_error
            ) * count + 1
            assert (shapes[name] <= quartile).sum() >= (
                probability - rank_error
            ) * count - 1


def test_group_medians_handle_edge_case_values(spark):
    groups = {
        1: [1.0, 2.0, 3.0, 10.0],
        2: [-INF, INF],
        3: [1.0, INF],
        4: [None, NAN],
        5: [-0.0, 0.0, 5e-324],
    }
    df = create_local_frame(
        spark, [(g, x) for g, xs in groups.items() for x in xs], "g int, x double"
    )
    assert_rows(
        Distributions(df, ["x"], by="g").medians().drop("column_name"),
        [(1, 4, 2.5), (2, 2, None), (3, 2, INF), (4, 0, None), (5, 3, 0.0)],
    )


def test_auc_counts_ties_as_half_and_skips_missing_scores_and_labels(spark):
    pairs = [(0, -INF), (0, 0.0), (1, -0.0), (1, 0.8), (1, None), (0, NAN), (None, 0.9)]
    df = create_local_frame(spark, pairs, "y int, s double")
    assert_rows(exact_auc(df, "s", "y"), [(2, 2, 0.875)])
    assert_rows(exact_auc(df.where("y = 1"), "s", "y"), [(2, 0, None)])
    assert_rows(exact_auc(df.limit(0), "s", "y"), [(0, 0, None)])


def test_auc_is_exact_when_groups_span_multiple_ranges(
    spark, shapes, labelled, as_if_large
):
    df = spark.createDataFrame(labelled.melt("y"))
    auc_by_column = {
        row.variable: row.auc
        for row in exact_auc(df, "value", "y", ["variable"]).collect()
    }
    assert auc_by_column == pytest.approx(
        {name: pairwise_auc(labelled.y, labelled[name]) for name in shapes}, abs=1e-12
    )


def test_estimated_auc_is_accurate_for_skewed_and_tied_columns(spark, shapes, labelled):
    estimates = estimate_auc(
        spark.createDataFrame(labelled).repartition(5), list(shapes), "y"
    ).collect()
    assert len(estimates) == len(shapes)
    for row in estimates:
        assert row.auc_estimate == pytest.approx(
            pairwise_auc(labelled.y, labelled[row.column_name]), abs=0.0023
        )


def test_approx_auc_job(spark, odd_dir):
    train_pdf = run_sql("SELECT * FROM application_train", odd_dir).to_pandas()
    estimates = screening.approx_auc(spark, odd_dir).collect()
    assert len(estimates) == 15
    for name, positives, negatives, estimate in estimates:
        finite_pdf = train_pdf[np.isfinite(train_pdf[name])]
        assert (positives, negatives) == (
            finite_pdf.target.sum(),
            len(finite_pdf) - finite_pdf.target.sum(),
        )
        assert estimate == pytest.approx(
            pairwise_auc(finite_pdf.target, finite_pdf[name]), abs=0.005
        )


def test_estimated_auc_is_null_without_both_classes(spark):
    df = create_local_frame(
        spark, [(1, 2.0, None), (0, INF, None)], "y int, a double, b double"
    )
    assert_rows(
        estimate_auc(df, ["a", "b"], "y"), [("a", 1, 0, None), ("b", 0, 0, None)]
    )


def test_histograms_include_last_bin_edge_and_pad_constant_range(spark):
    df = create_local_frame(
        spark, [(0, 7, NAN), (5, 7, INF), (10, 7, None)], "a int, b int, c double"
    )
    assert_rows(
        Distributions(df, ["a", "b", "c"]).histograms(bins=2),
        [
            ("a", 1, 0.0, 5.0, 1, 1 / 15),
            ("a", 2, 5.0, 10.0, 2, 2 / 15),
            ("b", 1, 6.5, 7.0, 0, 0.0),
            ("b", 2, 7.0, 7.5, 3, 2.0),
        ],
    )


def assert_curves_agree(approximate: pd.DataFrame, exact: pd.DataFrame) -> None:
    merged = approximate.merge(
        exact, on=["column_name", "point"], suffixes=("", "_exact")
    )
    assert len(merged) == len(approximate) == len(exact) > 0
    assert np.allclose(merged.x, merged.x_exact, rtol=1e-9)
    peaks = merged.groupby("column_name").density_exact.transform("max")
    assert ((merged.density - merged.density_exact).abs() <= 0.002 * peaks).all()


def test_approx_payment_density_job(spark, odd_dir):
    exact = run_sql(
        density_curves("installments_payments", profiles.PAYMENT_COLUMNS), odd_dir
    )
    assert_curves_agree(
        profiles.approx_payment_density(spark, odd_dir).toPandas(), exact.to_pandas()
    )


def test_approximate_density_is_accurate_when_outlier_widens_grid(spark):
    df = spark.range(200_000).selectExpr("if(id = 0, 1e4D, randn(1)) AS x")
    distributions = Distributions(df, ["x"])
    assert_curves_agree(
        distributions.densities(approximate=True).toPandas(),
        distributions.densities().toPandas(),
    )


def test_approx_payment_quartiles_job(spark, odd_dir, as_if_large):
    query = """SELECT p.*, target
                FROM installments_payments p JOIN application_train USING (sk_id_curr)"""
    payments = run_sql(query, odd_dir).to_pandas()
    estimates = profiles.approx_payment_quartiles_by_target(spark, odd_dir).collect()
    assert len(estimates) == 8
    for name, target, count, *quartiles in estimates:
        values = payments[name][
            (payments.target == target) & np.isfinite(payments[name])
        ]
        assert count == len(values)
        for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
            assert (values < quartile).sum() <= (probability + 0.001) * count + 1
            assert (values <= quartile).sum() >= (probability - 0.001) * count - 1


def test_approx_distinct_job(spark, odd_dir):
    exact = {
        row[:2]: row[2]
        for row in rows_of(run_sql(quality_sql.DISTINCT_PROFILE, odd_dir))
    }
    non_null_counts = {
        row[:2]: row[2] - row[3]
        for row in rows_of(run_sql(quality_sql.MISSING_PROFILE, odd_dir))
    }
    estimates = rows_of(quality.approx_distinct_profile(spark, odd_dir))
    assert {row[:2] for row in estimates} == {
        key for key in exact if not key[0].startswith("application")
    }
    for name, column, count, estimate in estimates:
        assert count == non_null_counts[name, column]
        assert estimate == pytest.approx(exact[name, column], rel=0.05, abs=2)


def test_distinct_estimates_for_high_low_and_zero_cardinality(spark):
    df = spark.range(500_000).selectExpr(
        "id", "'' AS empty", "(id % 2 - 0.5D) * 0 AS zero", "double('nan') AS none"
    )
    estimates = {
        row.column_name: row.distinct_estimate
        for row in estimate_distinct_values({"t": df}).collect()
    }
    assert estimates == {
        "id": pytest.approx(500_000, rel=0.05),
        "empty": 1,
        "zero": 1,
        "none": 0,
    }


def test_null_category_has_frequency_but_no_rates(spark):
    df = create_local_frame(
        spark, [("a", 1), (None, 1), ("a", 0), ("b", None)], "c string, y int"
    )
    assert_rows(
        label_rates(count_categories(df, ["c"], "y"), "y").drop("column_name"),
        [("a", 2, 4, 50.0, 0.5), ("b", 1, 4, 25.0, None), (None, 1, 4, None, None)],
    )


def test_role_inference_prefers_name_over_type_and_ignores_only_exact_matches(spark):
    df = create_local_frame(
        spark, [], "loan_id int, id int, flag_x int, remark string, defaulted int"
    )
    roles = infer_column_roles(df, ignore=["loan_id", "defaulted"])
    assert list(roles.values()) == ["none", "numeric", "categorical", "none", "none"]
