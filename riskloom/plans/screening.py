"""Univariate screening: how well each score or feature separates defaulted from repaid loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import (
    EXTERNAL_SCORE_PRODUCT,
    EXTERNAL_SCORE_WEIGHTED_SUM,
    EXTERNAL_SCORE_WEIGHTS,
    filter_eligible,
)
from riskloom.features.block import Block
from riskloom.features.table import FEATURES, FeatureTable, build_history_blocks
from riskloom.functions.scalar import finite, round_decimals
from riskloom.operators.auc import exact_auc_by_column, estimate_auc, exact_auc
from riskloom.operators.columns import (
    melt,
    melt_array,
    attach_column_names,
    with_columns,
)
from riskloom.operators.profile import value_ranges
from riskloom.operators.quantiles import MEDIAN, group_quantiles
from riskloom.operators.rows import drop_null_rows
from riskloom.plans.inputs import read_labelled_columns, build_measures_table
from riskloom.plans.modelling import write_score_file
from riskloom.runtime import checkpoint_frame
from riskloom.sources.schemas import APPLICANT_KEY, HISTORY_TABLES, LABEL
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_table, read_tables

OUTSIDE_SCORES = {
    "ext_source_1": "ext_source_1",
    "ext_source_2": "ext_source_2",
    "ext_source_3": "ext_source_3",
    "product": EXTERNAL_SCORE_PRODUCT,
    "weighted": EXTERNAL_SCORE_WEIGHTED_SUM,
}

# Round features before ranking so that floating-point summation order does not break ties.
_COMPARED_DECIMALS = 8


def auc_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the external scores (lower is riskier) as a model baseline."""
    train = read_table(spark, data_dir, "application_train")
    risk_scores = melt(
        train, (f"-{score}" for score in OUTSIDE_SCORES.values()), [LABEL]
    )
    return exact_auc_by_column(risk_scores, list(OUTSIDE_SCORES), LABEL, "score_name")


def baseline_score_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a score file using only the external scores, as a fallback when no model is available.

    The score is 1 minus their weighted mean, or NULL if any of its inputs is missing.
    """
    test = filter_eligible(read_table(spark, data_dir, "application_test"))
    risk_expr = (
        f"1 - {EXTERNAL_SCORE_WEIGHTED_SUM} / {sum(EXTERNAL_SCORE_WEIGHTS.values())}"
    )
    return write_score_file(test, risk_expr, OutputFolder(spark, output_dir))


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of ``ext_source_3`` by organization type."""
    train = drop_null_rows(
        read_table(spark, data_dir, "application_train"),
        ["organization_type", "ext_source_3"],
    )
    return exact_auc(train, "-ext_source_3", LABEL, ["organization_type"])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric application column's AUC to within 0.005, as a cheap first pass."""
    return estimate_auc(*read_labelled_columns(spark, data_dir, "numeric"), LABEL)


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each engineered feature, ignoring missing values."""
    feature_table = build_measures_table(read_tables(spark, data_dir))
    long_df = melt_array(
        drop_null_rows(feature_table.matrix(), [LABEL]), FEATURES, [LABEL]
    )
    rounded = with_columns(
        long_df, {"value": round_decimals("value", _COMPARED_DECIMALS)}
    )
    return exact_auc_by_column(rounded, feature_table.feature_names, LABEL, "feature")


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and infinite value counts and the finite range of each engineered feature."""
    feature_table = build_measures_table(read_tables(spark, data_dir))
    return value_ranges(
        melt_array(feature_table.matrix(), FEATURES),
        feature_table.feature_names,
        "feature",
    )


def history_features_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and exact median of each history feature's finite values by target."""
    tables = read_tables(spark, data_dir, ["application_train", *HISTORY_TABLES])
    label_block = Block(
        "outcomes",
        filter_eligible(tables["application_train"]).select(APPLICANT_KEY, LABEL),
    )
    feature_table = FeatureTable(label_block, build_history_blocks(tables))
    long_df = melt_array(checkpoint_frame(feature_table.matrix()), FEATURES, [LABEL])
    medians = group_quantiles(long_df, finite("value"), ["column_no", LABEL], MEDIAN)
    return attach_column_names(medians, feature_table.feature_names, "feature")
