"""Jobs that build the feature blocks and the modelling table.

Output tables have one column per feature. The returned DataFrames are read back from those tables,
with large groups of features packed into arrays so that the schema does not depend on the data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import bureau, credit_card, installments, previous
from riskloom.features.application import (
    LABEL_ENCODED_COLUMNS,
    IDENTITY_COLUMNS,
    SOURCE,
    build_derived_columns,
    filter_eligible,
    with_index,
)
from riskloom.features.bureau_updates import store_bureau_features
from riskloom.features.encoding import fit_encoding, fit_history_encoding
from riskloom.features.pos_cash import build_pos_cash_block
from riskloom.features.settings import FeatureSettings
from riskloom.features.table import (
    FEATURES,
    HEADLINE_FEATURES,
    FeatureTable,
    encode_applications,
    build_history_blocks,
    save_history_blocks,
)
from riskloom.functions.sql import typed_array
from riskloom.models.scorer import saved_encoding
from riskloom.operators.columns import project
from riskloom.operators.encoding import Vocabulary
from riskloom.operators.joins import star_join
from riskloom.operators.profile import table_shapes
from riskloom.operators.rollup import feature_name
from riskloom.plans.inputs import (
    union_application_tables,
    read_feature_inputs,
    read_feature_table,
)
from riskloom.runtime import run_concurrently, create_local_frame
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    APPLICATION_TEST,
    BUREAU_CREDIT_KEY,
    HISTORY_TABLES,
    LABEL,
    PREVIOUS_LOAN_KEY,
    declared_columns,
)
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Maximum number of rows read from each input in a debug run.
DEBUG_ROW_CAP = 10_000

# Numeric application columns, most of them packed into arrays by data type.
APPLICATION_VALUES = {
    "cnt_children": "cnt_children",
    "days_birth": "days_birth",
    "days_employed": "days_employed",
    "double_values": typed_array(
        declared_columns(APPLICATION_TEST, "double"), "double"
    ),
    "int_values": typed_array(declared_columns(APPLICATION_TEST, "int"), "int"),
}


def pack_feature_families(
    df: DataFrame, keys: Iterable[str], families: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Select the key columns and pack each feature family into an array of doubles."""
    return project(
        df,
        keys,
        {
            family: typed_array(columns, "double")
            for family, columns in families.items()
        },
    )


def _read_history_with_vocabulary(
    spark: SparkSession, data_dir: str, name: str, settings: FeatureSettings
) -> tuple[DataFrame, Vocabulary]:
    """Read a history table and fit a vocabulary on its categorical columns."""
    tables = read_feature_inputs(spark, data_dir, [name], settings)
    return tables[name], fit_history_encoding(tables, settings).vocabulary(name)


def application_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Union, clean, encode and enrich all applications, then write the application block."""
    tables = read_feature_inputs(spark, data_dir, APPLICATION_TABLES, features)
    applications = union_application_tables(tables)
    encoding, indexed_df, source_counts = run_concurrently(
        spark,
        lambda: fit_encoding(applications, {}, features),
        lambda: with_index(applications),
        applications.groupBy(SOURCE).count().collect,
    )
    log.info("applications read: %s", dict(source_counts))
    block = encode_applications(indexed_df, encoding).save(
        OutputFolder(spark, output_dir)
    )
    derived_columns = {name: name for name in build_derived_columns(applications)}
    return project(
        block.frame,
        [*IDENTITY_COLUMNS, *LABEL_ENCODED_COLUMNS],
        APPLICATION_VALUES | derived_columns,
    )


def bureau_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the bureau block: all, active and closed external credits, aggregated per applicant."""
    tables = read_feature_inputs(
        spark, data_dir, ["bureau", "bureau_balance"], features
    )
    block = store_bureau_features(
        OutputFolder(spark, output_dir), *tables.values(), features
    )
    return pack_feature_families(block.frame, [APPLICANT_KEY], block.measures)


def previous_application_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the previous application block: all, approved and refused, aggregated per applicant."""
    block = previous.build_previous_block(
        *_read_history_with_vocabulary(
            spark, data_dir, "previous_application", features
        )
    )
    return pack_feature_families(
        block.save(OutputFolder(spark, output_dir)).frame,
        [APPLICANT_KEY],
        block.measures,
    )


def pos_cash_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the point-of-sale and cash loan block: recency, days past due and late months."""
    block = build_pos_cash_block(
        *_read_history_with_vocabulary(spark, data_dir, "pos_cash_balance", features)
    )
    return project(
        block.save(OutputFolder(spark, output_dir)).frame,
        [APPLICANT_KEY, *block.measures["pos"]],
    )


def installment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the installment block: payment timeliness and completeness per applicant."""
    payments, vocabulary = _read_history_with_vocabulary(
        spark, data_dir, "installments_payments", features
    )
    block = installments.build_installment_block(payments, vocabulary)
    return project(
        block.save(OutputFolder(spark, output_dir)).frame,
        [APPLICANT_KEY, *installments.MEASURES],
    )


def credit_card_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the credit card block: five aggregates of every raw and derived monthly column."""
    balances, vocabulary = _read_history_with_vocabulary(
        spark, data_dir, "credit_card_balance", features
    )
    block = credit_card.build_credit_card_block(balances, vocabulary)
    saved_df = block.save(OutputFolder(spark, output_dir)).frame
    return card_aggregates_by_column(
        saved_df, credit_card.get_measure_columns(balances)
    )


def card_aggregates_by_column(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Pack the saved card features into one array of five aggregates per monthly column."""
    array_exprs = {
        f"{credit_card.PREFIX}_{column}": typed_array(
            (
                feature_name(credit_card.PREFIX, column, function)
                for function in credit_card.AGG_FUNCTIONS
            ),
            "double",
        )
        for column in columns
    }
    return project(
        df,
        [APPLICANT_KEY],
        array_exprs | {credit_card.ROW_COUNT: credit_card.ROW_COUNT},
    )


def history_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    model_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write all five history blocks for streaming jobs to read, and return their shapes.

    If ``model_dir`` is set, its saved encoding is reused so the columns match the trained models.
    """
    tables = read_feature_inputs(spark, data_dir, HISTORY_TABLES, features)
    if model_dir:
        encoding = saved_encoding(OutputFolder(spark, model_dir))
    else:
        encoding = fit_history_encoding(tables, features)
    saved_blocks = save_history_blocks(
        build_history_blocks(tables, encoding), OutputFolder(spark, output_dir)
    )
    return table_shapes({block.name: block.frame for block in saved_blocks})


def store_feature_table(table: FeatureTable, output: OutputFolder) -> DataFrame:
    """Write the wide table to ``feature_table`` and its block shapes to ``block_shapes``."""
    with table.reporting_shapes(output["block_shapes"]):
        return output["feature_table"].replace(table.wide())


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_cap: int | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the modelling table: one row per application, joined to all five history blocks."""
    table = read_feature_table(spark, data_dir, features, row_cap, indexed=True)
    saved_df = store_feature_table(table, OutputFolder(spark, output_dir))
    return pack_feature_families(saved_df, table.identity, table.families)


def debug_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    row_cap: int = DEBUG_ROW_CAP,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write the feature table from each input's first ``row_cap`` rows and return a few columns.

    Inputs are truncated independently, so histories may be incomplete. Use only as a smoke test.
    """
    table = read_feature_table(spark, data_dir, features, row_cap, indexed=True)
    saved_df = store_feature_table(table, OutputFolder(spark, output_dir))
    return project(
        saved_df,
        [*table.identity, "code_gender", "new_app_credit_term", *HEADLINE_FEATURES],
    )


def feature_block_shapes(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return row and feature counts for each block and for the labelled and unlabelled splits."""
    return read_feature_table(spark, data_dir, features).shapes()


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Return an ordered feature array per application and write the names to ``feature_names``."""
    table = read_feature_table(spark, data_dir, features)
    names_df = create_local_frame(
        spark, enumerate(table.feature_names), "position int, feature string"
    )
    OutputFolder(spark, output_dir)["feature_names"].replace(names_df.coalesce(1))
    return table.matrix().select(SOURCE, APPLICANT_KEY, LABEL, FEATURES)


def bureau_credit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bureau credit's recoded status, derived columns and monthly balance summary."""
    details = bureau.enrich_credits(
        *read_tables(spark, data_dir, ["bureau", "bureau_balance"]).values()
    )
    return project(
        details,
        [
            BUREAU_CREDIT_KEY,
            APPLICANT_KEY,
            *bureau.RECODES,
            *bureau.DERIVED,
            *bureau.MONTH_SUMMARY,
        ],
    )


def previous_application_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each previous application's known schedule days, ratios and interaction terms."""
    details = previous.enrich_previous_applications(
        read_table(spark, data_dir, "previous_application")
    )
    return project(
        details,
        [PREVIOUS_LOAN_KEY, APPLICANT_KEY, *previous.SCHEDULE_DAYS, *previous.DERIVED],
    )


def installment_payment_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid fraction, shortfall and days late or early of each made or missed payment."""
    details = installments.enrich_payments(
        read_table(spark, data_dir, "installments_payments")
    )
    installment_keys = [
        PREVIOUS_LOAN_KEY,
        APPLICANT_KEY,
        "num_instalment_version",
        "num_instalment_number",
    ]
    return project(details, [*installment_keys, *installments.DERIVED])


def applicant_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join eligible applications to per-applicant payment timeliness and completeness features."""
    tables = read_tables(
        spark, data_dir, [*APPLICATION_TABLES, "installments_payments"]
    )
    payment_features = installments.build_installment_block(
        tables["installments_payments"]
    ).frame
    return star_join(
        filter_eligible(union_application_tables(tables)),
        [payment_features],
        APPLICANT_KEY,
    ).select(
        SOURCE,
        APPLICANT_KEY,
        LABEL,
        "instal_count",
        "instal_new_ins_dpd_max",
        "instal_new_ins_dpd_mean",
        "instal_new_ins_payment_perc_mean",
        "instal_new_ins_payment_diff_sum",
    )
