"""Input readers and feature table builders shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import union_applications, with_index
from riskloom.features.encoding import Encoding, fit_application_codes, fit_encoding
from riskloom.features.settings import FeatureSettings
from riskloom.features.table import FeatureTable
from riskloom.operators.ordering import first_n_rows
from riskloom.operators.profile import infer_column_roles, columns_with_role
from riskloom.operators.skew import repartition_by_key, repartition_if_scattered
from riskloom.runtime import checkpoint_frame, map_concurrently, run_concurrently
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    LABEL,
    SOURCE_TABLES,
)
from riskloom.sources.tables import Tables, read_table, read_tables

# History tables whose rows get wider when aggregated, with the approximate shuffle row size ratio.
_ROLLUP_WIDENING_FACTORS = {"installments_payments": 3, "credit_card_balance": 10}


def union_application_tables(tables: Tables) -> DataFrame:
    """Union the labelled and unlabelled application tables."""
    return union_applications(tables["application_train"], tables["application_test"])


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the application tables in ``data_dir``."""
    return union_application_tables(read_tables(spark, data_dir, APPLICATION_TABLES))


def read_labelled_columns(
    spark: SparkSession, data_dir: str, role: str
) -> tuple[DataFrame, list[str]]:
    """Return the labelled applications and their "categorical" or "numeric" column names."""
    train_df = read_table(spark, data_dir, "application_train")
    return train_df, columns_with_role(
        infer_column_roles(train_df, ignore=[APPLICANT_KEY, LABEL]), role
    )


def read_feature_inputs(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    settings: FeatureSettings,
) -> Tables:
    """Read the named tables, applying the CSV and partitioning options in ``settings``."""
    tables = read_tables(spark, data_dir, table_names, settings.multi_line)
    to_repartition = [
        name
        for name in _ROLLUP_WIDENING_FACTORS
        if settings.gather_histories and name in tables
    ]
    return tables | {
        name: repartition_by_key(tables[name], APPLICANT_KEY) for name in to_repartition
    }


def repartition_for_rollup(tables: Tables, settings: FeatureSettings) -> Tables:
    """Repartition history tables with wide aggregates by applicant if that reduces shuffle size."""
    if settings.gather_histories:
        return tables
    return tables | {
        name: repartition_if_scattered(tables[name], APPLICANT_KEY, widening_factor)
        for name, widening_factor in _ROLLUP_WIDENING_FACTORS.items()
    }


def read_sources(
    spark: SparkSession,
    data_dir: str,
    row_cap: int | None = None,
    settings: FeatureSettings = FeatureSettings(),
) -> Tables:
    """Read the eight source tables; for debug runs, keep the first ``row_cap`` rows of each."""
    tables = read_feature_inputs(spark, data_dir, SOURCE_TABLES, settings)
    if row_cap is None:
        return tables

    def limit_and_checkpoint(df: DataFrame) -> DataFrame:
        return checkpoint_frame(first_n_rows(df, row_cap).repartition(df.columns[0]))

    return dict(
        zip(tables, map_concurrently(spark, limit_and_checkpoint, tables.values()))
    )


def read_feature_table(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings,
    row_cap: int | None = None,
    indexed: bool = False,
) -> FeatureTable:
    """Read the source tables in ``data_dir`` and pass them to ``build_full_feature_table``."""
    return build_full_feature_table(
        read_sources(spark, data_dir, row_cap, settings), indexed, settings
    )


def build_full_feature_table(
    tables: Tables, indexed: bool = False, settings: FeatureSettings = FeatureSettings()
) -> FeatureTable:
    """Build the feature table with one-hot and proportion columns for every observed category."""
    applications_df = union_application_tables(tables)
    encoding, base_df, partitioned_tables = run_concurrently(
        applications_df.sparkSession,
        lambda: fit_encoding(applications_df, tables, settings),
        lambda: with_index(applications_df) if indexed else applications_df,
        lambda: repartition_for_rollup(tables, settings),
    )
    return FeatureTable.build(base_df, partitioned_tables, encoding)


def build_measures_table(tables: Tables) -> FeatureTable:
    """Build the feature table without the columns generated per observed category."""
    applications_df = union_application_tables(tables)
    return FeatureTable.build(
        applications_df, tables, Encoding(fit_application_codes(applications_df))
    )
