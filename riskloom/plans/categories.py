"""Jobs for categorical columns: vocabularies, label and one-hot encoding, and category shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.application import (
    SOURCE,
    SOURCE_ORDER,
    filter_eligible,
    indicator_columns,
    with_source_order,
)
from riskloom.features.credit_card import AGG_FUNCTIONS
from riskloom.features.encoding import (
    Encoding,
    get_application_categoricals,
    get_all_categoricals,
    get_history_categoricals,
    store_levels,
)
from riskloom.features.settings import FeatureSettings
from riskloom.functions.aggregates import indicator_aggregate
from riskloom.functions.sql import array, typed_array
from riskloom.operators.columns import project, string_columns
from riskloom.operators.encoding import (
    MAX_LEVELS,
    build_codebook,
    fit_vocabularies,
    count_levels,
    sum_level_counts,
    unseen_count,
    densify_levels,
)
from riskloom.operators.rollup import roll_up, summarize
from riskloom.operators.rows import drop_null_rows, union_tagged
from riskloom.plans.inputs import union_application_tables, read_applications
from riskloom.runtime import checkpoint_frame
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TABLES,
    BUREAU_CREDIT_KEY,
    CATEGORICAL_HISTORY_TABLES,
)
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_table, read_tables


def category_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Write all category levels, uncapped, to ``vocabulary`` for ``load_vocabularies``."""
    table_names = [*APPLICATION_TABLES, *CATEGORICAL_HISTORY_TABLES]
    tables = read_tables(spark, data_dir, table_names, features.multi_line)
    categoricals = get_all_categoricals(
        union_application_tables(tables), tables, features
    )
    return store_levels(categoricals, OutputFolder(spark, output_dir)["vocabulary"])


def first_appearance_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a codebook for the application string columns, numbering values by first appearance."""
    applications = with_source_order(
        filter_eligible(read_applications(spark, data_dir))
    )
    return build_codebook(
        applications,
        string_columns(applications, exclude=[SOURCE]),
        SOURCE_ORDER,
        APPLICANT_KEY,
    )


def application_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    missing_level: bool = False,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Write one-hot encoded application columns, using a shared vocabulary for train and test."""
    applications = read_applications(spark, data_dir)
    categoricals = get_application_categoricals(applications, missing_level)
    vocabulary = fit_vocabularies(categoricals, max_levels)["application"]
    indicators = project(
        filter_eligible(applications), [SOURCE, APPLICANT_KEY], vocabulary.indicators()
    )
    saved_df = OutputFolder(spark, output_dir)["application_one_hot"].replace(
        indicators
    )
    return project(
        saved_df,
        [SOURCE, APPLICANT_KEY],
        {"indicators": typed_array(vocabulary.names, "int")},
    )


def one_hot_saved_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Fit and save a vocabulary on the training set, then reload it to encode the test set."""
    train, test = read_tables(spark, data_dir, APPLICATION_TABLES).values()
    vocabulary_table = OutputFolder(spark, output_dir)["vocabulary"]
    Encoding(
        vocabularies=fit_vocabularies(get_application_categoricals(train), max_levels)
    ).save(vocabulary_table)
    return encode_new_applications(test, Encoding.load(vocabulary_table))


def encode_new_applications(applications: DataFrame, encoding: Encoding) -> DataFrame:
    """Return one-hot ``indicators`` and the unseen category count for each eligible application."""
    vocabulary = encoding.vocabulary("application")
    known_categories = {
        name: vocabulary.categories(name) for name in indicator_columns(applications)
    }
    encoding_exprs = {
        "indicators": f"CAST({array(vocabulary.indicators().values())} AS ARRAY<INT>)",
        "unseen_count": unseen_count(known_categories),
    }
    return project(filter_eligible(applications), [APPLICANT_KEY], encoding_exprs)


def history_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-applicant category shares of credits, previous applications and loan months."""
    categoricals = get_history_categoricals(
        read_tables(
            spark, data_dir, ["bureau", "previous_application", "pos_cash_balance"]
        )
    )
    counts = {
        name: _count_rows_per_level(spec.frame, spec.columns)
        for name, spec in categoricals.items()
    }
    return union_tagged(counts, "table_name").selectExpr(
        "table_name",
        APPLICANT_KEY,
        "column_name",
        "category",
        "level_rows / all_rows AS share",
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-applicant shares of each monthly bureau status, weighting credits equally."""
    credits, balances = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    counts = checkpoint_frame(count_levels(balances, ["status"], [BUREAU_CREDIT_KEY]))
    month_counts = roll_up(counts, BUREAU_CREDIT_KEY, {"months": "sum(frequency)"})
    applicant_credits = credits.select(APPLICANT_KEY, BUREAU_CREDIT_KEY).join(
        month_counts, BUREAU_CREDIT_KEY, "left"
    )
    credit_counts = roll_up(
        applicant_credits,
        APPLICANT_KEY,
        {"column_name": "'status'", "credits": "count(months)"},
    )
    group_keys = [APPLICANT_KEY, "column_name", "category"]
    aggregates = {"shares": "sum(frequency / months)"}
    share_sums = summarize(
        counts.join(applicant_credits, BUREAU_CREDIT_KEY), group_keys, aggregates
    )
    return densify_levels(
        credit_counts, sum_level_counts(counts, ["status"]), share_sums, APPLICANT_KEY
    ).selectExpr(
        APPLICANT_KEY,
        "category AS status",
        "try_divide(coalesce(shares, 0), credits) AS share",
    )


def credit_card_status_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five aggregates of the monthly 0/1 status indicator per cardholder and status."""
    counts = _count_rows_per_level(
        read_table(spark, data_dir, "credit_card_balance"), ["status"]
    )
    aggregates = {
        f"indicator_{name}": indicator_aggregate(name, "level_rows", "all_rows")
        for name in AGG_FUNCTIONS
    }
    return project(counts, [APPLICANT_KEY], {"status": "category"} | aggregates)


def _count_rows_per_level(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each applicant's rows per category level (``level_rows``) and in total (``all_rows``).

    Only observed applicant-level pairs are counted. Missing pairs are zero-filled afterwards.
    """
    counts = checkpoint_frame(count_levels(history, columns, [APPLICANT_KEY]))
    applicant_counts = drop_null_rows(counts, [APPLICANT_KEY])
    totals = summarize(
        applicant_counts, [APPLICANT_KEY, "column_name"], {"all_rows": "sum(frequency)"}
    )
    dense_counts = densify_levels(
        totals, sum_level_counts(counts, columns), applicant_counts, APPLICANT_KEY
    )
    return project(
        dense_counts,
        [*totals.columns, "category"],
        {"level_rows": "coalesce(frequency, 0)"},
    )
