"""Application features: self-reported and other applicant data available at application time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.features.block import Block, level_features
from riskloom.functions.scalar import (
    bucketize,
    exceeds,
    negate,
    product,
    ratio,
    round_half_even,
    row_sum,
    sentinel_to_null,
    weighted_sum,
)
from riskloom.functions.sql import quote
from riskloom.operators.columns import (
    matching_columns,
    numeric_columns,
    project,
    string_columns,
    with_columns,
)
from riskloom.operators.encoding import Vocabulary, label_encode_expr, one_hot_encode
from riskloom.operators.ordering import with_row_index, with_range_bucket
from riskloom.operators.rows import exclude_value, union_tagged
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_CREDIT_KEY,
    LABEL,
    PREVIOUS_LOAN_KEY,
    UNKNOWN_DAY,
)

SOURCE = "source"
INDEX = "index"
SOURCE_ORDER = "_source_order"

# Row identifiers and the label. These must never be used as model features.
IDENTITY_COLUMNS = (SOURCE, APPLICANT_KEY, INDEX, LABEL)
NON_FEATURES = (*IDENTITY_COLUMNS, BUREAU_CREDIT_KEY, PREVIOUS_LOAN_KEY)

# Binary columns, which are label-encoded instead of one-hot encoded.
LABEL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")

UNKNOWN_GENDER = "XNA"
DOCUMENT_FLAG_PREFIX = "flag_doc"
DAYS_PER_YEAR = 365

# Upper bounds, in years, of age bands 1 to 5.
AGE_BAND_EDGES = (27, 40, 50, 65, 99)

# Product and weighted sum of the external credit scores.
EXTERNAL_SCORE_PRODUCT = product("ext_source_1", "ext_source_2", "ext_source_3")
EXTERNAL_SCORE_WEIGHTS = {"ext_source_2": 3, "ext_source_3": 4}
EXTERNAL_SCORE_WEIGHTED_SUM = weighted_sum(EXTERNAL_SCORE_WEIGHTS)


def union_applications(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test applications, tagging each row with its ``source``."""
    return union_tagged({"train": train, "test": test.drop(LABEL)}, SOURCE)


def with_index(applications: DataFrame) -> DataFrame:
    """Add ``index``, a zero-based row number within each source, ordered by applicant id."""
    bucketed_df = with_range_bucket(applications, APPLICANT_KEY, "_bucket")
    return with_row_index(
        bucketed_df, INDEX, [APPLICANT_KEY], ["_bucket"], [SOURCE]
    ).drop("_bucket")


def with_source_order(applications: DataFrame) -> DataFrame:
    """Add a sort key that, combined with the id, orders applications with training rows first."""
    return with_columns(applications, {SOURCE_ORDER: f"if({SOURCE} = 'train', 0, 1)"})


def filter_eligible(applications: DataFrame) -> DataFrame:
    """Drop the few applications marked with ``UNKNOWN_GENDER``; rows with NULL gender are kept."""
    return exclude_value(applications, "code_gender", UNKNOWN_GENDER)


def indicator_columns(applications: DataFrame) -> list[str]:
    """Return the string columns to one-hot encode."""
    return string_columns(applications, exclude=[SOURCE, *LABEL_ENCODED_COLUMNS])


def years_ago(days: str) -> str:
    """Return a SQL expression that converts a negative day offset to positive years."""
    return f"({negate(days)} / {DAYS_PER_YEAR})"


def age_band(days_birth: str) -> str:
    """Return a SQL expression for the age band: 1 to 5, or 0 if unknown or implausibly high."""
    return bucketize(years_ago(days_birth), AGE_BAND_EDGES)


def build_derived_columns(
    applications: DataFrame, true_age_bands: bool = False
) -> dict[str, str]:
    """Return the SQL expressions for the twelve derived columns.

    By default the age range only flags whether the age is known (1) or not (0), because existing
    models were trained that way. Set ``true_age_bands`` to use the five bands instead.
    """
    age_known = "int(days_birth IS NOT NULL)"
    document_flags = map(quote, matching_columns(applications, DOCUMENT_FLAG_PREFIX))
    return {
        "new_app_age": round_half_even(years_ago("days_birth")),
        "new_app_age_range": age_band("days_birth") if true_age_bands else age_known,
        "new_app_years_employed": years_ago("days_employed"),
        "new_app_credit_term": ratio("amt_credit", "amt_annuity"),
        "new_app_over_expect_credit": exceeds("amt_credit", "amt_goods_price"),
        "new_app_annuity_income_ratio": ratio("amt_annuity", "amt_income_total"),
        "new_app_employed_age_ratio": ratio("days_employed", "days_birth"),
        "new_app_total_docs": f"bigint({row_sum(document_flags)})",
        "new_app_ext_sources_prod": EXTERNAL_SCORE_PRODUCT,
        "new_app_ext_sources_weighted": EXTERNAL_SCORE_WEIGHTED_SUM,
        "new_app_income_to_employed_ratio": negate(
            ratio("amt_income_total", "days_employed")
        ),
        "new_app_income_to_birth_ratio": negate(
            ratio("amt_income_total", "days_birth")
        ),
    }


def enrich_applications(
    applications: DataFrame, true_age_bands: bool = False
) -> DataFrame:
    """Replace the ``days_employed`` sentinel with NULL and add the derived columns."""
    cleaned_df = with_columns(
        applications, {"days_employed": sentinel_to_null("days_employed", UNKNOWN_DAY)}
    )
    return with_columns(cleaned_df, build_derived_columns(cleaned_df, true_age_bands))


def build_application_block(
    applications: DataFrame,
    codes: Mapping[str, Sequence[str]],
    vocabulary: Vocabulary,
    true_age_bands: bool = False,
) -> Block:
    """Filter to eligible applications, add derived columns and encode categorical columns.

    All transformations are row-wise, so this works for training, batch scoring and streaming.
    """
    enriched_df = enrich_applications(filter_eligible(applications), true_age_bands)
    label_encoded_df = with_columns(
        enriched_df,
        {name: label_encode_expr(name, codes[name]) for name in LABEL_ENCODED_COLUMNS},
    )
    identity_columns = [
        name for name in IDENTITY_COLUMNS if name in label_encoded_df.columns
    ]
    measures = numeric_columns(label_encoded_df, exclude=NON_FEATURES)
    encoded_df = one_hot_encode(
        label_encoded_df, indicator_columns(label_encoded_df), vocabulary
    )
    return Block(
        "application_features",
        project(encoded_df, [*identity_columns, *measures, *vocabulary.names]),
        {"app": measures},
        level_features("application", vocabulary),
    )
