"""Jobs that incrementally update stored tables with new bureau reports and monthly card data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.bureau import FEATURE_FAMILIES
from riskloom.features.bureau_updates import (
    merge_updates,
    refresh_bureau_features,
    store_bureau_features,
    with_lineage_columns,
)
from riskloom.features.card_deliveries import merge_card_delivery
from riskloom.plans.features import pack_feature_families
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    BUREAU_CREDIT_KEY,
    CREDIT_CARD_BALANCE,
)
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_path, read_tables


def bureau_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert updates into the stored ``bureau`` table, initializing it from the input if absent.

    Keeps the latest record for each credit. Updates with no credit ID go to ``bureau_quarantine``.
    """
    credits, updates = read_tables(
        spark, data_dir, ["bureau", "bureau_updates"]
    ).values()
    output = OutputFolder(spark, output_dir)
    if not output["bureau"].exists():
        output["bureau"].replace(with_lineage_columns(credits), key=BUREAU_CREDIT_KEY)
    return merge_updates(output["bureau"], updates, output["bureau_quarantine"])


def bureau_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the stored ``bureau_features`` only for applicants affected by bureau updates.

    The first run builds the features from the input and stores the underlying credits in
    ``refreshed_credits``. Later runs resume from that state, so each can apply new updates.
    """
    table_names = ["bureau", "bureau_updates", "bureau_balance"]
    credits, updates, balances = read_tables(spark, data_dir, table_names).values()
    output = OutputFolder(spark, output_dir)
    stored_credits = output["refreshed_credits"]
    if not stored_credits.exists():
        store_bureau_features(output, credits, balances)
        stored_credits.replace(with_lineage_columns(credits), key=BUREAU_CREDIT_KEY)
    refreshed = refresh_bureau_features(output, stored_credits, updates, balances)
    return pack_feature_families(refreshed, [APPLICANT_KEY], FEATURE_FAMILIES)


def add_card_months(
    spark: SparkSession, path: str, delivery: str, output_dir: str
) -> DataFrame:
    """Merge monthly balances at ``path`` into ``credit_card_features`` without rereading history.

    ``delivery`` identifies the batch. A delivery that has already been merged is skipped.
    """
    feature_table = OutputFolder(spark, output_dir)["credit_card_features"]
    return merge_card_delivery(
        feature_table, read_path(spark, path, CREDIT_CARD_BALANCE), delivery
    )
