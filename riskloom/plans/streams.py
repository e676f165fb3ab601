"""Streaming jobs that read files from an ``inbox`` directory (Parquet, except for CSV ingestion).

Each job processes any new files and returns its output table. With a trigger ``interval``, such
as "1 minute", it keeps running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.deliveries import with_file_metadata
from riskloom.sources.store import OutputFolder
from riskloom.streaming import applications, payment_files, rollups
from riskloom.streaming.runner import finish, read_stream


def follow_payments(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each applicant's instalment features from the payment stream."""
    payments = read_stream(spark, inbox, "installments_payments")
    output = OutputFolder(spark, output_dir)
    finish(rollups.maintain_installment_features(payments, output, interval))
    return output[rollups.INSTALLMENT_FEATURES].read()


def follow_bureau_balances(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update each bureau credit's month range and status shares from new balances."""
    balances = read_stream(spark, inbox, "bureau_balance")
    output = OutputFolder(spark, output_dir)
    finish(rollups.maintain_balance_rollup(balances, output, interval))
    return output[rollups.BALANCE_ROLLUP].read()


def follow_outcomes(
    spark: SparkSession, inbox: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Incrementally update default rates by category from new labelled applications."""
    labelled_stream = read_stream(spark, inbox, "application_train")
    output = OutputFolder(spark, output_dir)
    finish(rollups.maintain_target_rates(labelled_stream, output, interval))
    return output[rollups.TARGET_RATES].read()


def follow_payment_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    interval: str | None = None,
    as_lines: bool = False,
) -> DataFrame:
    """Ingest payment CSV files as they arrive, quarantining invalid lines.

    With ``as_lines``, ``inbox`` instead holds Parquet tables with the lines of complete CSV files.
    """
    if as_lines:
        lines = read_stream(spark, inbox, "csv_lines")
    else:
        lines = with_file_metadata(spark.readStream.text(inbox), payment_files.FEED)
    output = OutputFolder(spark, output_dir)
    finish(payment_files.load_payment_files(lines, output, interval))
    return output[payment_files.PAYMENTS].read()


def enrich_arrivals(
    spark: SparkSession,
    inbox: str,
    history_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Enrich incoming applications with derived columns and stored history features."""
    application_stream = read_stream(spark, inbox, "application_test")
    output = OutputFolder(spark, output_dir)
    history_store = OutputFolder(spark, history_dir)
    query = applications.enrich_applications(
        application_stream, history_store, output, interval=interval
    )
    finish(query)
    return output[applications.ENRICHED].read()


def score_application_stream(
    spark: SparkSession,
    inbox: str,
    model_dir: str,
    history_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming applications using stored models and history features."""
    application_stream = read_stream(spark, inbox, "application_test")
    output = OutputFolder(spark, output_dir)
    model_store = OutputFolder(spark, model_dir)
    history_store = OutputFolder(spark, history_dir)
    query = applications.score_applications(
        application_stream, model_store, history_store, output, interval
    )
    finish(query)
    return output[applications.SCORES].read()
