"""Jobs that ingest CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import is_in
from riskloom.operators.columns import project
from riskloom.operators.profile import control_totals
from riskloom.operators.rows import filter_by_value
from riskloom.plans.features import APPLICATION_VALUES, DEBUG_ROW_CAP
from riskloom.runtime import cached, map_concurrently
from riskloom.sources.deliveries import (
    LINE_ID,
    CsvDelivery,
    accepted,
    read_lines,
    get_rejected_lines,
)
from riskloom.sources.schemas import (
    APPLICANT_KEY,
    APPLICATION_TRAIN,
    FEED_SCHEMAS,
    LABEL,
    declared_columns,
)
from riskloom.sources.store import OutputFolder
from riskloom.sources.tables import read_table, read_tables


def ingest_feed(lines_df: DataFrame, feed: str, output: OutputFolder) -> DataFrame:
    """Write valid lines to the typed table ``<feed>`` and invalid ones to ``<feed>_quarantine``."""
    delivery = CsvDelivery(filter_by_value(lines_df, "feed", feed))
    with cached(
        delivery.check(feed, FEED_SCHEMAS[feed], APPLICANT_KEY)
    ) as validated_df:
        output[f"{feed}_quarantine"].replace(get_rejected_lines(validated_df))
        return output[feed].replace(accepted(validated_df))


def load_csv_files(
    spark: SparkSession, path: str, feed: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files for the "application" or "payment" feed, quarantining invalid lines."""
    return ingest_feed(
        read_lines(spark, path, feed), feed, OutputFolder(spark, output_dir)
    )


def application_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the application CSV files into one typed table, quarantining invalid lines."""
    applications_df = ingest_feed(
        read_table(spark, data_dir, "csv_lines"),
        "application",
        OutputFolder(spark, output_dir),
    )
    string_cols = declared_columns(APPLICATION_TRAIN, "string")
    return project(
        applications_df,
        [*LINE_ID, APPLICANT_KEY, LABEL, *string_cols],
        APPLICATION_VALUES,
    )


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected lines to ``quarantine`` and per-file counts to ``line_counts``."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    delivery = CsvDelivery(lines_df.filter(is_in("feed", FEED_SCHEMAS)))
    output = OutputFolder(spark, output_dir)
    quarantine_df = output["quarantine"].replace(
        delivery.rejected_lines(FEED_SCHEMAS, APPLICANT_KEY)
    )
    counts_df = delivery.files.join(
        quarantine_df.groupBy("file_name").count(), "file_name", "left"
    )
    count_exprs = {
        "accepted_lines": "data_lines - coalesce(count, 0)",
        "rejected_lines": "coalesce(count, 0)",
    }
    output["line_counts"].replace(
        project(counts_df, ["file_name", "feed", "data_lines"], count_exprs)
    )
    return quarantine_df


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all of its values."""
    return CsvDelivery(read_table(spark, data_dir, "csv_lines")).infer_types()


def csv_head(
    spark: SparkSession, data_dir: str, row_cap: int = DEBUG_ROW_CAP
) -> DataFrame:
    """Return the first ``row_cap`` data lines of each CSV file, with their per-file row index."""
    return CsvDelivery(read_table(spark, data_dir, "csv_lines")).head(row_cap)


def load_csv_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load the eight sources (CSV with headers) into typed tables and return control totals.

    The output directory can then be used as the input for every other job.
    """
    sources = read_tables(spark, data_dir, multi_line=multi_line)
    output = OutputFolder(spark, output_dir)
    saved_dfs = map_concurrently(
        spark, lambda name: output[name].replace(sources[name]), sources
    )
    return control_totals(dict(zip(sources, saved_dfs)))
