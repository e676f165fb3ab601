"""Exactly-once streaming ingestion of payment CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.columns import with_columns
from riskloom.operators.joins import LookupTable
from riskloom.operators.rows import filter_by_value, union_all
from riskloom.runtime import cached
from riskloom.sources.deliveries import (
    CsvDelivery,
    accepted,
    number_lines,
    get_rejected_lines,
)
from riskloom.sources.schemas import APPLICANT_KEY, FEED_SCHEMAS
from riskloom.sources.store import OutputFolder
from riskloom.streaming.runner import append_once, has_batch, start

FEED = "payment"
PAYMENTS = "payments"
QUARANTINE = "payment_quarantine"
LOADED_FILES = "payment_files"


def load_payment_files(
    lines: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Append valid incoming lines to ``payments`` and invalid ones to ``payment_quarantine``.

    ``lines`` is a stream of either numbered lines or text files from ``with_file_metadata``.
    A file must not span micro-batches. ``payment_files`` tracks the loaded files, and lines
    from a redelivered file are quarantined with the reason ``repeated_file``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not has_batch(output[LOADED_FILES], batch_id):
            numbered_lines = (
                batch_df if "line_no" in batch_df.columns else number_lines(batch_df)
            )
            _load_batch(numbered_lines, batch_id, output)

    return start(
        filter_by_value(lines, "feed", FEED),
        output,
        PAYMENTS,
        process_batch,
        interval=interval,
    )


def _load_batch(lines: DataFrame, batch_id: int, output: OutputFolder) -> None:
    """Load a micro-batch, recording its files last so a retry does not treat them as duplicates."""
    duplicate_dfs = []
    if output[LOADED_FILES].exists():
        loaded_files = LookupTable(
            output[LOADED_FILES].read().select("file_name"), ["file_name"]
        )
        duplicate_dfs.append(
            with_columns(loaded_files.restrict(lines), {"reason": "'repeated_file'"})
        )
        lines = loaded_files.attach_to(lines, "left_anti")
    delivery = CsvDelivery(lines)
    with cached(
        delivery.check(FEED, FEED_SCHEMAS[FEED], APPLICANT_KEY)
    ) as checked_lines:
        append_once(output[PAYMENTS], accepted(checked_lines), batch_id)
        append_once(
            output[QUARANTINE],
            union_all([get_rejected_lines(checked_lines), *duplicate_dfs]),
            batch_id,
        )
    append_once(
        output[LOADED_FILES], delivery.files.select("file_name", "data_lines"), batch_id
    )
