"""Streaming jobs that incrementally maintain rollups and target rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskloom.features import installments
from riskloom.features.block import Block
from riskloom.operators.categories import count_categories, label_rates
from riskloom.operators.profile import infer_column_roles, columns_with_role
from riskloom.operators.rollup import roll_up, summarize
from riskloom.operators.rows import drop_null_rows
from riskloom.runtime import checkpoint_frame
from riskloom.sources.schemas import APPLICANT_KEY, BUREAU_CREDIT_KEY, LABEL
from riskloom.sources.store import OutputFolder
from riskloom.streaming.runner import batch_notes, has_batch, start

INSTALLMENT_FEATURES = "installment_features"
BALANCE_ROLLUP = "bureau_balance_rollup"
TARGET_RATES = "target_rates"


def maintain_installment_features(
    payments: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``installment_features`` to match the batch feature block over all payments so far.

    Spark's state store holds each applicant's running aggregates, and each batch upserts only the
    applicants it changed. The rows are totals, not increments, so replaying a batch is idempotent.
    """
    enriched_payments = installments.enrich_payments(payments)
    features = roll_up(enriched_payments, APPLICANT_KEY, installments.MEASURES)
    layout = Block(
        INSTALLMENT_FEATURES, features, {"instal": installments.MEASURES}
    ).layout()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        output[INSTALLMENT_FEATURES].upsert(batch_df, [APPLICANT_KEY], notes=layout)

    return start(
        features, output, INSTALLMENT_FEATURES, upsert_batch, "update", interval
    )


def maintain_balance_rollup(
    balances: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Maintain each credit's month range and status distribution in ``bureau_balance_rollup``.

    The output table also holds the aggregation state. Each micro-batch is aggregated together
    with the stored rows for the affected credits, and the result is upserted.
    """
    table = output[BALANCE_ROLLUP]
    monthly_statuses = drop_null_rows(balances, [BUREAU_CREDIT_KEY]).selectExpr(
        BUREAU_CREDIT_KEY,
        "status",
        "months_balance AS months_balance_min",
        "months_balance AS months_balance_max",
        "1L AS status_rows",
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(table, batch_id):
            return
        if table.exists():
            credit_keys = checkpoint_frame(
                batch_df.select(BUREAU_CREDIT_KEY).distinct()
            )
            batch_df = batch_df.unionByName(
                table.snapshot().rows_of(credit_keys).select(batch_df.columns)
            )
        table.upsert(
            _merge_status_counts(batch_df),
            [BUREAU_CREDIT_KEY],
            notes=batch_notes(batch_id),
        )

    return start(
        monthly_statuses, output, BALANCE_ROLLUP, merge_batch, interval=interval
    )


def _merge_status_counts(partial_counts: DataFrame) -> DataFrame:
    """Combine partial counts into one row per credit and status, with the credit's totals."""
    aggregations = {
        "_first": "min(months_balance_min)",
        "_last": "max(months_balance_max)",
        "status_rows": "sum(status_rows)",
    }
    credit_window = Window.partitionBy(BUREAU_CREDIT_KEY)
    total_rows = F.sum("status_rows").over(credit_window)
    return summarize(
        partial_counts, [BUREAU_CREDIT_KEY, "status"], aggregations
    ).select(
        BUREAU_CREDIT_KEY,
        "status",
        F.min("_first").over(credit_window).alias("months_balance_min"),
        F.max("_last").over(credit_window).alias("months_balance_max"),
        total_rows.alias("months_balance_size"),
        "status_rows",
        (col("status_rows") / total_rows).alias("share"),
    )


def maintain_target_rates(
    applications: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Maintain each application category's frequency, share and default rate in ``target_rates``."""
    categorical_columns = columns_with_role(
        infer_column_roles(applications, [APPLICANT_KEY, LABEL]), "categorical"
    )

    def overwrite_rates(counts: DataFrame, _batch_id: int) -> None:
        output[TARGET_RATES].replace(label_rates(checkpoint_frame(counts), LABEL))

    counts = count_categories(applications, categorical_columns, LABEL)
    return start(counts, output, TARGET_RATES, overwrite_rates, "complete", interval)
