"""Streaming results match the batch jobs across micro-batches, restarts and replays."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.features.table import HEADLINE_FEATURES
from riskloom.plans import features, features_sql, profiles_sql, streams
from riskloom.plans.ingest_sql import validated_lines_sql
from riskloom.sources.store import StoredTable
from riskloom.sources.tables import MissingColumnError, read_table
from tests.support import assert_matches_sql, assert_rows, table


@contextmanager
def stopping_after_the_first_write():
    """Fail the stream after a micro-batch is written but before Spark commits the checkpoint."""
    original_publish = StoredTable._publish

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "_publish", publish_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield


@pytest.fixture
def feed(spark, tmp_path, output):
    """Return a helper that streams rows in two batches, failing and restarting on the second."""

    def run(job, df, first_batch_filter: str, **kwargs):
        kwargs |= {"inbox": str(tmp_path / "inbox"), "output_dir": output.path}
        df.filter(first_batch_filter).write.parquet(kwargs["inbox"])
        job(spark, **kwargs)
        df.filter(f"NOT ({first_batch_filter})").write.mode("append").parquet(
            kwargs["inbox"]
        )
        with stopping_after_the_first_write():
            job(spark, **kwargs)
        return job(spark, **kwargs)

    return run


def test_installment_features(spark, odd_dir, feed):
    result_df = feed(
        streams.follow_payments,
        read_table(spark, odd_dir, "installments_payments"),
        "hash(*) > 0",
    )
    assert_matches_sql(result_df, features_sql.INSTALLMENT_FEATURES, odd_dir)


def test_target_rates(spark, odd_dir, feed):
    result_df = feed(
        streams.follow_outcomes,
        read_table(spark, odd_dir, "application_train"),
        "hash(*) > 0",
    )
    assert_matches_sql(result_df, profiles_sql.TARGET_RATE_BY_CATEGORY, odd_dir)


def test_late_arriving_month_updates_all_status_rows_for_credit(spark, feed):
    rows = [
        (1, -1, "C"),
        (1, -1, "C"),
        (1, -2, None),
        (2, -1, "X"),
        (1, -90, None),
        (3, -50, "c"),
    ]
    columns = ("sk_id_bureau", "months_balance", "status")
    balances_df = table(
        spark, "bureau_balance", *(dict(zip(columns, row)) for row in rows)
    )
    assert_rows(
        feed(streams.follow_bureau_balances, balances_df, "months_balance > -10"),
        [
            (1, "C", -90, -1, 4, 2, 0.5),
            (1, None, -90, -1, 4, 2, 0.5),
            (2, "X", -1, -1, 1, 1, 1.0),
            (3, "c", -50, -50, 1, 1, 1.0),
        ],
    )


def test_micro_batch_reads_only_affected_buckets(spark, tmp_path, output):
    def ingest_balances(credit_ids) -> None:
        rows = (
            {"sk_id_bureau": n, "months_balance": -1, "status": "C"} for n in credit_ids
        )
        table(spark, "bureau_balance", *rows).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        streams.follow_bureau_balances(spark, f"{tmp_path}/inbox", output.path)

    ingest_balances(range(100))
    rollup_table = output["bureau_balance_rollup"]
    files = Path(rollup_table.path).rglob("*.parquet")
    other_files = [
        f for f in files if 7 not in pq.read_table(f)["sk_id_bureau"].to_pylist()
    ]
    assert len(other_files) == 7
    # Corrupt the other buckets' files so the job fails if it reads any of them.
    for file in other_files:
        file.write_bytes(b"not Parquet")
    ingest_balances([7])
    result_df = rollup_table.snapshot().rows_of(spark.range(7, 8).toDF("sk_id_bureau"))
    assert_rows(result_df, [(7, "C", -1, -1, 2, 2, 1.0)])


def test_missing_columns_fail_stream_until_file_is_fixed(spark, tmp_path, output):
    payment = {"sk_id_curr": 1, "days_instalment": -9.0, "days_entry_payment": -2.0}
    rows = table(spark, "installments_payments", payment).toArrow()
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    pq.write_table(rows, inbox / "a.parquet")
    pq.write_table(rows.drop(["sk_id_curr", "days_entry_payment"]), inbox / "b.parquet")
    expected_error = "b.parquet lacks the columns sk_id_curr, days_entry_payment$"
    with pytest.raises(MissingColumnError, match=expected_error):
        streams.follow_payments(spark, str(inbox), output.path)
    assert not output["installment_features"].exists()
    pq.write_table(rows, inbox / "b.parquet")
    result_df = streams.follow_payments(spark, str(inbox), output.path)
    assert_rows(result_df.select("instal_count", "instal_new_ins_dpd_sum"), [(2, 14.0)])


def test_payment_files(spark, odd_dir, output, feed):
    lines_df = read_table(spark, odd_dir, "csv_lines")
    valid_df = feed(
        streams.follow_payment_files, lines_df, "file_name LIKE '%1.csv'", as_lines=True
    )
    for df, reason in (
        (valid_df, "NULL"),
        (output["payment_quarantine"].read(), "NOT NULL"),
    ):
        expected = f"""SELECT {", ".join(df.columns)}
                       FROM {validated_lines_sql("payment")} WHERE reason IS {reason}"""
        assert_matches_sql(df, expected, odd_dir)


def test_redelivered_file_is_quarantined(spark, output, feed):
    base = {"file_name": "a.csv", "feed": "payment"}
    lines = enumerate(["SK_ID_CURR", "7", "8", "9"], start=1)
    lines_df = table(
        spark, "csv_lines", *(base | {"line_no": n, "line_text": x} for n, x in lines)
    )
    payments_df = feed(
        streams.follow_payment_files, lines_df, "line_no <= 2", as_lines=True
    )
    assert_rows(payments_df.select("sk_id_curr"), [(7,)])
    quarantined_df = output["payment_quarantine"].read().select("line_text", "reason")
    assert_rows(quarantined_df, [("8", "repeated_file"), ("9", "repeated_file")])


def test_csv_files_are_ingested_incrementally(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # The amount "1O" (letter O) is deliberately malformed test data.
    for name, text in {
        "a": "SK_ID_CURR\n\n7\n",
        "b": "AMT_PAYMENT,SK_ID_CURR\n1O,8\n2,9",
    }.items():
        (inbox / f"{name}.csv").write_text(text)
        payments_df = streams.follow_payment_files(spark, str(inbox), output.path)
    assert_rows(
        payments_df.select("line_no", "sk_id_curr", "amt_payment"),
        [(3, 7, None), (3, 9, 2.0)],
    )
    assert_rows(
        output["payment_quarantine"].read().select("line_no", "reason"),
        [(2, "bad_number")],
    )


def test_application_enrichment(spark, odd_dir, output, feed):
    features.history_features(spark, odd_dir, output.path)
    input_df = read_table(spark, odd_dir, "application_test")
    result_df = feed(
        streams.enrich_arrivals, input_df, "hash(*) > 0", history_dir=output.path
    )
    columns = ["sk_id_curr", *features_sql.APPLICATION_DERIVED, *HEADLINE_FEATURES]
    expected = f"SELECT {', '.join(columns)} FROM {features_sql.WIDE_TABLE} WHERE source = 'test'"
    assert_matches_sql(result_df.select(columns), expected, odd_dir)
