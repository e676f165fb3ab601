"""Tests that check reports on a small dataset against hand-calculated results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from riskloom.plans import categories, quality, risk
from riskloom.sources.schemas import SOURCE_TABLES
from tests.support import assert_rows, table

ROWS = {
    "application_train": [{"sk_id_curr": n, "target": int(n == 3)} for n in (1, 2, 3)],
    "application_test": [{"sk_id_curr": 4}],
    "bureau": [
        {"sk_id_bureau": credit_id, "sk_id_curr": applicant_id}
        for credit_id, applicant_id in enumerate([1, 1, 1, 2, 9, 9, None], start=10)
    ],
    "bureau_balance": [
        {"sk_id_bureau": credit_id, "status": status}
        for credit_id, status in [(10, "C"), (11, "X"), (11, "X"), (11, "C"), (99, "0")]
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("by_hand")
    for name in SOURCE_TABLES:
        pq.write_table(
            table(spark, name, *ROWS.get(name, [])).toArrow(), path / f"{name}.parquet"
        )
    return str(path)


def test_key_integrity(spark, folder):
    assert_rows(
        quality.key_integrity_report(spark, folder).filter("row_count > 0"),
        [
            ("bureau", "sk_id_curr", 7, 1, 2, 1, 2, 3),
            ("bureau_balance", "sk_id_bureau", 5, 0, 1, 1, 5, 3),
        ],
    )


def test_history_coverage(spark, folder):
    report = risk.history_coverage_by_target(spark, folder)
    assert_rows(
        report.filter("table_name = 'bureau' OR covered > 0"),
        [
            ("bureau", "repaid", 2, 2, 1.0, 2.0, 2.0, 3),
            ("bureau", "defaulted", 1, 0, 0.0, None, None, None),
            ("bureau", "unlabelled", 1, 0, 0.0, None, None, None),
            ("bureau_balance", "repaid", 2, 1, 0.5, 4.0, 4.0, 4),
        ],
    )


def test_status_shares_weight_credits_equally(spark, folder):
    shares = {"C": 2 / 3, "X": 1 / 3, "0": 0.0, None: 0.0}
    expected = [(1, *share) for share in shares.items()]
    expected += [
        (applicant_id, status, None) for applicant_id in (2, 9) for status in shares
    ]
    assert_rows(categories.bureau_status_shares(spark, folder), expected)
