"""Tests for reading source tables and CSV files, and ingesting CSV deliveries."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from riskloom.plans import ingest
from riskloom.runtime import create_local_frame
from riskloom.sources.csv_files import write_csv
from riskloom.sources.deliveries import CsvDelivery, read_lines
from riskloom.sources.schemas import BUREAU_BALANCE, SOURCE_TABLES
from riskloom.sources.tables import (
    MissingColumnError,
    conform_to_schema,
    read_path,
    read_table,
    read_tables,
)
from tests.support import INF, NAN, assert_rows, data_folder, rows_of


def test_conform_to_schema_normalizes_columns_and_keeps_extras(spark):
    schema = "Extra double, STATUS string, MONTHS_BALANCE int, SK_ID_BUREAU bigint, seen boolean"
    conformed_df = conform_to_schema(
        create_local_frame(spark, [(NAN, "C", -1, 7, True)], schema), BUREAU_BALANCE
    )
    assert conformed_df.columns == [
        "sk_id_bureau",
        "months_balance",
        "status",
        "extra",
        "seen",
    ]
    assert [dtype for _name, dtype in conformed_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "double",
        "int",
    ]
    assert_rows(conformed_df, [(7, -1, "C", None, 1)])


def test_missing_table_or_column_fails_fast(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="bureau_balance"):
        read_table(spark, tmp_path, "bureau_balance")
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU,STATUS\n1,C\n")
    with pytest.raises(MissingColumnError, match="months_balance"):
        read_table(spark, tmp_path, "bureau_balance")


def test_csv_header_matching_ignores_case_and_order(spark, tmp_path):
    text = 'STATUS,Months_Balance,POINTS,SK_ID_BUREAU\n0,NA,1,5000000000\n" XNA,""x"" ",-2,n/a,\n'
    (tmp_path / "Bureau_Balance.csv").write_text(text)
    assert_rows(
        read_table(spark, tmp_path, "bureau_balance"),
        [(5_000_000_000, None, "0", 1.0), (None, -2, ' XNA,"x" ', None)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_error_reports_column_and_value(spark, tmp_path, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    (tmp_path / "bureau_balance.csv").write_text(
        "SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n1,soon,C\n"
    )
    with pytest.raises(Exception, match="MONTHS_BALANCE is not a bigint: soon"):
        read_table(spark, tmp_path, "bureau_balance").collect()


@pytest.mark.parametrize("kind", ["double", "string"])
def test_integer_cast_accepts_integral_floats_and_rejects_fractions(spark, kind):
    def conform_months_balance(*values):
        df = create_local_frame(spark, [(value,) for value in values], "x double")
        source_df = df.selectExpr(
            "1 AS sk_id_bureau", f"{kind}(x) AS months_balance", "'C' AS status"
        )
        return conform_to_schema(source_df, BUREAU_BALANCE).select("months_balance")

    assert_rows(
        conform_months_balance(-3.0, 5e9, None), [(-3,), (5_000_000_000,), (None,)]
    )
    with pytest.raises(Exception, match="months_balance is not a bigint: 1.5"):
        conform_months_balance(1.5).collect()


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    csv_dir = tmp_path / "parts.csv"
    csv_dir.mkdir()
    (csv_dir / "1.csv").write_text("A,B\n1,2\n")
    (csv_dir / "2.csv").write_text("B,A\n3,4\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_path(spark, csv_dir).collect()


def test_schema_inference_uses_all_rows(spark, tmp_path):
    lines = ["whole,gap,late_text,none", *["1,2,3,"] * 5000, "4,NA,XNA,NULL"]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    dtypes = [dtype for _name, dtype in read_path(spark, tmp_path / "t.csv").dtypes]
    assert dtypes == ["bigint", "double", "string", "double"]


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    texts = [
        " a ",
        " ",
        'b,"c"',
        "\\",
        '\\"',
        "#d",
        "e\nf",
        "g\r\nh",
        "😀",
        "XNA",
        None,
    ]
    numbers = [0.1 + 0.2, 1e-310, INF, -INF, 1e22, None]
    rows = [(text, number, 2**63 - 1) for text in texts for number in numbers]
    df = create_local_frame(spark, rows, "text string, number double, id bigint")
    write_csv(df, f"{tmp_path}/t.csv")
    assert set(
        rows_of(read_path(spark, tmp_path / "t.csv", df.schema, multi_line=True))
    ) == set(rows)


def test_ingested_csv_sources_are_readable_by_downstream_jobs(spark, tmp_path, output):
    sources = read_tables(spark, data_folder("sf0.001"))
    for name, df in sources.items():
        write_csv(df, f"{tmp_path}/{name}.csv")
    for _run in range(2):
        totals = ingest.load_csv_sources(spark, tmp_path, output.path).collect()
    loaded_tables = read_tables(spark, output.path)
    for name in SOURCE_TABLES:
        assert_rows(loaded_tables[name], sources[name].replace("", None), absolute=0)
        assert {row.row_count for row in totals if row.table_name == name} == {
            sources[name].count(),
        }


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", "2000")
    files = {
        "a.csv": [f"line {n}" * (n % 3) for n in range(1, 2000)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    numbered_lines = read_lines(spark, tmp_path, "payment").collect()
    assert_rows(
        [
            (Path(row.file_name).name, row.line_no, row.line_text)
            for row in numbered_lines
        ],
        [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
    )


def test_invalid_lines_are_quarantined_with_first_matching_reason(
    spark, tmp_path, output
):
    # Synthetic test data with deliberately malformed lines.
    lines = [
        "",
        "AMT_PAYMENT,sk_id_curr,NOTE",
        '1,"2,x,y,z',
        "x,2,,",
        "x,y",
        "1,NA",
        '1e2,7,"a,b"',
        "NA,8",
    ]
    (tmp_path / "payments.csv").write_text("\n".join(lines))
    for _run in range(2):
        loaded_df = ingest.load_csv_files(
            spark, f"{tmp_path}/payments.csv", "payment", output.path
        )
    assert_rows(
        loaded_df.select("line_no", "sk_id_curr", "amt_payment"),
        [(7, 7, 100.0), (8, 8, None)],
    )
    assert_rows(
        output["payment_quarantine"]
        .read()
        .select("line_no", "reason", "column_name", "line_text"),
        [
            (3, "broken_quote", None, lines[2]),
            (4, "too_many_fields", None, lines[3]),
            (5, "bad_number", "amt_payment", lines[4]),
            (6, "missing_key", None, lines[5]),
        ],
    )


def test_accepted_and_rejected_line_counts_reconcile(spark, odd_dir, output):
    rejected_count = ingest.csv_rejected_lines(spark, odd_dir, output.path).count()
    counts = {row.file_name: row[2:] for row in output["line_counts"].read().collect()}
    assert counts["reordered.csv"] == (15, 3, 12)
    assert counts["header_only.csv"] == (0, 0, 0)
    assert "other.csv" not in counts
    assert (
        sum(rejected for _total, _accepted, rejected in counts.values())
        == rejected_count
    )


def test_head_limits_rows_per_file(spark, odd_dir):
    head_df = (
        CsvDelivery(read_table(spark, odd_dir, "csv_lines"))
        .head(2)
        .filter("file_name LIKE '%er%.csv'")
    )
    assert_rows(
        head_df.select("file_name", "index"),
        [(name, index) for name in ("reordered.csv", "other.csv") for index in (0, 1)],
    )


def test_score_files_have_uppercase_header(spark, output):
    output["scores"].replace_as_csv(
        create_local_frame(spark, [(7, 0.25)], "sk_id_curr bigint, target double")
    )
    (csv_dir,) = output["scores"].folders()
    (part_file,) = Path(csv_dir).glob("*.csv")
    assert list(csv.reader(part_file.read_text().splitlines())) == [
        ["SK_ID_CURR", "TARGET"],
        ["7", "0.25"],
    ]
