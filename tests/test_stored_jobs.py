"""Tests for the output tables written by the feature and profile jobs."""

from __future__ import annotations

import pytest

from riskloom import cli
from riskloom.plans import (
    categories_sql,
    features,
    features_sql,
    profiles,
    profiles_sql,
)
from riskloom.sources.csv_files import write_csv
from riskloom.sources.store import StoredTable
from tests.support import assert_matches_sql, assert_rows, rows_of, run_sql, table


def test_stored_feature_table_matches_feature_matrix(spark, odd_dir, output):
    for _run in range(2):
        features.feature_table(spark, odd_dir, output.path)
    features.feature_matrix(spark, odd_dir, output.path)
    stored_df = output["feature_table"].read().drop("index")
    feature_names = [
        name for _position, name in sorted(output["feature_names"].read().collect())
    ]
    assert stored_df.columns[3:] == feature_names
    assert feature_names[: len(features_sql.MEASURES)] == features_sql.MEASURES
    assert {
        "buro_credit_active_Closed_mean",
        "buro_status_nan_mean_mean",
        "cc_status_Running_var",
    } < {*feature_names}
    matrix_rows = [
        (*row[:3], [x if x is None else float(x) for x in row[3:]])
        for row in rows_of(stored_df)
    ]
    assert_rows(matrix_rows, run_sql(categories_sql.FEATURE_MATRIX, odd_dir))
    assert_matches_sql(
        output["block_shapes"].read(), categories_sql.FEATURE_BLOCK_SHAPES, odd_dir
    )


def test_feature_table_schema_matches_block_schemas(spark, odd_dir, output):
    features.feature_table(spark, odd_dir, output.path)
    features.application_features(spark, odd_dir, output.path)
    history_tables = [
        row.table_name
        for row in features.history_features(spark, odd_dir, output.path).collect()
    ]
    block_dtypes = {
        column
        for name in ["application_features", *history_tables]
        for column in output[name].read().dtypes
    }
    assert set(output["feature_table"].read().dtypes) == block_dtypes


def test_profile_report_stores_every_section(spark, odd_dir, output):
    profiles.application_profile_report(spark, odd_dir, output.path)
    for section in (
        "category_frequencies",
        "numeric_histograms",
        "kernel_density",
        "target_rate_by_category",
        "category_by_target",
        "numeric_by_target",
        "histograms_by_target",
        "density_by_target",
    ):
        assert_matches_sql(
            output[section].read(), getattr(profiles_sql, section.upper()), odd_dir
        )


def test_cli_profiles_arbitrary_csv_file(spark, tmp_path, output):
    (tmp_path / "loans.csv").write_text(
        "LOAN,Went Bad,AMT.DUE,REMARK\n1,0,5,a\n2,1,NA,b\n3,1,9,b\n"
    )
    arguments = [
        "--source",
        f"{tmp_path}/loans.csv",
        "--label",
        "Went Bad",
        "--key",
        "LOAN",
    ]
    cli.main(
        [
            "profile_table",
            *arguments,
            "--output-dir",
            output.path,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    assert_rows(
        StoredTable(spark, tmp_path / "result")
        .read()
        .select("column_name", "role", "distinct_count"),
        [
            ("loan", "none", 3),
            ("went bad", "none", 2),
            ("amt.due", "numeric", 2),
            ("remark", "none", 2),
        ],
    )
    assert_rows(
        output["numeric_by_target"].read(),
        [("amt.due", 0, 1, 5.0), ("amt.due", 1, 1, 9.0)],
    )
    assert output["category_frequencies"].read().isEmpty()


def test_profile_uses_specified_columns_and_bins(spark, tmp_path, output):
    (tmp_path / "t.csv").write_text(
        'ID,BAD,DUE,FEE,REMARK\n1,0,5,1,"a\nb"\n2,1,7,2,c\n3,1,9,3,c\n'
    )
    arguments = [
        "profile_table",
        "--source",
        f"{tmp_path}/t.csv",
        "--label",
        "BAD",
        "--key",
        "ID",
    ]
    arguments += [
        "--output-dir",
        output.path,
        "--multi-line",
        "--bins",
        "3",
        "--numeric",
        "DUE",
    ]
    cli.main([*arguments, "--categorical", "REMARK"])
    frequencies = output["category_frequencies"].read()[
        "column_name", "category", "frequency"
    ]
    assert_rows(frequencies, [("remark", "a\nb", 1), ("remark", "c", 2)])
    assert_rows(
        output["numeric_histograms"].read().select("column_name"), [("due",)] * 3
    )
    with pytest.raises(ValueError, match="no columns typo"):
        cli.main([*arguments, "--categorical", "typo"])


def test_feature_settings_apply_to_stored_block(spark, tmp_path, output):
    balances = table(
        spark, "pos_cash_balance", {"sk_id_curr": 1, "status": "two\nlines"}
    )
    write_csv(balances, f"{tmp_path}/pos_cash_balance.csv")

    def run_and_get_status_columns(*options: str) -> list[str]:
        dir_args = ["--data-dir", str(tmp_path), "--output-dir", output.path]
        cli.main(["pos_cash_features", *dir_args, "--multi-line", *options])
        return [
            name
            for name in output["pos_cash_features"].read().columns
            if "status" in name
        ]

    assert run_and_get_status_columns() == [
        "pos_status_two_lines_mean",
        "pos_status_nan_mean",
    ]
    assert run_and_get_status_columns("--no-history-missing-level") == [
        "pos_status_two_lines_mean"
    ]
    with pytest.raises(ValueError, match="more than 0 category levels"):
        run_and_get_status_columns("--max-levels", "0")
