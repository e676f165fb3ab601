"""Test that each job with a DuckDB reference query returns the same schema and rows as the query."""

from __future__ import annotations

import importlib
import pkgutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom import plans
from riskloom.cli import discover_jobs
from riskloom.features.settings import FeatureSettings
from riskloom.operators.encoding import MAX_LEVELS
from riskloom.plans.inputs import read_applications
from riskloom.sources.schemas import SCHEMAS
from tests.support import assert_matches_sql, get_physical_plan

JOBS = discover_jobs() | {"read_applications": read_applications}
STATEMENTS = {
    name.lower(): statement
    for module in pkgutil.iter_modules(plans.__path__, "riskloom.plans.")
    if module.name.endswith("_sql")
    for name, statement in vars(importlib.import_module(module.name)).items()
    if name.isupper() and name.lower() in JOBS
}


def check(spark, name: str, data_dir: str) -> None:
    tolerance = 1e-40 if "density" in name else 1e-12
    assert_matches_sql(
        JOBS[name](spark, data_dir), STATEMENTS[name], data_dir, absolute=tolerance
    )


def test_only_exempt_jobs_lack_reference_sql():
    jobs_without_sql = {
        name
        for name, job in JOBS.items()
        if name not in STATEMENTS
        and not job.__module__.endswith(("modelling", "streams"))
        and not name.startswith(("approx_", "load_"))
    }
    assert jobs_without_sql == {"add_card_months", "history_features", "profile_table"}


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    check(spark, name, odd_dir)


@pytest.fixture(scope="module")
def bare_dir(tmp_path_factory, odd_dir) -> str:
    """Write a dataset with a few labelled applications and all other tables empty."""
    data_dir = tmp_path_factory.mktemp("bare_tables")
    for name in SCHEMAS:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")
        pq.write_table(
            table[: 7 if name == "application_train" else 0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "bureau_features_refresh",
        "csv_rejected_lines",
        "feature_auc_screen",
        "feature_matrix",
        "grain_report",
        "history_coverage_by_target",
        "history_features_by_target",
        "key_integrity_report",
        "missing_profile",
        "train_test_category_shift",
    ],
)
def test_matches_sql_on_empty_tables(spark, bare_dir, name):
    check(spark, name, bare_dir)


@pytest.mark.parametrize(
    "name", ["feature_table", "debug_feature_table", "histograms_by_target"]
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "application_features",
        "auc_by_segment",
        "bureau_features_refresh",
        "bureau_upsert",
        "csv_head",
        "csv_rejected_lines",
        "density_by_target",
        "first_appearance_codes",
        "histograms_by_target",
        "payments_of_defaulters",
    ],
)
def test_matches_sql_without_broadcast_joins(spark, odd_dir, as_if_large, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["application_csv_load", "credit_card_features", "numeric_histograms"]
)
def test_matches_sql_without_ansi_mode(spark, odd_dir, setting, name):
    setting("spark.sql.ansi.enabled", "false")
    check(spark, name, odd_dir)


def test_matches_sql_with_histories_repartitioned_by_applicant(spark, odd_dir):
    matrix = JOBS["feature_matrix"](
        spark, odd_dir, features=FeatureSettings(gather_histories=True)
    )
    assert "_salt" in get_physical_plan(matrix)
    assert_matches_sql(matrix, STATEMENTS["feature_matrix"], odd_dir, absolute=1e-12)


@pytest.fixture(scope="module")
def many_levels_dir(tmp_path_factory, odd_dir) -> str:
    """Write tables where one string column exceeds the one-hot level limit, for two applicants."""
    data_dir = tmp_path_factory.mktemp("many_levels")
    n_rows = MAX_LEVELS + 500
    for name in SCHEMAS:
        table = pq.read_table(f"{odd_dir}/{name}.parquet")[:2]
        overrides = {"sk_id_curr": [1, 2], "sk_id_bureau": [1, 2]}
        if category_columns := {"status", "flag_own_car"}.intersection(
            table.column_names
        ):
            table = table.take([0, 1] * (n_rows // 2))
            overrides = {
                key: values * (n_rows // 2) for key, values in overrides.items()
            }
            overrides[category_columns.pop()] = [
                f"level {index}" for index in range(n_rows)
            ]
        if name.startswith("application"):
            overrides["sk_id_curr"] = list(range(n_rows))
        pq.write_table(
            pa.table(_with_values(table, overrides)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _with_values(table: pa.Table, overrides: dict[str, list]) -> dict:
    return {name: overrides.get(name, table[name]) for name in table.column_names}


@pytest.mark.parametrize(
    "name",
    [
        "bureau_status_shares",
        "category_vocabulary",
        "coded_applications",
        "credit_card_status_aggregates",
        "history_category_shares",
    ],
)
def test_long_format_jobs_support_high_cardinality(spark, many_levels_dir, name):
    result = JOBS[name](spark, many_levels_dir)
    assert "level 1" not in get_physical_plan(result)
    assert_matches_sql(result, STATEMENTS[name], many_levels_dir, absolute=1e-12)
