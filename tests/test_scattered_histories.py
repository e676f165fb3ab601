"""Tests for repartitioning history tables before aggregation when keys span many input splits."""

from __future__ import annotations

import re
import shutil

import pyarrow.parquet as pq
import pytest

from riskloom.features.settings import FeatureSettings
from riskloom.operators.skew import repartition_if_scattered
from riskloom.plans import modelling
from riskloom.plans.inputs import read_feature_table
from riskloom.sources.schemas import SOURCE_TABLES
from tests.support import assert_rows, get_physical_plan

SPLITS = 20


@pytest.fixture
def scattered_dir(odd_dir, tmp_path, setting, monkeypatch) -> str:
    """Copy the edge-case tables, writing card balances round-robin to one file per input split."""
    setting("spark.sql.files.openCostInBytes", "128m")
    # Disable key sampling because these tables have too few cardholders.
    monkeypatch.setattr("riskloom.operators.skew._KEYS_PER_SAMPLED_KEY", 1)
    for name in set(SOURCE_TABLES) - {"credit_card_balance"}:
        shutil.copy(f"{odd_dir}/{name}.parquet", tmp_path)
    balances = pq.read_table(f"{odd_dir}/credit_card_balance.parquet")
    (table_dir := tmp_path / "credit_card_balance.parquet").mkdir()
    for split in range(SPLITS):
        pq.write_table(balances[split::SPLITS], table_dir / f"part-{split}.parquet")
    return str(tmp_path)


def test_repartition_colocates_keys_and_preserves_rows(spark):
    df = spark.range(0, 20_000, 1, SPLITS).selectExpr(
        "nullif(id % 1000, 0) AS k", "id % 3 AS x"
    )
    repartitioned_df = repartition_if_scattered(df, "k", widening=3)
    assert (
        repartitioned_df.selectExpr("k", "spark_partition_id()").distinct().count()
        < 1_500
    )
    assert_rows(repartitioned_df, df)


@pytest.mark.parametrize(
    ("key", "widening"),
    [("id DIV 20", 10), ("id % 1000", 1), ("7L", 10), ("bigint(NULL)", 10)],
)
def test_repartition_is_skipped_if_it_would_increase_shuffle_size(spark, key, widening):
    df = spark.range(0, 20_000, 1, SPLITS).selectExpr(f"{key} AS k")
    assert repartition_if_scattered(df, "k", widening) is df


def test_repartitioned_card_balances_produce_same_features(
    spark, odd_dir, scattered_dir
):
    tables = (
        read_feature_table(spark, data_dir, FeatureSettings())
        for data_dir in (scattered_dir, odd_dir)
    )
    assert_rows(*(table.histories[-1].frame for table in tables))


@pytest.mark.parametrize(
    "job",
    [
        modelling.early_stopping_curve,
        modelling.fold_mean_scores,
        modelling.cross_validate,
        modelling.top_features,
    ],
)
def test_model_jobs_repartition_scattered_card_balances(
    spark, scattered_dir, monkeypatch, job
):
    def raise_with_plan(_output, table, *_settings):
        raise InterruptedError(get_physical_plan(table.histories[-1].frame))

    monkeypatch.setattr(modelling.CrossValidation, "start", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        job(spark, scattered_dir)
    assert re.search(
        r"Exchange hashpartitioning\(sk_id_curr#\w+, _salt", str(exc_info.value)
    )
