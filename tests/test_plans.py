"""Tests for the physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re

import pytest

from riskloom.features.table import build_history_blocks
from riskloom.plans import extracts, features, ingest, modelling, profiles, screening
from riskloom.plans.inputs import build_full_feature_table
from riskloom.sources.tables import read_tables
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


def count_shuffles(df) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


def test_segment_and_share_aggregates_add_no_shuffles_or_scans(spark, odd_dir):
    table = build_full_feature_table(read_tables(spark, odd_dir))
    assert {block.name: count_shuffles(block.frame) for block in table.blocks} == {
        "application_features": 0,
        "bureau_features": 3,
        "previous_application_features": 1,
        "pos_cash_features": 1,
        "installment_features": 1,
        "credit_card_features": 1,
    }
    assert count_shuffles(table.wide()) == 8
    assert get_physical_plan(table.wide()).count("FileScan") == 8


def test_blocks_are_counted_and_joined_without_recomputation(spark, odd_dir, output):
    def get_executed_node_names(df) -> list[str]:
        df.collect()
        pending = [df._jdf.queryExecution().executedPlan().executedPlan()]
        names = []
        while pending:
            names.append((node := pending.pop()).nodeName())
            pending += [node.children().apply(n) for n in range(node.children().size())]
            pending += [node.plan()] if names[-1].endswith("QueryStage") else []
        return names

    table = build_full_feature_table(read_tables(spark, odd_dir))
    with table.reporting_shapes(output["block_shapes"]):
        count_nodes = get_executed_node_names(table.shapes())
        join_nodes = get_executed_node_names(table.wide())
    assert not any(name.startswith("Scan") for name in count_nodes + join_nodes)
    assert join_nodes.count("Exchange") == 1


def test_history_rows_are_partially_aggregated_before_applicant_shuffle(spark, odd_dir):
    for block in build_history_blocks(read_tables(spark, odd_dir)):
        shuffle_inputs = re.findall(
            r"Exchange hashpartitioning\(sk_id_curr.*\n(.*)",
            get_physical_plan(block.frame),
        )
        assert shuffle_inputs
        assert all("HashAggregate" in line for line in shuffle_inputs)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir):
    plan = get_physical_plan(features.applicant_payment_behaviour(spark, odd_dir))
    assert "ReadSchema: struct<sk_id_curr:bigint,target:int,code_gender:string>" in plan
    assert "PushedFilters: [Not(EqualNullSafe(code_gender,XNA))]" in plan
    assert "num_instalment_version" not in plan
    assert "PushedFilters: [In(credit_active" in get_physical_plan(
        extracts.closed_credits(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        features.feature_matrix,
        ingest.csv_head,
        ingest.csv_schema_inference,
        modelling.stratified_kfold_assignment,
        profiles.category_frequencies,
        profiles.density_by_target,
        profiles.numeric_by_target,
        screening.auc_overall,
        screening.feature_auc_screen,
    ],
)
def test_plan_has_no_single_partition_shuffle_cross_join_or_python_udf(
    spark, odd_dir, job
):
    plan = get_physical_plan(job(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|Python|InPandas", plan)
    # Only Spark's own fixed-size Bloom filters may be shuffled to one partition, never data rows.
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all("partial_bloom_filter_agg" in line for line in single_partition_inputs)
