"""Test row indexing, first-n and top-k selection, and cross-validation fold assignment."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from riskloom.operators.folds import assign_folds, split_fold
from riskloom.operators.ordering import (
    first_n_per_group,
    first_n_rows,
    with_row_index,
    with_range_bucket,
)
from riskloom.operators.rows import sort_descending, top_k
from riskloom.plans import modelling
from riskloom.runtime import create_local_frame
from tests.support import assert_rows, get_physical_plan, rows_of, run_sql


def test_row_index_handles_sparse_clustered_and_extreme_ids(spark, as_if_large):
    rng = random.Random(1)
    ids = {rng.randrange(-(2**63), 2**63) for _ in range(500)}
    ids |= {*range(1000), *range(2**63 - 50, 2**63)}
    bucketed_df = with_range_bucket(
        create_local_frame(spark, [(n,) for n in ids], "id bigint"), "id", "bucket"
    )
    indexed_df = with_row_index(bucketed_df, "place", ["id"], ["bucket"])
    assert_rows(indexed_df.select("place", "id"), enumerate(sorted(ids)))
    assert (
        max(row["count"] for row in bucketed_df.groupBy("bucket").count().collect())
        < len(ids) / 10
    )


def test_first_n_per_group_counts_across_buckets_and_gaps(spark):
    df = spark.range(60_000).selectExpr(
        "if(id < 59990, 'big', 'small') AS name", "id * 3 AS serial"
    )
    actual = first_n_per_group(df, "name", "serial", 12_000, "place")
    expected = [("big", 3 * n, n) for n in range(12_000)]
    assert_rows(actual, expected + [("small", 3 * (59_990 + n), n) for n in range(10)])


@pytest.mark.parametrize(
    "leading", ["id * 7919 % 5003", "id % 2", "id / -7", "nullif(id % 4000, 0)"]
)
def test_first_n_rows_prefilters_without_losing_rows(spark, leading):
    df = spark.range(5000, numPartitions=7).selectExpr(f"{leading} AS a", "-id AS b")
    actual = first_n_rows(df, 20)
    assert "Filter" in get_physical_plan(actual)
    assert (
        rows_of(actual) == sorted(row for row in rows_of(df) if row[0] is not None)[:20]
    )


def test_first_n_rows_puts_nulls_last_and_keeps_duplicates(spark):
    df = create_local_frame(
        spark, [(None, "a"), (1, None), (1, "b"), (1, "b"), (1, "B")], "a int, b string"
    )
    assert rows_of(first_n_rows(df, 4)) == [(1, "B"), (1, "b"), (1, "b"), (1, None)]


def test_descending_order_breaks_ties_and_puts_nulls_last(spark):
    df = create_local_frame(
        spark, [("d", None), ("c", 1), ("b", 2), ("a", 1)], "name string, n int"
    )
    assert [row.name for row in sort_descending(df, "n", "name").collect()] == list(
        "bacd"
    )
    assert_rows(top_k(df, 2, "n", "name", "place"), [("b", 2, 1), ("a", 1, 2)])


def test_remainder_rows_are_assigned_to_first_folds(spark):
    folds_df = assign_folds(spark.range(23), "id", folds=5, seed=1)
    assert Counter(row.fold for row in folds_df.collect()) == {
        1: 5,
        2: 5,
        3: 5,
        4: 4,
        5: 4,
    }
    assert [split_df.count() for split_df in split_fold(folds_df, 4)] == [19, 4]


def test_folds_depend_on_seed_but_not_partitioning(spark, setting):
    def collect_folds(df, seed):
        return [
            fold for _id, fold in sorted(assign_folds(df, "id", 10, seed).collect())
        ]

    baseline = collect_folds(spark.range(2000), seed=1001)
    setting("spark.sql.shuffle.partitions", "3")
    assert (
        collect_folds(spark.range(1999, -1, -1).repartition(5), seed=1001) == baseline
    )
    assert (
        sum(
            a == b
            for a, b in zip(baseline, collect_folds(spark.range(2000), seed=1002))
        )
        < 300
    )
    step_counts = Counter((b - a) % 10 for a, b in zip(baseline, baseline[1:]))
    assert max(step_counts.values()) < 300


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="at least 2 folds"):
        assign_folds(spark.range(5), "id", folds=1, seed=1)


@pytest.mark.parametrize(
    "job", [modelling.kfold_assignment, modelling.stratified_kfold_assignment]
)
def test_fold_jobs_assign_every_eligible_application(spark, odd_dir, job):
    folds_df = job(spark, odd_dir)
    eligible_query = """SELECT sk_id_curr, target FROM application_train
                  WHERE code_gender IS DISTINCT FROM 'XNA'"""
    assert_rows(folds_df.drop("fold"), run_sql(eligible_query, odd_dir))
    fold_sizes = Counter(row.fold for row in folds_df.collect())
    assert sorted(fold_sizes) == list(range(1, 11))
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1


def test_stratified_folds_balance_each_class(spark, sample_dir):
    assignments = modelling.stratified_kfold_assignment(spark, sample_dir).collect()
    for label in (0, 1):
        fold_sizes = Counter(row.fold for row in assignments if row.target == label)
        assert len(fold_sizes) == 10
        assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
