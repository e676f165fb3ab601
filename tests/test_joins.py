"""Test correctness and skew handling of lookup joins (broadcast or shuffle) and repartitioning."""

from __future__ import annotations

import pytest

from riskloom.operators.joins import LookupTable, outer_join_on_key, size_in_bytes
from riskloom.operators.skew import repartition_by_key
from riskloom.runtime import create_local_frame
from tests.support import assert_rows, get_physical_plan


def rows_per_task(df) -> list[int]:
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return [row["count"] for row in partition_counts.collect()]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and some keys are NULL."""
    return spark.range(16_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 401, 3)) AS k"
    )


@pytest.fixture
def names(spark):
    return spark.range(300).selectExpr("id AS k", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_matches_standard_join(skewed, names, how, limit):
    lookup = LookupTable(names, ["k"], broadcast_limit=limit)
    joined_df = lookup.attach_to(skewed, how)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (limit == 0)
    assert_rows(joined_df, skewed.join(names, "k", how))


def test_lookup_distributes_hot_key_across_partitions(skewed, names, as_if_large):
    joined_df = (
        LookupTable(names, ["k"])
        .attach_to(skewed)
        .selectExpr("k", "spark_partition_id() AS task")
    )
    counts = [
        row["count"]
        for row in joined_df.filter("k = 7").groupBy("task").count().collect()
    ]
    assert max(counts) < 0.4 * sum(counts)


def test_lookup_distributes_null_keys_across_partitions(skewed, names, as_if_large):
    joined_df = LookupTable(names, ["k"]).attach_to(
        skewed.selectExpr("nullif(k, 7) AS k"), "left"
    )
    assert max(rows_per_task(joined_df)) < 0.3 * skewed.count()


def test_repartition_colocates_regular_keys_and_distributes_hot_key(spark, as_if_large):
    df = spark.range(90_000, numPartitions=64).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS k"
    )
    repartitioned_df = repartition_by_key(df, "k")
    assert_rows(repartitioned_df, df)
    assert max(rows_per_task(repartitioned_df)) < 0.25 * 90_000
    n_key_partition_pairs = (
        repartitioned_df.selectExpr("k", "spark_partition_id()").distinct().count()
    )
    assert 5000 < n_key_partition_pairs < 5100


def test_repartition_preserves_and_distributes_null_keys(spark, as_if_large):
    df = spark.range(30_000, numPartitions=64).selectExpr(
        "id", "if(id % 3 > 0, id, NULL) AS k"
    )
    repartitioned_df = repartition_by_key(df, "k")
    assert_rows(repartitioned_df, df)
    assert max(rows_per_task(repartitioned_df)) < 0.25 * 30_000


def test_size_in_bytes_accounts_for_long_strings(spark):
    df = create_local_frame(
        spark,
        [(1, "x" * 5000, ["y" * 3000]), (2, None, None)],
        "k int, a string, b array<string>",
    )
    assert 8000 < size_in_bytes(df) < 8200
    assert size_in_bytes(df.limit(0)) == 0


def test_outer_join_preserves_keys_from_all_inputs(spark):
    left = create_local_frame(spark, [(1, "a"), (2, "b")], "k int, x string")
    right = create_local_frame(spark, [(2, "c"), (3, "d")], "k int, y string")
    assert_rows(
        outer_join_on_key([left, right], "k"),
        [(1, "a", None), (2, "b", "c"), (3, None, "d")],
    )
