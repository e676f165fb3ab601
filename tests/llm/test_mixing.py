"""Test per-source word targets, shard allocation properties and end-to-end source mixing."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.mixing import (
    MixSettings,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
    compute_shard_allocation,
    compute_word_targets,
)
from riskloom.llm.queries import mix_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    conflicting_columns_preserved,
    random_text,
    create_docs_frame,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

SMALL_SETTINGS = MixSettings(block_words=100, shard_words=3000)


@pytest.fixture
def documents(spark):
    rng = random.Random(11)
    sources = ["hot"] * 6 + ["Z", "b", "b", "é", None]
    rows = [
        (n, random_text(rng, rng.randrange(1, 60)), rng.choice(sources))
        for n in range(500)
    ]
    rows += (
        [(None, text, "b") for text in EDGE_CASE_TEXTS]
        + rows[:3]
        + [(600, None, "hollow")]
    )
    return create_docs_frame(
        spark, [*rows, (601, random_text(rng, 20_000), "long")], ", source string"
    )


def test_source_shortfall_is_redistributed():
    sizes = {"a": 10, "b": 1000, "c": 400, "d": 0}
    targets = compute_word_targets(
        sizes, {"a": 3, "b": 1, "c": 2, "d": 3}, MixSettings()
    )
    assert targets == {"a": 20, "b": 1295, "c": 800, "d": 0}
    assert compute_word_targets(
        {"a": 50, "b": 50}, {"a": 3, "b": 2}, MixSettings()
    ) == {"a": 90, "b": 60}
    assert compute_word_targets({"a": 50, "b": 50}, {"a": 3}, MixSettings()) == {
        "a": 100,
        "b": 0,
    }


def test_shard_allocations_are_disjoint_and_balanced():
    quotas, n_shards = [1000, 0, 37, 1, 400], 13
    allocations = [
        compute_shard_allocation(quotas, shard, n_shards, seed=1)
        for shard in range(n_shards)
    ]
    offsets, counts = map(np.array, zip(*allocations))
    assert (offsets == np.cumsum(counts, axis=0) - counts).all()
    assert counts.sum(axis=0).tolist() == quotas and np.ptp(counts.sum(axis=1)) <= 1


def test_shard_allocation_is_hypergeometric():
    counts = [
        compute_shard_allocation([30, 70], 3, 5, seed)[1][0] for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(6, abs=0.15)
    assert np.var(counts) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_plan_meets_word_targets_regardless_of_partitioning(documents):
    weights = assign_cyclic_weights(documents, (3, 1, 2))
    assert weights == {
        "Z": 3,
        "b": 1,
        "hollow": 2,
        "hot": 3,
        "long": 1,
        "é": 2,
        None: 3,
    }
    rows = plan_mix(
        with_conflicting_columns(documents, "size", "target"), weights, SMALL_SETTINGS
    ).collect()
    assert len(rows) == documents.count() and conflicting_columns_preserved(rows)
    sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert row.size == len(split_words(row.text))
        assert [draw.epoch for draw in row.draws] in ([], [1], [1, 2])
        assert all(0 < draw.words <= row.size for draw in row.draws)
        sizes[row.source] += row.size
        sampled_words[row.source] += sum(draw.words for draw in row.draws)
    targets = compute_word_targets(sizes, weights, SMALL_SETTINGS)
    for row in rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            float(targets[row.source]),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5

    repartitioned_rows = plan_mix(
        documents.repartition(5, "text"), weights, SMALL_SETTINGS
    ).collect()
    assert_rows(
        *(
            [(row.doc_id, str(row.draws)) for row in run]
            for run in (rows, repartitioned_rows)
        )
    )


def test_mix_shuffles_whole_documents_within_shards(documents):
    rows = mix_sources(documents, {"hot": 1, "b": 1}, SMALL_SETTINGS).collect()
    source_rows = documents.filter("source IN ('hot', 'b')").collect()
    assert_rows(
        [row[:3] for row in rows],
        [row for row in source_rows if split_words(row.text)] * 2,
    )
    first_shard = [row for row in rows if row.shard == 0]
    assert len({row.shard for row in rows}) > 5
    assert sum(a.source != b.source for a, b in zip(first_shard, first_shard[1:])) > 15
    assert mix_sources(documents.limit(0), {}).collect() == []


def test_report_has_expected_oversampling_ratio(spark, sample_dir):
    ratio = (
        mix_report(spark, sample_dir).selectExpr("sum(taken) / sum(size)").first()[0]
    )
    assert ratio == pytest.approx(1.5, abs=1e-4)
