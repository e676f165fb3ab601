"""Test cover trees and embedding deduplication against brute-force cosine similarity."""

from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm import cover_tree, embedding_dedup
from riskloom.llm.cover_tree import SLACK, CoverTree, chord, find_similar_node_pairs
from riskloom.llm.embedding_dedup import find_near_duplicate_vectors
from riskloom.llm.queries import embedding_groups
from riskloom.runtime import create_local_frame
from tests.llm.support import (
    conflicting_columns_preserved,
    connected_components,
    with_conflicting_columns,
)
from tests.support import INF, NAN, assert_rows

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_embeddings(n_dimensions: int) -> np.ndarray:
    """Generate unit vectors: random points, clusters of increasing spread and a chain on an arc."""
    rng = np.random.default_rng(n_dimensions)
    parts = [rng.normal(size=(300, n_dimensions))]
    for noise in (0, 1e-9, 0.02, 0.2, 0.25, 0.3):
        parts.append(
            rng.normal(size=n_dimensions) + noise * rng.normal(size=(90, n_dimensions))
        )
    angles = np.linspace(0, 3, 14)
    parts.append(
        np.pad(np.c_[np.cos(angles), np.sin(angles)], [(0, 0), (0, n_dimensions - 2)])
    )
    points = rng.permutation(np.concatenate(parts))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    points = make_clustered_embeddings(8)
    tree = CoverTree.from_bytes(
        CoverTree.build(points, np.arange(len(points))).to_bytes()
    )
    assert np.array_equal(tree.points, points[tree.tags])
    for node in np.flatnonzero(tree.radius > SLACK):
        children = tree.children(node)
        scale = 2 ** (np.ceil(np.log2(tree.radius[node])) - 1)
        distances = chord(tree.centres(children) @ tree.centres(children).T)
        assert tree.first[children[0]] == tree.first[node]
        assert tree.size[children].sum() == tree.size[node]
        assert tree.radius[children].max() <= scale + SLACK
        assert distances[np.triu_indices(len(children), 1)].min() > scale - SLACK


def test_dense_cluster_yields_single_node_pair():
    points = np.c_[np.ones(2000), np.random.default_rng(16).normal(0, 0.01, (2000, 7))]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree, opposite_tree = (
        CoverTree.build(vectors, np.arange(2000)) for vectors in (points, -points)
    )
    assert [
        np.concatenate(pairs).tolist()
        for pairs in find_similar_node_pairs(tree, tree, 0.95)
    ] == [[0, 0]]
    assert list(find_similar_node_pairs(tree, opposite_tree, 0.95)) == []


def test_uniform_vectors_avoid_per_pair_distance_computation(monkeypatch):
    points = np.random.default_rng(3).normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    left, right = (
        CoverTree.build(half, np.arange(2000)) for half in np.split(points, 2)
    )
    input_sizes = []

    def chord_spy(cosine):
        input_sizes.append(np.size(cosine))
        return chord(cosine)

    monkeypatch.setattr(cover_tree, "chord", chord_spy)
    assert list(find_similar_node_pairs(left, right, 0.95)) == []
    assert sum(input_sizes) < 100


@pytest.mark.parametrize("margin", [1e-12, -1e-12])
def test_pairs_near_threshold_are_compared_in_double_precision(margin):
    points, orthogonal = np.random.default_rng(4).normal(size=(2, 500, 21))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbours = (0.95 + margin) * points + np.sqrt(
        1 - (0.95 + margin) ** 2
    ) * orthogonal
    padded = (np.pad(vectors, [(0, 0), (0, 43)]) for vectors in (points, neighbours))
    left, right = (CoverTree.build(vectors, np.arange(500)) for vectors in padded)
    assert sum(
        len(left_nodes) for left_nodes, _ in find_similar_node_pairs(left, right, 0.95)
    ) == 500 * (margin > 0)


def test_trees_are_replicated_once_per_bundle_and_cover_each_pair_once(spark):
    rows = [(tree_id, list(range(tree_id, 60)), b"tree") for tree_id in range(60)]
    trees = create_local_frame(
        spark, rows, "tree long, partners array<long>, content binary"
    )
    replicas = [
        row
        for part in embedding_dedup._replicate_trees(trees)
        for row in part.collect()
    ]
    pairs = [
        (tree_id, partner) for tree_id, partners, _ in rows for partner in partners
    ]
    assert (
        sorted((row.tree, partner) for row in replicas for partner in row.partners)
        == pairs
    )
    assert len(replicas) == 60 * len({row.low for row in replicas}) < len(pairs)


def test_multi_pass_matches_single_pass(spark, monkeypatch):
    embeddings = create_local_frame(
        spark, enumerate(make_clustered_embeddings(16).tolist()), SCHEMA
    )
    single_pass_df = find_near_duplicate_vectors(embeddings, 0.95, 100).drop(
        "embedding"
    )
    monkeypatch.setattr(embedding_dedup, "_BUNDLE_BYTES", 1)
    assert_rows(
        find_near_duplicate_vectors(embeddings, 0.95, 100).drop("embedding"),
        single_pass_df,
    )


@pytest.mark.parametrize(("n_dimensions", "block"), [(4, 40), (32, 300)])
def test_matches_brute_force(spark, n_dimensions, block):
    points = make_clustered_embeddings(n_dimensions)
    adjacency = points @ points.T >= 0.95
    roots = connected_components(range(len(points)), np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, root == n) for n, root in roots.items()
    ]
    embeddings = create_local_frame(spark, enumerate((3 * points).tolist()), SCHEMA)
    assert_rows(
        find_near_duplicate_vectors(embeddings, 0.95, block).drop("embedding"), expected
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 0.0]] * 2
    rows = [
        (20, [1.0, 0.0]),
        (21, [1e300, 0.0, 0.0]),
        (None, [1e-300]),
        (None, [-1.0, 0.0]),
    ]
    rows += [(22, [0.0, 1.0]), (22, [0.0, 1.0]), *enumerate(invalid_vectors)]
    result = find_near_duplicate_vectors(
        with_conflicting_columns(create_local_frame(spark, rows, SCHEMA), "kept")
    )
    assert conflicting_columns_preserved(result.collect())
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (None, 2, 20, False),
        (None, 0, None, True),
    ]
    expected += [(22, 1, 22, True)] * 2 + [
        (n, 0, n, True) for n in range(len(invalid_vectors))
    ]
    assert_rows(result["vec_id", "n_links", "component_id", "kept"], expected)
    assert (
        find_near_duplicate_vectors(create_local_frame(spark, [], SCHEMA)).collect()
        == []
    )


def test_report_has_one_row_per_vector(spark, sample_dir):
    report = embedding_groups(spark, sample_dir)
    assert report.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert (
        report.count() == spark.read.parquet(f"{sample_dir}/embeddings.parquet").count()
    )
