"""Exact near-duplicate detection for embeddings using dual-tree traversal of cover trees.

Spark manages the top level of the index. Each vector is assigned to the nearest of a bounded number
of centres, each cell is split into blocks, and a cover tree is built per block. Two trees are
compared only if their bounding balls are close enough. During traversal, a node pair is pruned if
it is too far apart and counted in bulk if it is entirely within the threshold, so a dense cluster
of duplicates is never expanded into individual pairs.

Pruning efficiency depends on the data's intrinsic dimension. On uniformly distributed
high-dimensional vectors, any metric tree degrades to quadratic time. Trees are therefore shuffled
in bundles: a task receives two bundles once and traverses all of their tree pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    first,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.components import find_component_roots, with_root
from riskloom.llm.cover_tree import SLACK, CoverTree, chord, find_similar_node_pairs
from riskloom.llm.ragged import counts_to_offsets, counts_to_row_ids, concat_ranges
from riskloom.llm.scratch import ScratchDirectory, materialize_shared
from riskloom.llm.tasks import ddl_to_arrow_schema, sliced_udf
from riskloom.llm.text import pack_row, unpack_row
from riskloom.operators.rows import union_all

BLOCK_VECTORS = 4096
MAX_CELLS = 4096

# A task loads two bundles of trees. Each fits within this size unless it is a single tree.
_BUNDLE_BYTES = 48 << 20
# Bundle pairs are processed in passes to cap the number of copies of a tree on disk at once.
_COPIES_PER_PASS = 6

_TREES = "tree long, partners array<long>, content binary"
_FINDINGS = "node long, n_links long, linked_node long"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    block_vectors: int = BLOCK_VECTORS,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Cluster near-duplicate vectors, adding ``n_links``, ``component_id`` and ``kept`` columns.

    Two rows are linked if the cosine similarity of their ``embedding``, in double precision, is at
    least ``threshold``. Each connected component is identified by its smallest ``vec_id``, and rows
    with that id are kept. ``block_vectors`` and ``max_cells`` bound memory use and do not affect
    the result.

    Vectors that are NULL, empty or zero, or contain a NULL or non-finite value, have no links.
    Shorter vectors are zero-padded. Duplicate rows link to each other. A component's id is NULL only
    if all of its ids are NULL. Existing columns with the output names are overwritten.
    """
    if not -1 < threshold < 1:
        raise ValueError(f"the threshold must lie between -1 and 1, not at {threshold}")
    vector = col("embedding").cast("array<double>")
    digest = struct(xxhash64(vector), xxhash64(lit(1), vector))
    key = when(_is_finite_nonzero(vector), digest).alias("key")
    keyed_df = pack_row(
        embeddings, col("vec_id").cast("long"), vector.alias("vector"), key
    )
    with ScratchDirectory(embeddings.sparkSession, "embedding-dedup") as scratch:
        points = scratch.table(_deduplicate_vectors(keyed_df))
        trees = scratch.table(
            _build_cover_trees(points, threshold, block_vectors, max_cells, scratch)
        )
        links = _search_tree_pairs(trees, threshold, scratch)
        results = materialize_shared(
            _summarize_components(points, links, scratch), "vector-groups"
        )
    component_id = coalesce("component_id", "vec_id")
    return unpack_row(
        keyed_df.join(results, "key", "left"),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("vec_id")),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & exists(vector, lambda x: x != 0)


def _deduplicate_vectors(keyed_df: DataFrame) -> DataFrame:
    return (
        keyed_df.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(first("vector"), F.count("*"), F.min("vec_id"))
        .toDF("key", "vector", "copies", "first_id")
        .withColumn("node", monotonically_increasing_id())
    )


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width))
    matrix[counts_to_row_ids(lengths), concat_ranges(0, lengths)] = vectors.flatten()
    # Rescale first to avoid overflow or underflow when computing the norm.
    matrix /= abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _build_cover_trees(
    points: DataFrame,
    threshold: float,
    block_vectors: int,
    max_cells: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Build one cover tree per block and list the candidate trees to compare it with.

    The candidates are the tree itself and any higher-numbered tree that may contain a match.
    """
    n_points, width = points.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 1)"
    ).first()
    n_cells = min(math.ceil(1.25 * n_points / block_vectors), max_cells)
    sample = points.orderBy("key").limit(n_cells).select("vector").toArrow()
    centres = _normalize_vectors(sample["vector"].combine_chunks(), width)

    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        cosines = _normalize_vectors(vectors, width) @ centres.T
        columns = cosines.argmax(axis=1), chord(cosines.max(axis=1))
        return pa.StructArray.from_arrays(columns, ["cell", "distance"])

    cell_udf = sliced_udf(
        points.sparkSession, find_nearest_centre, "cell long, distance double"
    )
    assigned_df = scratch.table(
        points.withColumn("at", cell_udf("vector")).select("*", "at.*").drop("at")
    )
    n_blocks = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    cell_stats = assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance"))
    for cell, count, radius in cell_stats.collect():
        n_blocks[cell], radii[cell] = math.ceil(count / block_vectors), radius
    tree_offsets = counts_to_offsets(n_blocks)[:-1]
    arrow_schema = ddl_to_arrow_schema(_TREES)

    def build_tree(block: pa.Table) -> pa.Table:
        block, tree_id = block.sort_by("distance"), block["tree"][0].as_py()
        tags = np.column_stack([block["node"], block["copies"]])
        tree = CoverTree.build(
            _normalize_vectors(block["vector"].combine_chunks(), width), tags
        )
        lower_bounds = chord(centres @ tree.points[0]) - radii - tree.radius[0]
        is_candidate = lower_bounds <= chord(threshold) + SLACK
        candidate_ids = concat_ranges(
            tree_offsets[is_candidate], n_blocks[is_candidate]
        )
        row = tree_id, candidate_ids[candidate_ids >= tree_id], tree.to_bytes()
        return pa.table([[value] for value in row], schema=arrow_schema)

    offset, count = (lit(values)[col("cell")] for values in (tree_offsets, n_blocks))
    bucketed_df = assigned_df.withColumn("tree", offset + pmod(xxhash64("key"), count))
    return bucketed_df.groupBy("tree").applyInArrow(build_tree, _TREES)


def _search_tree_pairs(
    trees: DataFrame, threshold: float, scratch: ScratchDirectory
) -> DataFrame:
    """Return each linked vector's link count and local component root, per bundle pair."""
    arrow_schema = ddl_to_arrow_schema(_FINDINGS)

    def compare_bundles(bundle_pair: pa.Table) -> pa.Table:
        return pa.table(
            _find_links_among_trees(bundle_pair, threshold), schema=arrow_schema
        )

    return union_all(
        scratch.table(
            replicated_df.groupBy("low", "high").applyInArrow(
                compare_bundles, _FINDINGS
            )
        )
        for replicated_df in _replicate_trees(trees)
    )


def _replicate_trees(trees: DataFrame) -> list[DataFrame]:
    """Replicate each tree to every bundle pair (``low``, ``high``) that needs it.

    Returns one DataFrame per pass. Each copy lists only its candidate trees in that bundle pair.
    """
    n_trees, max_tree_bytes = trees.selectExpr(
        "max(tree) + 1", "max(octet_length(content))"
    ).first()
    n_trees = n_trees or 1
    max_tree_bytes = max_tree_bytes or 1
    # Target about two bundle pairs per core.
    min_bundles = 2 * math.sqrt(trees.sparkSession.sparkContext.defaultParallelism)
    bundle_size = max(
        1, min(_BUNDLE_BYTES // max_tree_bytes, math.ceil(n_trees / min_bundles))
    )
    n_passes = math.ceil(n_trees / bundle_size / _COPIES_PER_PASS)
    pair_members = trees.select(
        "tree", explode("partners").alias("partner")
    ).selectExpr(
        f"tree div {bundle_size} AS low",
        f"partner div {bundle_size} AS high",
        "stack(2, tree, partner, partner, NULL) AS (member, sought)",
    )
    assignments = pair_members.groupBy("low", "high", col("member").alias("tree")).agg(
        collect_list("sought").alias("partners")
    )
    bundle_pairs = collect_list(struct("low", "high", "partners")).alias("meetings")
    pass_dfs = (
        assignments.filter(f"(low + high) % {n_passes} = {pass_id}")
        for pass_id in range(n_passes)
    )
    return [
        trees.join(pass_df.groupBy("tree").agg(bundle_pairs), "tree").select(
            "tree", "content", inline("meetings")
        )
        for pass_df in pass_dfs
    ]


def _find_links_among_trees(bundle_pair: pa.Table, threshold: float) -> list:
    """Compare trees with their candidates and return ``_FINDINGS`` columns per linked vector."""
    tree_ids = bundle_pair["tree"].to_pylist()
    candidate_lists = bundle_pair["partners"].to_pylist()
    trees = {
        n: CoverTree.from_bytes(tree.as_py())
        for n, tree in zip(tree_ids, bundle_pair["content"])
    }
    nodes = np.sort(np.concatenate([tree.tags[:, 0] for tree in trees.values()]))
    n_links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for tree_id, candidate_ids in zip(tree_ids, candidate_lists):
        for other_id in candidate_ids:
            links = _find_links_between_trees(
                trees[tree_id], trees[other_id], tree_id == other_id, threshold
            )
            indices = np.searchsorted(nodes, links[0])
            n_links[indices] += links[1]
            _union_components(roots, indices, np.searchsorted(nodes, links[2]))
    linked = np.flatnonzero(n_links)
    return [nodes[linked], n_links[linked], nodes[roots[linked]]]


def _find_links_between_trees(
    left: CoverTree, right: CoverTree, is_self_join: bool, threshold: float
) -> list:
    """Return the ``_FINDINGS`` columns for two trees, indexing their points consecutively."""
    nodes, copy_counts = np.concatenate([left.tags, right.tags]).T
    copy_offsets = counts_to_offsets(copy_counts)
    roots = np.arange(len(nodes))
    # Both are difference arrays: a range update adds at its start and subtracts at its end.
    link_deltas, merge_deltas = np.zeros((2, len(nodes) + 1), np.int64)
    for left_nodes, right_nodes in find_similar_node_pairs(left, right, threshold):
        starts = left.first[left_nodes], right.first[right_nodes] + len(left.points)
        stops = starts[0] + left.size[left_nodes], starts[1] + right.size[right_nodes]
        for side in (0,) if is_self_join else (0, 1):
            match_counts = (
                copy_offsets[stops[1 - side]] - copy_offsets[starts[1 - side]]
            )
            _add_range_deltas(link_deltas, starts[side], stops[side], match_counts)
            _add_range_deltas(merge_deltas, starts[side] + 1, stops[side], 1)
        _union_components(
            roots, starts[0], right.first[right_nodes] if is_self_join else starts[1]
        )
    connected_to_previous = np.flatnonzero(np.cumsum(merge_deltas))
    _union_components(roots, connected_to_previous, connected_to_previous - 1)
    n_links = np.cumsum(link_deltas)[:-1] - is_self_join * copy_counts
    linked = np.flatnonzero(n_links > 0)
    return [nodes[linked], n_links[linked], nodes[roots[linked]]]


def _add_range_deltas(
    deltas: np.ndarray, starts: np.ndarray, stops: np.ndarray, amounts: np.ndarray | int
) -> None:
    np.add.at(deltas, starts, amounts)
    np.subtract.at(deltas, stops, amounts)


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, using the smallest index in each as its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _summarize_components(
    points: DataFrame, links: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return each distinct vector's component id and link count, including exact duplicates."""
    roots = find_component_roots(links.select("node", "linked_node"), scratch)
    points_with_root = scratch.table(with_root(points.drop("vector"), roots))
    component_ids = scratch.table(
        points_with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    return (
        points_with_root.join(link_counts, "node", "left")
        .join(component_ids, "root")
        .selectExpr(
            "key", "coalesce(n_links, 0) + copies - 1 AS n_links", "component_id"
        )
    )
