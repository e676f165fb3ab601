"""Cover trees over blocks of unit vectors, with dual-tree traversal for similarity search.

See Beygelzimer et al., "Cover Trees for Nearest Neighbor", 2006. The metric is chord distance,
which satisfies the triangle inequality and decreases as cosine similarity increases.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass, field, fields

import numpy as np

from riskloom.llm.ragged import counts_to_row_ids, concat_ranges, runs

# Tolerance on every bound. It exceeds the rounding error of a distance computed from a cosine.
SLACK = 1e-6

_NET_BATCH = 256
_PAIRS_AT_ONCE = 1 << 14
# Node pairs with at least this many child pairs are expanded using matrix multiplication.
_DENSE_PAIRS = 256
_DENSE_ROWS = 64
# Dense expansion descends to nodes whose radius is at most this fraction of the distance threshold.
_TIGHT_SHARE = 1 / 4
# Fraction of the dimensions used for an initial single-precision lower bound on distances.
_SKETCH_SHARE = 1 / 3
# Upper bound on the rounding error per term in the dot product of two sketches.
_SKETCH_SLACK = 2e-6


def chord(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0.

    Each node's points are contiguous in ``points``, starting with its centre. Its children cover
    those points with balls whose radius is the next lower power of two, and their centres are
    separated by more than that radius. The first child shares its parent's centre. A leaf holds one
    point and is its own child. ``tags`` has one row per point.
    """

    points: np.ndarray
    tags: np.ndarray
    first: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray
    _sketches: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def build(cls, points: np.ndarray, tags: np.ndarray) -> CoverTree:
        """Build a tree rooted at the first point. ``points`` must not be empty."""
        order = np.arange(len(points))
        nodes = [(0, len(points))]
        node_attrs = []
        for node_id, (first, size) in enumerate(nodes):
            if size == 1:
                node_attrs.append((0.0, node_id, 1))
                continue
            members = order[first : first + size]
            radius = chord((points[members] @ points[members[0]]).min())
            labels = (
                _assign_centres(points[members], radius)
                if radius > SLACK
                else np.arange(size)
            )
            members[:] = members[np.argsort(labels, kind="stable")]
            starts, sizes = runs(np.sort(labels))
            node_attrs.append((radius, len(nodes), len(starts)))
            nodes.extend(zip(first + starts, sizes))
        return cls(
            points[order],
            tags[order],
            *map(np.array, [*zip(*nodes), *zip(*node_attrs)]),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> CoverTree:
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        buffer = io.BytesIO()
        np.savez(
            buffer, **{f.name: getattr(self, f.name) for f in fields(self) if f.init}
        )
        return buffer.getvalue()

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centres of the given nodes."""
        return self.points[self.first[nodes]]

    def children(self, node: int) -> np.ndarray:
        """Return the indices of a node's children."""
        return self.first_child[node] + np.arange(self.n_children[node])

    def sketched(self, node: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the topmost descendants with ``radius <= _TIGHT_SHARE * limit``, with sketches.

        A sketch holds the centre's leading coordinates ``p``, ``reach`` (radius plus half the
        limit), ``(reach ** 2 - p @ p) / 2`` and 1. With the last two swapped on one side, the dot
        product of two sketches is negative only if their balls are more than ``limit`` apart.
        """
        if (node, limit) not in self._sketches:
            nodes = self.children(node)
            while (is_wide := self.radius[nodes] > _TIGHT_SHARE * limit).any():
                children = concat_ranges(
                    self.first_child[nodes[is_wide]], self.n_children[nodes[is_wide]]
                )
                nodes = np.concatenate([nodes[~is_wide], children])
            n_dims = math.ceil(_SKETCH_SHARE * self.points.shape[1])
            projected = self.points[self.first[nodes], :n_dims]
            reach = self.radius[nodes] + limit / 2 + SLACK
            bias = (reach**2 - (projected**2).sum(axis=1)) / 2
            sketches = np.column_stack([projected, reach, bias, np.ones(len(nodes))])
            self._sketches[node, limit] = nodes, sketches.astype(np.float32)
        return self._sketches[node, limit]


def find_similar_node_pairs(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of node pairs whose point pairs all meet the cosine similarity threshold.

    Each pair of points that meets the threshold is covered by exactly one node pair.
    """
    limit = chord(threshold)

    def visit(
        left_ids: np.ndarray, right_ids: np.ndarray, cosine: np.ndarray
    ) -> Iterator:
        distance = chord(cosine)
        margin = left.radius[left_ids] + right.radius[right_ids] + SLACK
        are_leaves = left.size[left_ids] * right.size[right_ids] == 1
        all_similar = np.where(
            are_leaves, cosine >= threshold, distance + margin <= limit
        )
        if all_similar.any():
            yield left_ids[all_similar], right_ids[all_similar]
        needs_expansion = ~are_leaves & ~all_similar & (distance - margin <= limit)
        left_ids = left_ids[needs_expansion]
        right_ids = right_ids[needs_expansion]
        is_dense = (
            left.n_children[left_ids] * right.n_children[right_ids] >= _DENSE_PAIRS
        )
        for left_id, right_id in zip(left_ids[is_dense], right_ids[is_dense]):
            for pairs in _expand_dense_descendants(
                left, right, left_id, right_id, limit
            ):
                yield from visit(*pairs)
        for pairs in _expand_sparse_children(
            left, right, left_ids[~is_dense], right_ids[~is_dense]
        ):
            yield from visit(*pairs)

    root = np.zeros(1, np.int64)
    return visit(root, root, left.centres(root) @ right.points[0])


def _expand_dense_descendants(
    left: CoverTree, right: CoverTree, left_id: int, right_id: int, limit: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield pairs of small-radius descendants and their cosines, pruning pairs too far apart.

    Large-radius nodes are skipped in favour of their descendants: in high dimensions most of their
    balls overlap, so they would prune little and leave points to be compared one pair at a time.
    """
    (left_ids, lhs), (right_ids, rhs) = left.sketched(left_id, limit), right.sketched(
        right_id, limit
    )
    rhs = np.vstack([rhs.T[:-2], rhs.T[-1], rhs.T[-2]])
    min_score = -_SKETCH_SLACK * len(rhs)
    starts = range(0, len(left_ids), _DENSE_ROWS)
    best_scores = [
        (lhs[start : start + _DENSE_ROWS] @ rhs).max(axis=1) for start in starts
    ]
    candidates = np.flatnonzero(np.concatenate(best_scores) >= min_score)
    for start in range(0, len(candidates), _DENSE_ROWS):
        batch = candidates[start : start + _DENSE_ROWS]
        rows = left_ids[batch]
        columns = right_ids[(lhs[batch] @ rhs).max(axis=0) >= min_score]
        cosines = left.centres(rows) @ right.centres(columns).T
        max_distance = limit + left.radius[rows].max() + right.radius[columns] + SLACK
        row, column = np.nonzero(cosines >= 1 - max_distance**2 / 2)
        yield rows[row], columns[column], cosines[row, column]


def _expand_sparse_children(
    left: CoverTree, right: CoverTree, left_ids: np.ndarray, right_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the child pairs of the given node pairs and their cosines, in bounded batches."""
    counts = left.n_children[left_ids] * right.n_children[right_ids]
    for start, length in zip(*runs(np.cumsum(counts) // _PAIRS_AT_ONCE)):
        batch_counts = counts[start : start + length]
        pair = start + counts_to_row_ids(batch_counts)
        row, column = np.divmod(
            concat_ranges(0, batch_counts), right.n_children[right_ids[pair]]
        )
        lhs = left.first_child[left_ids[pair]] + row
        rhs = right.first_child[right_ids[pair]] + column
        yield lhs, rhs, np.einsum("ij,ij->i", left.centres(lhs), right.centres(rhs))


def _assign_centres(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within the largest power of two below ``radius``."""
    min_cosine = 1 - (2 ** (np.ceil(np.log2(radius)) - 1)) ** 2 / 2
    assignments = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        is_unassigned = np.ones(len(uncovered), bool)
        coverage = points[uncovered[:_NET_BATCH]] @ points[uncovered].T >= min_cosine
        np.fill_diagonal(coverage, True)
        for index, covered in enumerate(coverage):
            if is_unassigned[index]:
                assignments[uncovered[covered & is_unassigned]] = uncovered[index]
                is_unassigned &= ~covered
        uncovered = uncovered[is_unassigned]
    # Rounding can put every point just inside the first ball. If so, split at the next level down.
    return assignments if assignments.any() else _assign_centres(points, radius / 2)
