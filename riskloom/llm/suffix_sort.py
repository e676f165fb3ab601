"""Blockwise suffix sorting using a difference cover.

See Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting", 2007. Any two positions can
be shifted by the same small offset so that both are in the cover. Only suffixes in the cover need
long comparisons. All other ties on a long common prefix are resolved with two rank lookups.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.ragged import changes, counts_to_row_ids, concat_ranges

PERIOD = 16
# Every residue modulo PERIOD is the difference of two of these values.
DIFFERENCE_COVER = (0, 1, 2, 5, 8)


def _first_common_step(left: int, right: int) -> int:
    steps = range(PERIOD)
    return next(
        s
        for s in steps
        if (left + s) % PERIOD in DIFFERENCE_COVER
        and (right + s) % PERIOD in DIFFERENCE_COVER
    )


_STEPS = np.array(
    [[_first_common_step(a, b) for b in range(PERIOD)] for a in range(PERIOD)]
)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Returns the sorted indices into ``starts`` and a mask of suffixes that differ from their
    predecessor. Every suffix must have at least ``depth`` bytes; ``depth`` must exceed ``PERIOD``.
    """
    comparator = _DifferenceCoverComparator(data, starts, depth)
    prefixes = _sliding_windows(data, PERIOD)[starts]
    order = np.argsort(prefixes, kind="stable")
    is_group_start = changes(prefixes[order])

    # Three-way quicksort, vectorized across all groups of tied suffixes.
    group_starts = np.flatnonzero(is_group_start)
    sizes = np.diff(group_starts, append=len(order))
    while (tied := sizes > 1).any():
        group_starts = group_starts[tied]
        sizes = sizes[tied]
        indices = concat_ranges(group_starts, sizes)
        group_ids = counts_to_row_ids(sizes)
        pivots = starts[order[group_starts + sizes // 2]]
        partition_ids = (
            3 * group_ids
            + 1
            + comparator.sign(starts[order[indices]], pivots[group_ids])
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[indices], partition_ids = (
            order[indices[permutation]],
            partition_ids[permutation],
        )
        boundaries = np.flatnonzero(changes(partition_ids))
        is_group_start[indices[boundaries]] = True
        needs_sort = partition_ids[boundaries] % 3 != 1
        group_starts = indices[boundaries][needs_sort]
        sizes = np.diff(boundaries, append=len(partition_ids))[needs_sort]
    return order, is_group_start


class _DifferenceCoverComparator:
    """Constant-time comparator for suffixes whose first ``PERIOD`` bytes are equal."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, depth: int) -> None:
        self._ranked_bytes = depth - PERIOD
        self._tails = _sliding_windows(data, PERIOD)
        is_reachable = np.zeros(len(data), bool)
        is_reachable[starts] = True
        for step in range(PERIOD.bit_length() - 1):
            is_reachable[1 << step :] |= is_reachable[: -(1 << step)]
        sample = np.flatnonzero(is_reachable)
        sample = sample[np.isin(sample % PERIOD, DIFFERENCE_COVER)]
        self._ranks = np.zeros(len(data), np.int32)
        self._ranks[sample] = _ranks(_sliding_windows(data, self._ranked_bytes)[sample])

    def sign(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return -1, 0 or 1 if the left suffix is less than, equal to or greater than the right."""
        step = _STEPS[left % PERIOD, right % PERIOD]
        sign = np.sign(self._ranks[left + step] - self._ranks[right + step])
        # When ranks are equal, at most the last PERIOD bytes remain to be compared.
        tied = np.flatnonzero(sign == 0)
        left_tails, right_tails = (
            self._tails[side[tied] + self._ranked_bytes] for side in (left, right)
        )
        sign[tied] = (left_tails > right_tails).astype(np.int32) - (
            left_tails < right_tails
        )
        return sign


def _ranks(strings: np.ndarray) -> np.ndarray:
    order = np.argsort(strings, kind="stable")
    ranks = np.empty(len(strings), np.int32)
    ranks[order] = np.cumsum(changes(strings[order]))
    return ranks


def _sliding_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Return a zero-copy view of all ``width``-byte sliding windows as byte strings."""
    return np.ndarray(max(len(data) - width + 1, 0), f"S{width}", data, strides=1)
