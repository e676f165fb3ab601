"""Filters that prune candidate pairs in a set similarity join with no false negatives."""

from __future__ import annotations

from fractions import Fraction
from operator import sub

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, col, expr, floor, least, lit, shiftright

from riskloom.functions.sql import packed_array


class JaccardThreshold:
    """A Jaccard similarity threshold, stored as a fraction to avoid rounding in comparisons.

    The filters expect two table aliases, ``one`` and ``other``. Each must have a set's ``summary``
    columns (size and signature) and the zero-based ``position`` of a token common to both sets.
    A signature consists of ``signature_words`` longs; that count must be a power of two.
    """

    def __init__(self, threshold: float, signature_words: int) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        ratio = Fraction(threshold).limit_denominator(1_000_000)
        self._part = lit(ratio.numerator).cast("long")
        self._whole = lit(ratio.denominator).cast("long")
        self._signature_columns = [
            f"signature{index}" for index in range(signature_words)
        ]
        self.summary = ["size", *self._signature_columns]

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes with ``overlap`` shared tokens meet the threshold."""
        return (self._whole + self._part) * overlap >= self._part * (size + other_size)

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared token with every similar set."""
        max_unmatched = floor((self._whole - self._part) * size / self._whole)
        return (max_unmatched + 1).cast("int")

    def short_prefix_length(self, size: Column) -> Column:
        """Like ``prefix_length``, but only for similar sets at least as large as this one."""
        max_unmatched = floor(
            (self._whole - self._part) * size / (self._whole + self._part)
        )
        return (max_unmatched + 1).cast("int")

    def signature(self, tokens: Column) -> list[Column]:
        """Build a bitmap signature in which each hashed token toggles one bit."""
        n_bits = 64 * len(self._signature_columns)

        def build_word(index: int) -> Column:
            bit_masks = np.zeros(n_bits, np.int64)
            bit_masks[64 * index : 64 * (index + 1)] = 1 << np.arange(64)
            mask_lookup = expr(packed_array(bit_masks.tolist(), "array<long>"))
            return aggregate(
                tokens,
                lit(0).cast("long"),
                lambda acc, token: acc.bitwiseXOR(
                    mask_lookup[token.bitwiseAND(n_bits - 1)]
                ),
            )

        return [
            build_word(index).alias(name)
            for index, name in enumerate(self._signature_columns)
        ]

    def signatures_allow(self, unsigned: Column | int = 0) -> Column:
        """Check whether the signatures' upper bound on the overlap meets the threshold.

        Each differing bit implies a token in the symmetric difference of the sets. ``unsigned``
        counts additional such tokens that were excluded from the signatures.
        """
        bit_counts = (
            f"bit_count(one.{word} ^ other.{word})" for word in self._signature_columns
        )
        min_distance = expr(" + ".join(bit_counts)) + unsigned
        size, other_size = _get_pair_columns("size")
        return self.reached(
            shiftright(size + other_size - min_distance, 1), size, other_size
        )

    def filters_allow(self, unsigned: Column | int = 0) -> Column:
        """Apply the length, positional and signature filters.

        Assumes that ``position`` refers to the pair's first shared token.
        """
        sizes = _get_pair_columns("size")
        remaining = map(sub, sizes, _get_pair_columns("position"))
        return (
            self.reached(least(*sizes), *sizes)
            & self.reached(least(*remaining), *sizes)
            & self.signatures_allow(unsigned)
        )


def _get_pair_columns(name: str) -> tuple[Column, Column]:
    return col(f"one.{name}"), col(f"other.{name}")
