"""Convert texts to sets of hashed word n-grams (shingles)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from riskloom.llm.ragged import changes, counts_to_offsets

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(tokens.values, "")
    offsets = counts_to_offsets(is_word.to_numpy(zero_copy_only=False))[tokens.offsets]
    encoded = tokens.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    hashes = hashes[encoded.indices.filter(is_word).to_numpy()]

    def get_distinct_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < width:
            return _hash_windows(hashes[start:stop], max(stop - start, 1))
        sorted_shingles = np.sort(shingles[start : stop - width + 1])
        return sorted_shingles[changes(sorted_shingles)]

    shingles = _hash_windows(hashes, width)
    return [
        get_distinct_shingles(start, stop) for start, stop in pairwise(offsets.tolist())
    ]


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    result = hashes[:n_windows]
    for offset in range(1, width):
        result = (result ^ (result >> 31)) * _HASH_MULTIPLIER + hashes[
            offset : offset + n_windows
        ]
    return result.view(np.int64)
