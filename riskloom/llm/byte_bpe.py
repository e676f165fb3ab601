"""A ``tokenizers`` wrapper that caches token ids to avoid re-tokenizing repeated words."""

from __future__ import annotations

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.ragged import (
    dictionary_encode_chunks,
    flatten_bytes,
    list_array,
    counts_to_offsets,
)

_CACHE_BYTES = 48 << 20
_CHUNKS_PER_CALL = 64
_SPACE = ord(" ")


class CachingTokenizer:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer always splits at a space adjacent to a visible ASCII character, so
    texts are split there and token ids are cached per chunk. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        self.vocabulary = max(vocab.values()) + 1
        # Byte-level tokens use one character per byte.
        self._token_bytes = np.zeros(self.vocabulary, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._allows_cut = _build_split_byte_mask(json.loads(tokenizer_json))
        self._known_chunks = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[1:-1] == _SPACE) + 1
        # Skip a space at the end of a text, since it has no right neighbour.
        spaces = spaces[~np.isin(spaces + 1, offsets, kind="table")]
        is_split = np.zeros(len(data), bool)
        is_split[spaces] = (
            self._allows_cut[data[spaces - 1]] | self._allows_cut[data[spaces + 1]]
        )
        chunks, chunk_indices, text_offsets = dictionary_encode_chunks(
            data, offsets, is_split
        )
        ids = self._ids_of(chunks).take(chunk_indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Look up token ids for distinct chunks, tokenizing and caching any cache misses."""
        while self._known_chunks.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            # Frequent chunks tend to appear early, so evict the newer half of the cache.
            half = len(self._known_chunks) // 2
            self._known_chunks, self._known_ids = (
                self._known_chunks[:half],
                self._known_ids[:half],
            )
        matches = pc.index_in(self._known_chunks, chunks)
        indices = np.full(len(chunks), -1)
        indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        is_miss = indices < 0
        new_chunks = chunks.filter(is_miss)
        indices[is_miss] = len(self._known_chunks) + np.arange(len(new_chunks))
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._tokenized(new_chunks)]
        )
        self._known_chunks = pa.concat_arrays([self._known_chunks, new_chunks])
        return self._known_ids.take(indices)

    def _tokenized(
        self, chunks: pa.Array, per_call: int = _CHUNKS_PER_CALL
    ) -> pa.Array:
        """Return the token ids of each chunk.

        Call overhead exceeds the cost of tokenizing a word, so chunks are concatenated at valid
        split points. The ids are then mapped back to chunks using the tokens' byte lengths.
        """
        data, offsets = flatten_bytes(chunks)
        starts = offsets[:-1]
        padded = np.append(data, np.uint8(0))
        is_visible = self._allows_cut[padded[starts + 1]] & (np.diff(offsets) > 1)
        can_join = (
            (padded[starts] == _SPACE)
            & is_visible
            & (np.arange(len(chunks)) % per_call > 0)
        )
        bounds = np.append(starts[~can_join], len(data))
        raw = data.tobytes()
        texts = (
            raw[start:stop].decode(errors="replace") for start, stop in pairwise(bounds)
        )
        encode = self._tokenizer.encode_batch_fast
        seqs = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        ids = np.fromiter(chain(*seqs), np.int32)
        id_offsets = counts_to_offsets(list(map(len, seqs)))
        if not can_join.any():
            return list_array(ids, id_offsets)
        token_byte_offsets = counts_to_offsets(self._token_bytes[ids])
        if np.array_equal(token_byte_offsets[id_offsets], bounds):
            return list_array(ids, token_byte_offsets.searchsorted(offsets))
        return self._tokenized(chunks, per_call=1)


def _build_split_byte_mask(config: dict) -> np.ndarray:
    """Return a mask of the byte values that allow a split before an adjacent space."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    consumes_spaces = any(
        x["lstrip"] or x["rstrip"] or " " in x["content"] for x in added_tokens
    )
    is_plain_byte_level = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not consumes_spaces
    )
    mask = np.zeros(256, bool)
    mask[ord("!") : ord("~") + 1] = is_plain_byte_level
    # Added tokens are extracted first, so a space before one belongs to the preceding text.
    mask[[token["content"].encode()[0] for token in added_tokens]] = False
    return mask
