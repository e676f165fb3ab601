"""SentencePiece segmentation sampling, deterministic per row key, with lossless decoding.

See Kudo, "Subword Regularization", 2018. The forward pass sums the weights of all paths to each
position in the piece lattice. The backward pass then samples pieces starting from the end, so each
segmentation is sampled with probability exactly proportional to its weight.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from sentencepiece import SentencePieceProcessor

from riskloom.functions.sql import quote
from riskloom.llm.ragged import (
    binary_array,
    dictionary_encode_chunks,
    flatten_bytes,
    list_array,
    counts_to_row_ids,
)
from riskloom.llm.tasks import sliced_udf

_SPACE = ord(" ")
_NO_PIECE = -1
# Sentinel byte: it is invalid in UTF-8, so no piece contains it.
_CHUNK_START = 0xFF


def encode_pieces(
    documents: DataFrame,
    model_file: str,
    key_col: str = "doc_id",
    seed: int = 0,
    alpha: float = 0.5,
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of each row's text, and a ``lossless`` flag.

    A segmentation is sampled in proportion to the product of its piece probabilities, raised to
    ``alpha``. Sampling depends only on the text, ``key_col`` and ``seed``, so reruns and duplicate
    rows get the same result; use a new seed for each epoch. Text is not normalized, and
    out-of-vocabulary characters are encoded as bytes, so the model must have byte fallback.
    ``lossless`` is the result of a round-trip decode check.

    NULL text yields NULL, empty text yields no pieces, and NULL is a valid key. Texts and words may
    be of any length. Existing ``piece_ids`` and ``lossless`` columns are overwritten.
    """
    model_bytes = _read_model_bytes(model_file)

    def encode_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        model = _load_model(model_bytes)
        ids = model.sample(texts, seeds.to_numpy(), alpha)
        lossless = pc.equal(model.decode(ids), texts).fill_null(True)
        return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])

    encode_udf = sliced_udf(
        documents.sparkSession, encode_batch, "piece_ids array<int>, lossless boolean"
    )
    result = encode_udf(col("text").cast("binary"), xxhash64(lit(seed), quote(key_col)))
    return documents.withColumns(
        {"piece_ids": result.piece_ids, "lossless": result.lossless}
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded_text`` column, preserving NULLs."""
    model_bytes = _read_model_bytes(model_file)
    decode_udf = sliced_udf(
        df.sparkSession, lambda ids: _load_model(model_bytes).decode(ids), "binary"
    )
    return df.withColumn("decoded_text", decode_udf("piece_ids").cast("string"))


class PieceModel:
    """A SentencePiece vocabulary indexed for vectorized sampling and decoding."""

    def __init__(self, definition: bytes) -> None:
        model = SentencePieceProcessor(model_proto=definition)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if model.unk_id() in self._byte_ids:
            raise ValueError(
                "the model has no byte fallback, so it cannot spell every text"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        vocab = {
            model.id_to_piece(piece_id).replace("▁", " ").encode(): piece_id
            for piece_id in range(len(model))
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        pieces = [b""] * len(model)
        for piece, piece_id in vocab.items():
            pieces[piece_id] = piece
        for byte, piece_id in enumerate(self._byte_ids):
            pieces[piece_id] = bytes([byte])

        self._spellings = pa.array(pieces, pa.large_binary())
        self._lengths = np.array(list(map(len, pieces)))
        self.log_probabilities = _log_probabilities(model, list(vocab.values()))
        self._adds_space = model.encode("a", out_type=str)[0].startswith("▁")
        self._never_together = np.ones((256, 256), bool)
        for piece in vocab:
            self._never_together[list(piece[:-1]), list(piece[1:])] = False
        self._trie_steps, self._trie_pieces = _build_reverse_trie(vocab)
        # Following these suffix links from the longest match visits all pieces ending at a position.
        self._next_shorter = np.array(
            [_find_longest_suffix_piece(p[1:], vocab) for p in pieces]
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample one segmentation per text, as a list of piece ids."""
        data, offsets = flatten_bytes(texts)
        if self._adds_space:
            starts = offsets[:-1][np.diff(offsets) > 0]
            data = np.insert(data, starts, _SPACE)
            offsets = offsets + starts.searchsorted(offsets)
        # Split the lattice between bytes that are never adjacent in a piece, such as before each
        # word. The forward pass then runs only once per distinct chunk.
        is_boundary = self._never_together[np.roll(data, 1), data]
        chunks, chunk_ids, text_chunk_offsets = dictionary_encode_chunks(
            data, offsets, is_boundary
        )
        chunk_data, chunk_offsets = flatten_bytes(chunks)
        origins = chunk_offsets[:-1] + np.arange(len(chunks))
        lengths = np.diff(chunk_offsets)
        longest_ids = self._longest_pieces(
            np.insert(chunk_data, chunk_offsets[:-1], _CHUNK_START)
        )
        log_weights = alpha * self.log_probabilities
        forward = self._filter_forward(longest_ids, origins, lengths, log_weights)

        sampled_ids = np.full(len(data), _NO_PIECE, np.int32)
        pos = lengths[chunk_ids]
        origin = origins[chunk_ids]
        start = np.cumsum(pos) - pos
        rng_base = (seeds - offsets[:-1])[
            counts_to_row_ids(np.diff(text_chunk_offsets))
        ] + start
        while len(pos):
            ids = self._draw(
                origin + pos,
                _splitmix64_uniform(rng_base + pos),
                longest_ids,
                forward,
                log_weights,
            )
            pos = pos - self._lengths[ids]
            sampled_ids[start + pos] = ids
            active = np.flatnonzero(pos)
            pos = pos[active]
            origin = origin[active]
            start = start[active]
            rng_base = rng_base[active]
        piece_starts = np.flatnonzero(sampled_ids != _NO_PIECE)
        return list_array(
            sampled_ids[piece_starts],
            piece_starts.searchsorted(offsets),
            texts.is_null(),
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to UTF-8 bytes."""
        data, piece_offsets = flatten_bytes(self._spellings.take(ids.flatten()))
        offsets = piece_offsets[
            np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        ]
        if self._adds_space:
            starts = offsets[:-1][np.diff(offsets) > 0]
            starts = starts[data[starts] == _SPACE]
            data = np.delete(data, starts)
            offsets = offsets - starts.searchsorted(offsets)
        rows = pa.array(
            np.arange(len(ids)), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )
        return binary_array(data, offsets).take(rows).cast(pa.binary())

    def _longest_pieces(self, data: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, or its byte fallback id."""
        longest_ids = self._byte_ids[data]
        ends = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        length = 0
        while len(ends):
            states = self._trie_steps.get_indexer(states << 8 | data[ends - length]) + 1
            active = np.flatnonzero(states)
            ends = ends[active]
            states = states[active]
            length = length + 1
            ids = self._trie_pieces[states]
            matched = np.flatnonzero(ids != _NO_PIECE)
            longest_ids[ends[matched]] = ids[matched]
        return longest_ids

    def _filter_forward(
        self,
        longest_ids: np.ndarray,
        origins: np.ndarray,
        lengths: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Compute the log total weight of all paths from a chunk's start to each position."""
        forward = np.zeros(len(longest_ids))
        for depth in range(1, lengths.max(initial=0) + 1):
            origins = origins[lengths >= depth]
            lengths = lengths[lengths >= depth]
            nodes = origins + depth
            ids = longest_ids[nodes]
            forward[nodes] = forward[nodes - self._lengths[ids]] + log_weights[ids]
            while len(
                active := np.flatnonzero((ids := self._next_shorter[ids]) != _NO_PIECE)
            ):
                nodes, ids = nodes[active], ids[active]
                acc = forward[nodes]
                score = forward[nodes - self._lengths[ids]] + log_weights[ids]
                forward[nodes] = np.maximum(acc, score) + np.log1p(
                    np.exp(-abs(acc - score))
                )
        return forward

    def _draw(
        self,
        nodes: np.ndarray,
        uniforms: np.ndarray,
        longest_ids: np.ndarray,
        forward: np.ndarray,
        log_weights: np.ndarray,
    ) -> np.ndarray:
        """Sample each node's incoming piece in proportion to its share of the node's weight."""
        sampled_ids = ids = longest_ids[nodes]
        rows = np.arange(len(nodes))
        while len(rows):
            prev_nodes = nodes - self._lengths[ids]
            uniforms = uniforms - np.exp(
                forward[prev_nodes] + log_weights[ids] - forward[nodes]
            )
            ids = self._next_shorter[ids]
            active = np.flatnonzero((uniforms >= 0) & (ids != _NO_PIECE))
            rows = rows[active]
            nodes = nodes[active]
            uniforms = uniforms[active]
            ids = ids[active]
            sampled_ids[rows] = ids
        return sampled_ids


@lru_cache(maxsize=1)
def _load_model(definition: bytes) -> PieceModel:
    return PieceModel(definition)


def _read_model_bytes(model_file: str) -> bytes:
    """Read a serialized model and validate it by loading it."""
    model_bytes = Path(model_file).read_bytes()
    _load_model(model_bytes)
    return model_bytes


def _log_probabilities(
    model: SentencePieceProcessor, piece_ids: list[int]
) -> np.ndarray:
    """Return unigram log probabilities, or Zipf estimates for BPE models, which only have ranks."""
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if (scores == scores.round()).all():
        zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(zipf_weights / zipf_weights.sum())
    log_probs = np.full(len(model), scores.min())
    log_probs[piece_ids] = scores
    return log_probs


def _build_reverse_trie(vocab: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return transitions (``state << 8 | byte``) to states 1, 2, ..., and each state's piece id."""
    transitions, state_to_id = {}, {}
    for piece, piece_id in vocab.items():
        state = 0
        for byte in reversed(piece):
            state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
        state_to_id[state] = piece_id
    all_states = range(len(transitions) + 1)
    return pd.Index(transitions), np.array(
        [state_to_id.get(s, _NO_PIECE) for s in all_states]
    )


def _find_longest_suffix_piece(text: bytes, vocab: dict[bytes, int]) -> int:
    suffixes = (text[start:] for start in range(len(text)))
    return next((vocab[suffix] for suffix in suffixes if suffix in vocab), _NO_PIECE)


def _splitmix64_uniform(counters: np.ndarray) -> np.ndarray:
    """Generate a uniform value in [0, 1) for each counter using SplitMix64."""
    mixed = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> 31)) >> 11).view(np.int64) * 2.0**-53
