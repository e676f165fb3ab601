"""Adaptive range coding of token ids into self-contained, checksummed blocks.

The model mixes three predictions for each id: the frequencies of all ids seen so far (order 0), and
the majority successors of the previous id (order 1) and previous two ids (order 2). The mixing
weights are also adaptive. The model is reset for every block, so blocks decode independently.

A block is split into lanes that advance in lockstep. Each lane has its own range coder and all
lanes share the model, so each step takes only a few vectorized operations.

Layout, little-endian: ``TID1``; id count, vocabulary size and CRC-32 of the ids (uint32 each);
word count per lane (uint16); encoded words (uint32); CRC-32 of all preceding bytes (uint32).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from riskloom.llm.ragged import counts_to_offsets, concat_ranges

_HEADER = struct.Struct("<4sIII")
_MAGIC = b"TID1"
_IDS_PER_LANE = 512

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
MAX_VOCABULARY = 1 << (_FREQUENCY_BITS - 1)

_WORD_BITS = 32
_WORD = 1 << _WORD_BITS

_ORDER2_SLOTS = 1 << 17
_REFRESH_STEPS = 64

# Deltas for a prediction's saturating confidence counter (0 to 3): four for a miss, four for a hit.
_CONFIDENCE_STEPS = np.array([0, -1, -1, -1, 1, 1, 1, 0])
_MIXER_STATES = 32


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


def ids_crc32(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def encode_block(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode token ids as a compressed block. All ids must be less than ``vocab_size``."""
    if not 0 <= ids.min(initial=0) <= ids.max(initial=0) < vocab_size <= MAX_VOCABULARY:
        raise ValueError(
            f"ids must be below the vocabulary size, itself at most {MAX_VOCABULARY}"
        )
    n_lanes, n_steps = _compute_lane_shape(len(ids))
    model = _ProbabilityModel(vocab_size, n_lanes)
    encoder = _Encoder(n_lanes, n_steps)
    for row in (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.copy()
    ):
        encoder.narrow(*model.observe(row.astype(np.int64)))
    word_counts, words = encoder.finish()
    body = _HEADER.pack(_MAGIC, len(ids), vocab_size, ids_crc32(ids))
    body += word_counts.astype("<u2").tobytes() + words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids, raising ``CorruptBlockError`` if it is corrupt."""
    body = block[:-4]
    checksum = int.from_bytes(block[-4:], "little")
    if not body.startswith(_MAGIC) or zlib.crc32(body) != checksum:
        raise CorruptBlockError("the block's bytes do not match their checksum")
    _, n_ids, vocab_size, expected_crc = _HEADER.unpack_from(body)
    n_lanes, n_steps = _compute_lane_shape(n_ids)
    word_counts = np.frombuffer(body, "<u2", n_lanes, _HEADER.size)
    words = np.frombuffer(body, "<u4", offset=_HEADER.size + word_counts.nbytes)
    model = _ProbabilityModel(vocab_size, n_lanes)
    decoder = _Decoder(word_counts, words)
    rows = np.empty((n_steps, n_lanes), np.uint32)
    for step in range(n_steps):
        rows[step] = row = model.id_at(decoder.target())
        decoder.narrow(*model.observe(row))
    ids = rows.T.ravel()[:n_ids]
    if ids_crc32(ids) != expected_crc:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _compute_lane_shape(n_ids: int) -> tuple[int, int]:
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


class _SuccessorTable:
    """Predicts the next id for each context using a streaming majority vote."""

    def __init__(self, n_contexts: int, n_lanes: int) -> None:
        self._table = np.zeros(n_contexts, np.int64)
        self.enter(np.zeros(n_lanes, np.int64))

    def enter(self, contexts: np.ndarray) -> None:
        self._contexts, self._entries = contexts, self._table.take(contexts)
        self.guess, self.confidence = self._entries >> 2, self._entries & 3

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        replacement = ((ids << 2) - self._entries) * (self.confidence == 0)
        confidence_delta = _CONFIDENCE_STEPS.take(self.confidence + (hit << 2))
        self._table.put(self._contexts, self._entries + replacement + confidence_delta)


class _ProbabilityModel:
    """Divides ``2 ** _TOTAL_BITS`` into intervals for each lane's next id, ordered by id.

    An id's interval size is its weighted frequency plus a bonus per higher order that predicts it.
    """

    def __init__(self, vocab_size: int, n_lanes: int) -> None:
        self._order1 = _SuccessorTable(vocab_size, n_lanes)
        self._order2 = _SuccessorTable(_ORDER2_SLOTS, n_lanes)
        self._previous = np.zeros(n_lanes, np.int64)
        self._counts = np.zeros(vocab_size, np.int64)
        # Hit counts per mixer state: neither order, order 1 only, order 2 only, and both.
        self._outcomes = np.tile([4, 1, 1, 0], (_MIXER_STATES, 1))
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._steps = 0
        self._refresh()
        self._mix()

    def id_at(self, target: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each lane's target."""
        if self._id_of_unit is None:
            ids = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._id_of_unit = np.repeat(ids, self._frequencies)
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        start1 = self._weight * self._starts.take(pred1) + self._bonus2 * (
            pred2 < pred1
        )
        start2 = self._weight * self._starts.take(pred2) + self._bonus1 * (
            pred1 <= pred2
        )
        bonus_offset = np.minimum(np.maximum(target - start1, 0), self._bonus1)
        bonus_offset += np.minimum(np.maximum(target - start2, 0), self._bonus2)
        slot = ((target - bonus_offset) / self._weight).astype(np.int64)
        return self._id_of_unit.take(slot).astype(np.int64)

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's current interval start and size, and update the model with the ids."""
        pred1 = self._order1.guess
        pred2 = self._order2.guess
        hit1 = (pred1 == ids).astype(np.int64)
        hit2 = (pred2 == ids).astype(np.int64)
        start = self._weight * self._starts.take(ids)
        start += self._bonus1 * (pred1 < ids) + self._bonus2 * (pred2 < ids)
        size = self._weight * self._frequencies.take(ids)
        size += self._bonus1 * hit1 + self._bonus2 * hit2

        self._order1.learn(ids, hit1)
        self._order2.learn(ids, hit2)
        self._pending.append((ids, (self._state << 2) + (hit2 << 1) + hit1))
        self._steps += 1
        if self._steps % _REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        self._order1.enter(ids)
        self._order2.enter((self._previous * 40503 + ids) & (_ORDER2_SLOTS - 1))
        self._previous = ids
        self._mix()
        return start.view(np.uint64), size.view(np.uint64)

    def _mix(self) -> None:
        """Select each lane's mixing weights from the confidence and agreement of orders 1 and 2."""
        agree = (self._order1.guess == self._order2.guess).astype(np.int64)
        self._state = (
            self._order1.confidence + (self._order2.confidence << 2) + (agree << 4)
        )
        self._weight, self._bonus1, self._bonus2 = (
            row.take(self._state) for row in self._weights
        )

    def _refresh(self) -> None:
        """Apply pending observations and recompute the frequencies and mixing weights."""
        if self._pending:
            ids, outcomes = map(np.concatenate, zip(*self._pending))
            self._counts += np.bincount(ids, minlength=len(self._counts))
            self._outcomes += np.bincount(
                outcomes, minlength=self._outcomes.size
            ).reshape(-1, 4)
            self._pending = []
        smoothed = 32 * self._counts + 1
        budget = (1 << _FREQUENCY_BITS) - len(self._counts)
        self._frequencies = 1 + smoothed * budget // smoothed.sum()
        self._starts, self._id_of_unit = counts_to_offsets(self._frequencies), None

        _, only1, only2, both = self._outcomes.T
        scale = 1 << _WEIGHT_BITS
        weights = (
            np.stack([only1, only2 + both]) * (scale - 1) // self._outcomes.sum(axis=1)
        )
        self._weights = [scale - weights.sum(axis=0), *(weights << _FREQUENCY_BITS)]


class _Encoder:
    """One 64-bit range encoder per lane, renormalized by emitting 32 bits at a time."""

    def __init__(self, n_lanes: int, n_steps: int) -> None:
        self._low = np.zeros(n_lanes, np.uint64)
        self._range = ~self._low
        self._words = np.zeros(n_lanes * (n_steps + 2), np.uint64)
        self._firsts = np.arange(n_lanes) * (n_steps + 2)
        self._ends = self._firsts.copy()

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        scale = self._range >> _TOTAL_BITS
        increment = scale * start
        self._low += increment
        overflowed = np.flatnonzero(self._low < increment)
        self._words[self._ends[overflowed] - 1] += 1
        self._range = scale * size
        self._emit(np.flatnonzero(self._range < _WORD))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush all lanes, propagate carries, and return the per-lane word counts and the words."""
        for _ in range(2):
            self._emit(np.arange(len(self._low)))
        word_counts = self._ends - self._firsts
        words = self._words[concat_ranges(self._firsts, word_counts)]
        while len(overflowed := np.flatnonzero(words >= _WORD)):
            words[overflowed] -= _WORD
            words[overflowed - 1] += 1
        return word_counts, words

    def _emit(self, lanes: np.ndarray) -> None:
        self._words[self._ends[lanes]] = self._low[lanes] >> _WORD_BITS
        self._ends[lanes] += 1
        self._low[lanes] <<= _WORD_BITS
        self._range[lanes] <<= _WORD_BITS


class _Decoder:
    """Decodes ``_Encoder`` output, tracking each lane's code relative to the range's lower bound."""

    def __init__(self, word_counts: np.ndarray, words: np.ndarray) -> None:
        self._words = words.astype(np.uint64)
        lane_starts = counts_to_offsets(word_counts)[:-1]
        self._code = (self._words[lane_starts] << _WORD_BITS) | self._words[
            lane_starts + 1
        ]
        self._range = ~np.zeros(len(word_counts), np.uint64)
        self._next = lane_starts + 2

    def target(self) -> np.ndarray:
        return (self._code // (self._range >> _TOTAL_BITS)).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        scale = self._range >> _TOTAL_BITS
        self._code -= scale * start
        self._range = scale * size
        lanes = np.flatnonzero(self._range < _WORD)
        self._code[lanes] = (self._code[lanes] << _WORD_BITS) | self._words[
            self._next[lanes]
        ]
        self._next[lanes] += 1
        self._range[lanes] <<= _WORD_BITS
