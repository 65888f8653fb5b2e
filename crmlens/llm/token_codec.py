"""A compact binary format for token ids.

Ids are coded by an arithmetic coder (a range coder in its form with one state
number, rANS) whose probabilities come from the ids seen so far. Three
predictions are mixed: the id that last followed the two previous ids, the id
that last followed the previous id, and the frequencies of all ids. How much
each weighs is learned from how often it was right.

A block starts from an empty model and carries a checksum, so it is read without
any other block. Inside a block the ids lie in up to 4,096 equal lanes. One step
codes one id of every lane with numpy, and all lanes share the model. The coder
gives back last what went in first, so its states are worked out from the last
step to the first, and a reader starts with those that came out.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAX_LANES = 4096
_LANE_IDS = 96  # ids per lane at least, so that a lane's closing state weighs little
_TOTAL_BITS = 26
_TOTAL = 1 << _TOTAL_BITS
_FREQUENCY_BITS = 20
_SLOTS = 1 << 18  # of the table of id pairs
_HEADER = struct.Struct("<4sIIIII")  # mark, ids, lanes, vocabulary, crc32 of the ids, words
_MARK = b"TIX2"
_LOWEST = 1 << 31  # a lane's state lies between this and 2**63; words of 32 bits keep it there
_PAIR, _SINGLE, _OTHER = range(3)  # what told an id: the pair before it, the single id before it, or neither


class _Mixture:
    """The predictions that encoder and decoder both derive from the ids coded so far."""

    def __init__(self, lanes: int, vocabulary: int):
        self._vocabulary = vocabulary
        self._previous = np.zeros(lanes, np.int64)
        self._older = np.zeros(lanes, np.int64)
        # What last followed an id or a pair, times four, plus how far that is trusted.
        self._after = np.zeros(vocabulary, np.int32), np.zeros(_SLOTS, np.int32)
        # By trust in both guesses and whether they agree: how often each outcome came.
        self._outcomes = np.tile(np.array([[0.5], [0.5], [3.0]]), (1, 32))
        self._seen = np.zeros(vocabulary, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._step = 0
        self._count()

    def _count(self) -> None:
        for ids in self._uncounted:
            self._seen += np.bincount(ids, minlength=self._vocabulary)
        self._uncounted = []
        room = (1 << _FREQUENCY_BITS) - self._vocabulary
        frequency = 1 + self._seen * room // max(1, int(self._seen.sum()))
        # A guessed id takes the whole of its guess's part, which stands behind those of all ids.
        self._ends = np.append(np.cumsum(frequency), 1 << _FREQUENCY_BITS)
        self._ends[-2] = 1 << _FREQUENCY_BITS  # what rounding left over goes to the last id
        self._starts = np.concatenate([[0], self._ends[:-2], [0]])
        self._holders: np.ndarray | None = None

    def predict(self) -> None:
        """Sets each lane's two guesses, and where the parts of the three outcomes end in the coder's interval."""
        self._places = self._previous, (self._older * 0x9E3779B1 + self._previous * 0x85EBCA6B >> 7) & (_SLOTS - 1)
        self._found = [table.take(places, mode="clip") for table, places in zip(self._after, self._places, strict=True)]
        self.single, self.pair = (found >> 2 for found in self._found)
        trust = (self._found[1] & 3) << 2 | self._found[0] & 3
        self._case = (trust + ((self.single == self.pair) << 4)).astype(np.int64)
        shares = 1 + (self._outcomes[:2] / self._outcomes.sum(0) * (_TOTAL * 31 // 32)).astype(np.int64)
        guessed = shares[0] + shares[1]
        self._bases = np.concatenate([np.zeros(32, np.int64), shares[0], guessed])
        self._widths = np.concatenate([shares[0], shares[1], _TOTAL - guessed])

    def outcomes(self, place: np.ndarray) -> np.ndarray:
        """Which outcome's part holds each place of the interval."""
        ends = self._bases[32:64].take(self._case, mode="clip"), self._bases[64:].take(self._case, mode="clip")
        return (place >= ends[0]).view(np.int8) + (place >= ends[1]).view(np.int8)

    def find(self, place: np.ndarray) -> np.ndarray:
        """The ids whose parts hold the places, where neither guess does."""
        if self._holders is None:
            kind = np.uint16 if self._vocabulary <= 1 << 16 else np.int32
            self._holders = np.repeat(np.arange(self._vocabulary, dtype=kind), self._ends[:-1] - self._starts[:-1])
        base, width = self._bases[64:].take(self._case, mode="clip"), self._widths[64:].take(self._case, mode="clip")
        # The numbers are small enough for the quotient to be rounded down exactly.
        frequency = ((place - base + 1 << _FREQUENCY_BITS) - 1) / width
        return self._holders.take(frequency.astype(np.int64), mode="clip")

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes in the ids of one step. Returns where each one's part of the interval starts, and its width."""
        row = self._case + (outcome.astype(np.int64) << 5)
        base, whole = self._bases.take(row, mode="clip"), self._widths.take(row, mode="clip")
        part = np.where(outcome == _OTHER, ids, self._vocabulary)
        start = self._starts.take(part, mode="clip") * whole >> _FREQUENCY_BITS
        width = (self._ends.take(part, mode="clip") * whole >> _FREQUENCY_BITS) - start
        self._outcomes += np.bincount(row, minlength=96).reshape(3, 32)
        short = ids.astype(np.int32)
        for table, places, found, guess in zip(self._after, self._places, self._found, (self.single, self.pair), strict=True):
            table[places] = short << 2 | np.minimum((found & 3) + 1, 3) * (short == guess)
        self._uncounted.append(ids)
        self._older, self._previous = self._previous, ids
        self._step += 1
        if self._step % 16 == 0 or self._step & (self._step - 1) == 0:
            self._count()
        return base + start, width


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """One block holding ``ids``, each below ``vocabulary``."""
    ids = np.ascontiguousarray(ids, "<u4")
    lanes = int(min(MAX_LANES, max(1, ids.size // _LANE_IDS)))
    steps = -(-ids.size // lanes)
    columns = np.zeros(lanes * steps, np.int64)
    columns[: ids.size] = ids
    columns = np.ascontiguousarray(columns.reshape(lanes, steps).T)
    model, parts = _Mixture(lanes, vocabulary), []
    for column in columns:
        model.predict()
        by_pair, by_single = (column == model.pair).view(np.int8), (column == model.single).view(np.int8)
        start, width = model.learn(column, _OTHER - np.maximum(by_pair * np.int8(2), by_single))
        parts.append((start.astype(np.uint32), width.astype(np.uint32)))
    state, words = np.full(lanes, _LOWEST, np.uint64), [np.empty(0, "<u4")]
    for start, width in reversed(parts):
        start, width = start.astype(np.uint64), width.astype(np.uint64)
        full = np.flatnonzero(state >= width << np.uint64(63 - _TOTAL_BITS))
        moved = state.take(full)
        words.append(moved.astype("<u4"))
        state[full] = moved >> np.uint64(32)
        state += state // width * (np.uint64(_TOTAL) - width) + start
    word = np.concatenate(words[::-1])
    head = _HEADER.pack(_MARK, ids.size, lanes, vocabulary, zlib.crc32(ids.tobytes()), word.size)
    return head + state.astype("<u8").tobytes() + word.tobytes()


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of one block. Raises ``ValueError`` for a damaged block."""
    mark, size, lanes, vocabulary, crc, n_words = _HEADER.unpack_from(block)
    if mark != _MARK or len(block) != _HEADER.size + 8 * lanes + 4 * n_words:
        raise ValueError("not a whole block of token ids")
    state = np.frombuffer(block, "<i8", lanes, _HEADER.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", n_words, _HEADER.size + 8 * lanes).astype(np.int64)
    steps, read = -(-size // lanes), 0
    out = np.empty((steps, lanes), np.int64)
    model = _Mixture(lanes, vocabulary)
    for k in range(steps):
        model.predict()
        place = state & (_TOTAL - 1)
        outcome = model.outcomes(place)
        out[k] = np.where(outcome == _OTHER, model.find(place), np.where(outcome == _PAIR, model.pair, model.single))
        start, width = model.learn(out[k], outcome)
        state = (state >> _TOTAL_BITS) * width + place - start
        low = np.flatnonzero(state < _LOWEST)
        if read + low.size > n_words:
            raise ValueError("damaged block of token ids")
        state[low] = state.take(low) << 32 | words[read : read + low.size]
        read += low.size
    ids = np.ascontiguousarray(out.T).reshape(-1)[:size].astype("<u4")
    if zlib.crc32(ids.tobytes()) != crc:
        raise ValueError("damaged block of token ids")
    return ids
