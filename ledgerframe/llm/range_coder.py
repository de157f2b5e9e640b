"""Range coder for blocks of token ids with an adaptive context-mixing model.

Each block stands alone: its model starts empty and its header holds checksums.
A block is cut into lanes that are coded side by side, one id of every lane at
a time, so that each step is a few vector operations.  All lanes share the
model, which learns from a step's ids before the next step.

Three predictions are mixed for every id: how often ids occurred so far
(order 0), the id that last followed the previous one (order 1), and the id
that last followed the previous two (order 2).  How much each counts is learned
within the block from how often predictions of equal confidence came true.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 20
MAGIC = b"TIDS"
_HEADER = struct.Struct("<4sIIIII")
_LANES, _STEPS = 4096, 256
_SHARES = 1024  # the three predictions share the probability in 1024 parts
_UNIT = 20  # order-0 frequencies add up to 1 << _UNIT
_CONFIDENT = 7
_U = np.uint64
_LOW_RANGE, _DIGIT = _U(1 << 32), _U(32)


class BlockError(ValueError):
    """A block does not hold what was written."""


class _Model:
    """Adaptive predictions for one block; coder and decoder drive it with the same ids."""

    def __init__(self, vocabulary: int, lanes: int):
        self.size = vocabulary
        self.seen = np.zeros(vocabulary, np.int64)
        self.after_one = np.zeros(1 << 16, np.uint32)  # predicted id * 8 + confidence
        self.after_two = np.zeros(1 << 18, np.uint32)
        self.last = np.zeros(lanes, np.int64)
        self.context = np.zeros(lanes, np.int64)
        self.tries = np.full(64, 8.0)
        self.right_two = np.full(64, 1.0)
        self.right_one = np.full(64, 1.0)
        self.step = 0
        self.recent: list[np.ndarray] = []
        self._refresh()

    def _refresh(self) -> None:
        """Recompute order-0 frequencies and the shares of the predictions."""
        room = (1 << _UNIT) - self.size
        counted = int(self.seen.sum())
        frequency = 1 + (self.seen * room // counted if counted else np.full(self.size, room // self.size))
        frequency[int(frequency.argmax())] += (1 << _UNIT) - int(frequency.sum())
        self.below = np.zeros(self.size + 1, np.uint64)
        np.cumsum(frequency.astype(np.uint64), out=self.below[1:])
        self.frequency = frequency.astype(np.uint64)
        self.id_at = None  # built when a decoder asks
        two = np.minimum(self.right_two / self.tries, 0.97)
        one = np.minimum(self.right_one / self.tries, 0.98 - two)
        share_two, share_one = (two * _SHARES).astype(np.uint64), (np.maximum(one, 0) * _SHARES).astype(np.uint64)
        self.mass_of_two, self.mass_of_one = share_two << _U(_UNIT), share_one << _U(_UNIT)
        self.rest_of = _U(_SHARES) - share_two - share_one

    def predict(self) -> None:
        """Look up what follows each lane's last ids, and how much each prediction counts."""
        self.slot_one = self.last & 0xFFFF
        self.slot_two = ((self.context * 0x9E3779B1 + self.last * 0x85EBCA6B) >> 14) & 0x3FFFF
        one, two = self.after_one[self.slot_one].astype(np.int64), self.after_two[self.slot_two].astype(np.int64)
        self.sure_one, self.sure_two = one & 7, two & 7
        self.id_one, self.id_two = one >> 3, two >> 3
        self.state = self.sure_two * 8 + self.sure_one
        self.mass_one, self.mass_two, self.rest = self.mass_of_one[self.state], self.mass_of_two[self.state], self.rest_of[self.state]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of the ids' intervals in the mixed distribution, of 1024 << 20 in all."""
        start = self.below[ids] * self.rest + self.mass_two * (ids > self.id_two) + self.mass_one * (ids > self.id_one)
        width = self.frequency[ids] * self.rest + self.mass_two * (ids == self.id_two) + self.mass_one * (ids == self.id_one)
        return start, width

    def find(self, point: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold the points."""
        if self.id_at is None:
            self.id_at = np.repeat(np.arange(self.size), self.frequency.astype(np.int64))
        first, second = np.minimum(self.id_one, self.id_two), np.maximum(self.id_one, self.id_two)
        swap = (self.mass_one - self.mass_two) * (self.id_one < self.id_two)
        mass_first, mass_second = self.mass_two + swap, self.mass_one - swap
        # Take the predicted ids' extra mass out of the way, the larger id's first.
        at = self.below[second] * self.rest + mass_first * (first < second)
        point = point - np.minimum(point - at, mass_second) * (point >= at)
        at = self.below[first] * self.rest
        point = point - np.minimum(point - at, mass_first) * (point >= at)
        return self.id_at[(point.view(np.int64) / self.rest.view(np.int64)).astype(np.int64)]

    def learn(self, ids: np.ndarray) -> None:
        """Take in one id of every lane."""
        hit_one, hit_two = ids == self.id_one, ids == self.id_two
        self.after_one[self.slot_one] = ids * 8 + np.minimum(self.sure_one + 1, _CONFIDENT) * hit_one
        self.after_two[self.slot_two] = ids * 8 + np.minimum(self.sure_two + 1, _CONFIDENT) * hit_two
        self.context, self.last = self.last, ids
        self.recent.append(ids)
        self.step += 1
        if self.step & (self.step - 1) == 0 or self.step % 32 == 0:
            self.seen += np.bincount(np.concatenate(self.recent), minlength=self.size)
            self.recent = []
            self.tries += np.bincount(self.state, minlength=64)
            self.right_two += np.bincount(self.state[hit_two], minlength=64)
            self.right_one += np.bincount(self.state[hit_one & ~hit_two], minlength=64)
            self._refresh()


def encode_block(ids: np.ndarray) -> bytes:
    """Code up to ``BLOCK_IDS`` ids (32-bit unsigned, below 2^19) as one block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if not len(ids):
        return _HEADER.pack(MAGIC, 0, 0, 0, 0, 0)
    vocabulary = int(ids.max()) + 1
    if vocabulary > 1 << 19 or len(ids) > BLOCK_IDS:
        raise BlockError("a block takes at most 2^20 ids below 2^19")
    lanes = max(1, min(_LANES, len(ids) // _STEPS))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = _Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, (1 << 64) - 1, np.uint64)
    digits, used = np.zeros((steps + 2, lanes), np.uint64), np.zeros(lanes, np.int64)
    for now in grid:
        model.predict()
        start, width = model.interval(now)
        part = span >> _U(_UNIT + 10)
        moved = low + part * start
        carry = np.flatnonzero(moved < low)
        if len(carry):
            digits[used[carry] - 1, carry] += _U(1)
        low, span = moved, part * width
        short = np.flatnonzero(span < _LOW_RANGE)
        digits[used[short], short] = low[short] >> _DIGIT
        used[short] += 1
        low[short] <<= _DIGIT
        span[short] <<= _DIGIT
        model.learn(now)
    every = np.arange(lanes)
    digits[used, every] = low >> _DIGIT
    digits[used + 1, every] = low & _U(0xFFFFFFFF)
    used += 2
    while (over := digits >> _DIGIT).any():  # carries that reach further digits
        digits &= _U(0xFFFFFFFF)
        digits[:-1] += over[1:]
    body = used.astype("<u4").tobytes() + digits.T[np.arange(steps + 2) < used[:, None]].astype("<u4").tobytes()
    return _HEADER.pack(MAGIC, len(ids), vocabulary, lanes, zlib.crc32(ids.tobytes()), zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises :class:`BlockError` if either checksum fails."""
    magic, count, vocabulary, lanes, of_ids, of_body = _HEADER.unpack_from(block)
    body = block[_HEADER.size :]
    if magic != MAGIC or zlib.crc32(body) != of_body:
        raise BlockError("not a block, or damaged")
    if not count:
        return np.zeros(0, np.uint32)
    used = np.frombuffer(body, "<u4", lanes).astype(np.int64)
    digits = np.append(np.frombuffer(body, "<u4", offset=4 * lanes), np.uint32(0)).astype(np.uint64)
    at = np.cumsum(used) - used
    value = (digits[at] << _DIGIT) | digits[at + 1]
    at += 2
    span = np.full(lanes, (1 << 64) - 1, np.uint64)
    steps = -(-count // lanes)
    grid = np.zeros((steps, lanes), np.int64)
    model = _Model(vocabulary, lanes)
    for row in range(steps):
        model.predict()
        part = span >> _U(_UNIT + 10)
        now = model.find(np.minimum(value // part, _U((_SHARES << _UNIT) - 1)))
        start, width = model.interval(now)
        value = value - part * start
        span = part * width
        short = np.flatnonzero(span < _LOW_RANGE)
        value[short] = (value[short] << _DIGIT) | digits[at[short]]
        at[short] += 1
        span[short] <<= _DIGIT
        model.learn(now)
        grid[row] = now
    ids = grid.T.reshape(-1)[:count].astype("<u4")
    if zlib.crc32(ids.tobytes()) != of_ids:
        raise BlockError("the ids differ from those written")
    return ids
