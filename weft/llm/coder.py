"""An adaptive range coder for blocks of token ids.

Three models predict the next id: the id that last followed the two ids before
it (order 2), the one that last followed the id before it (order 1), and the
frequencies of all ids so far (order 0).  How far the first two are trusted is
itself learned, from how often they were right at their current confidence.
The coder narrows its interval first by which prediction holds and, if none
does, by the id's order-0 share.

A block starts from nothing and carries a checksum, so it can be read alone.  Its
ids are cut into lanes of STEPS neighbours that advance together: at each step
numpy codes one id of every lane, and all lanes teach the same models.

Layout, little-endian: magic "WTK1", number of ids and largest id (uint32 each),
crc32 of the ids as uint32 (uint32), crc32 of all that follows (uint32), 16-bit words per lane (uint16 x lanes,
counted in 32-bit words), then the lanes' 32-bit words one lane after another.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"WTK1"
STEPS = 256
#: Steps between two updates of the order-0 frequencies.
REFRESH = 4

_HEAD = struct.Struct("<4sIIII")
_PAIRS = 1 << 17
_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
_FULL = np.uint64(1 << 32)


class _Models:
    """What the ids coded so far predict; encoder and decoder keep equal copies."""

    def __init__(self, vocabulary: int):
        self.size = vocabulary
        self.counts = np.ones(vocabulary, np.int64)
        self.fresh: list[np.ndarray] = []
        self.after_one = np.zeros(vocabulary, np.int64)
        self.sure_one = np.zeros(vocabulary, np.int64)
        self.after_two = np.zeros(_PAIRS, np.int64)
        self.sure_two = np.zeros(_PAIRS, np.int64)
        self.trust = np.tile(np.array([2, 2, 12], np.int64), (16, 1))
        self._sum()

    def _sum(self) -> None:
        self.upto = np.concatenate([[0], np.cumsum(self.counts)])

    def predict(self, before: np.ndarray, last: np.ndarray) -> None:
        """Fixes this step's predictions for lanes whose latest two ids are ``before`` and ``last``."""
        self.last, self.pair = last, (before * 40503 + last * 31) & (_PAIRS - 1)
        self.two, self.one = self.after_two[self.pair], self.after_one[last]
        self.kind = self.sure_two[self.pair] * 4 + self.sure_one[last]
        shares = self.trust[self.kind]
        self.first, self.second = shares[:, 0], shares[:, 0] + shares[:, 1]
        self.total = self.second + shares[:, 2]

    def learn(self, ids: np.ndarray, held: np.ndarray) -> None:
        """``held``: 0 where the order-2 prediction was right, 1 where order 1 was, else 2."""
        self.trust += 8 * np.bincount(self.kind * 3 + held, minlength=48).reshape(16, 3)
        if self.trust.max() > 1 << 20:
            self.trust = (self.trust >> 1) + 1
        for after, sure, place, guess in (
            (self.after_two, self.sure_two, self.pair, self.two), (self.after_one, self.sure_one, self.last, self.one)
        ):
            right, level = guess == ids, sure[place]
            after[place] = np.where(right | (level > 1), guess, ids)
            sure[place] = np.where(right, np.minimum(level + 1, 3), np.where(level > 1, level - 1, 1))
        self.fresh.append(ids)
        if len(self.fresh) == REFRESH:
            self.counts += 24 * np.bincount(np.concatenate(self.fresh), minlength=self.size)
            self.fresh = []
            self._sum()


def _lanes(n: int) -> tuple[int, int]:
    """Number of lanes, and length of the last one."""
    lanes = -(-n // STEPS)
    return lanes, n - (lanes - 1) * STEPS


def encode_block(ids: np.ndarray) -> bytes:
    """One block holding ``ids`` (non-negative, below 2**31)."""
    ids = np.ascontiguousarray(ids, np.uint32)
    top = int(ids.max()) if len(ids) else 0
    head = lambda coded: _HEAD.pack(MAGIC, len(ids), top, zlib.crc32(ids.tobytes()), zlib.crc32(coded)) + coded
    if not len(ids):
        return head(b"")
    lanes, rest = _lanes(len(ids))
    table = np.zeros(lanes * STEPS, np.int64)
    table[: len(ids)] = ids
    table = np.ascontiguousarray(table.reshape(lanes, STEPS).T)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))
    where, words = [], []

    def narrow(at: np.ndarray | slice, start: np.ndarray, share: np.ndarray, total: np.ndarray | np.uint64) -> None:
        part = size[at] // total
        begin, width = low[at] + part * start.astype(np.uint64), part * share.astype(np.uint64)
        short = np.flatnonzero(width < _FULL)
        if len(short):
            b, w = begin[short], width[short]
            where.append(short if isinstance(at, slice) else at[short])
            words.append((b >> _WORD).astype(np.uint32))
            width[short] = np.minimum(w, _FULL - (b & _LOW)) << _WORD
            begin[short] = b << _WORD
        low[at], size[at] = begin, width

    models = _Models(top + 1)
    before = last = np.zeros(lanes, np.int64)
    for t in range(STEPS if lanes > 1 else rest):
        n = lanes if t < rest else lanes - 1
        now = table[t, :n]
        models.predict(before[:n], last[:n])
        held = np.where(now == models.two, 0, np.where(now == models.one, 1, 2))
        start = np.where(held == 0, 0, np.where(held == 1, models.first, models.second))
        end = np.where(held == 0, models.first, np.where(held == 1, models.second, models.total))
        narrow(slice(0, n), start, end - start, models.total.astype(np.uint64))
        missed = np.flatnonzero(held == 2)
        seen = now[missed]
        narrow(missed, models.upto[seen], models.counts[seen], np.uint64(models.upto[-1]))
        models.learn(now, held)
        before, last = last, now
    where.append(np.arange(lanes))
    words.append(((low + _LOW) >> _WORD).astype(np.uint32))  # the one value with a zero low half in the interval
    lane = np.concatenate(where)
    order = np.argsort(lane, kind="stable")
    lengths = np.bincount(lane, minlength=lanes).astype("<u2")
    return head(lengths.tobytes() + np.concatenate(words)[order].astype("<u4").tobytes())


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError if it is damaged."""
    magic, n_ids, top, checksum, coded = _HEAD.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a token block")
    if zlib.crc32(memoryview(block)[_HEAD.size :]) != coded:
        raise ValueError("damaged token block")
    if not n_ids:
        return np.zeros(0, np.uint32)
    lanes, rest = _lanes(n_ids)
    lengths = np.frombuffer(block, "<u2", lanes, _HEAD.size).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=_HEAD.size + 2 * lanes).astype(np.uint64)
    ends = np.cumsum(lengths)
    place = ends - lengths
    words = np.append(words, np.uint64(0))

    def read(at: np.ndarray) -> np.ndarray:
        """Each lane's next word; zero after its last."""
        here = place[at]
        place[at] = here + 1
        return words[np.where(here < ends[at], here, len(words) - 1)]

    every = np.arange(lanes)
    code = read(every) << _WORD
    code |= read(every)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, ~np.uint64(0))

    def narrow(at: np.ndarray, start: np.ndarray, share: np.ndarray, part: np.ndarray) -> None:
        skip = part * start.astype(np.uint64)
        begin, width, rest_of = low[at] + skip, part * share.astype(np.uint64), code[at] - skip
        short = np.flatnonzero(width < _FULL)
        if len(short):
            b = begin[short]
            width[short] = np.minimum(width[short], _FULL - (b & _LOW)) << _WORD
            begin[short] = b << _WORD
            rest_of[short] = (rest_of[short] << _WORD) | read(at[short])
        low[at], size[at], code[at] = begin, width, rest_of

    models = _Models(top + 1)
    before = last = np.zeros(lanes, np.int64)
    table = np.zeros((STEPS, lanes), np.uint32)
    for t in range(STEPS if lanes > 1 else rest):
        n = lanes if t < rest else lanes - 1
        models.predict(before[:n], last[:n])
        part = size[:n] // models.total.astype(np.uint64)
        value = np.minimum((code[:n] // part).astype(np.int64), models.total - 1)
        held = (value >= models.first).astype(np.int64) + (value >= models.second)
        start = np.where(held == 0, 0, np.where(held == 1, models.first, models.second))
        end = np.where(held == 0, models.first, np.where(held == 1, models.second, models.total))
        narrow(every[:n], start, end - start, part)
        now = np.where(held == 0, models.two, models.one)
        missed = np.flatnonzero(held == 2)
        total = models.upto[-1]
        part = size[missed] // np.uint64(total)
        value = np.minimum((code[missed] // part).astype(np.int64), total - 1)
        seen = np.searchsorted(models.upto, value, side="right") - 1
        narrow(missed, models.upto[seen], models.counts[seen], part)
        now[missed] = seen
        models.learn(now, held)
        table[t, :n] = now
        before, last = last, now
    ids = np.ascontiguousarray(table.T).reshape(-1)[:n_ids]
    if zlib.crc32(ids.tobytes()) != checksum:
        raise ValueError("token block with a wrong checksum")
    return ids
