"""Texts of an Arrow batch as flat numpy arrays: words, word hashes, code points.

Everything works on the batch's own UTF-8 buffer, so no Python object is made
per word.  Words are runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; ASCII separators never occur inside a
multi-byte character, so byte positions cut texts correctly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the temporary arrays (about 40 bytes a byte).
CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWERED = _LETTERS.copy()
_LOWERED[65:91] = _LETTERS[97:123]
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The batch's text bytes and the offsets of each row in them; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each row's words start.

    ``separator`` tells for each of the 256 bytes whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    gap = np.ones(len(data) + 1, bool)
    np.take(separator, data, out=gap[1:])
    inside = ~gap[1:]
    before = gap[:-1].copy()
    before[offsets[:-1][offsets[:-1] < len(data)]] = True
    after = np.ones(len(data), bool)
    after[:-1] = gap[2:]
    after[offsets[1:][offsets[1:] > 0] - 1] = True
    starts, ends = np.flatnonzero(inside & before), np.flatnonzero(inside & after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, kept for the next chunk."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES) + 1
        _POWERS[:] = [
            np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, b, np.uint64)]))
            for b in (_BASE, _INVERSE)
        ]
    return _POWERS[0], _POWERS[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = True) -> np.ndarray:
    """A 64-bit hash of the bytes of each span (ascending, not overlapping), A-Z lowered if asked."""
    return hash_prefixes(data, starts, ends, [], lower)[0]


def hash_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: list[int], lower: bool = True
) -> list[np.ndarray]:
    """The hashes of each span, then those of its first bytes for each length (of all of it if shorter)."""
    out = [np.zeros(len(starts), np.uint64) for _ in range(len(lengths) + 1)]
    table = _LOWERED if lower else _LETTERS
    k = 0
    while k < len(starts):
        top = max(int(np.searchsorted(ends, starts[k] + CHUNK_BYTES, side="right")), k + 1)
        a, b = int(starts[k]), int(ends[top - 1])
        powers, inverse = _powers(b - a)
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(table[data[a:b]] * powers[: b - a], out=sums[1:])
        s, e = starts[k:top] - a, ends[k:top] - a
        for found, n in zip(out, [b - a, *lengths], strict=True):
            t = np.minimum(e, s + n)
            found[k:top] = mix((sums[t] - sums[s]) * inverse[s] + (t - s).astype(np.uint64))
        k = top
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` neighbours (one for each start with enough after it)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + hashes[j : j + n]
    return mix(out)


def slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most`` bytes each, or of one longer row."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        top = max(int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1, row + 1)
        yield row, min(top, rows)
        row = top
