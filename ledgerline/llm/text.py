"""Whole Arrow text columns as numpy arrays: words, their hashes, and windows over them.

Words are maximal runs of bytes other than ASCII white space. All documents of a
batch lie in one byte array, so every step here is a vector operation whatever
the number or length of the documents. Hashes are 64 bits wide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

GAP = np.zeros(256, bool)
GAP[9:14] = GAP[32] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# So many bytes or words are looked at together, as the steps between need many times their room.
TOGETHER = 1 << 18

_LANE_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = x ^ (x >> np.uint64(30))
    x *= _M2
    x ^= x >> np.uint64(27)
    x *= _M3
    x ^= x >> np.uint64(31)
    return x


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and each row's start in it plus the total; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def looked_up(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The table's value for each byte."""
    out = np.empty(len(data), table.dtype)
    for at in range(0, len(data), TOGETHER):
        out[at:at + TOGETHER] = table[data[at:at + TOGETHER]]
    return out


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span."""
    aligned = np.zeros(len(data) // 8 + 3, np.uint64)
    aligned.view(np.uint8)[:len(data)] = data
    out = np.empty(len(starts), np.uint64)
    for at in range(0, len(starts), TOGETHER):
        out[at:at + TOGETHER] = _span_hashes(aligned, starts[at:at + TOGETHER], ends[at:at + TOGETHER])
    return out


def _span_hashes(aligned: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of bytes that lie in 64-bit numbers, eight bytes at a time over all spans that are still that long."""

    def lane(at: np.ndarray) -> np.ndarray:
        word, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
        high = (aligned[word + 1] << np.uint64(1)) << (np.uint64(63) - shift)
        return (aligned[word] >> shift) | high

    left = ends - starts
    hashes = mix((left.astype(np.uint64) * _M1) ^ (lane(starts) & _LANE_MASK[np.minimum(left, 8)]))
    more, at = np.flatnonzero(left > 8), 8
    while len(more):
        rest = left[more] - at
        hashes[more] = mix((hashes[more] * _M1) ^ (lane(starts[more] + at) & _LANE_MASK[np.minimum(rest, 8)]))
        more, at = more[rest > 8], at + 8
    return hashes


@dataclass
class Words:
    """The words of a batch: byte spans, hashes, and for each document the index of its first word."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def documents(self) -> np.ndarray:
        """The row of each word's document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(column: pa.Array, lower: bool = False, gaps: np.ndarray = GAP) -> Words:
    """Split a text column at the bytes that `gaps` marks; with `lower`, A-Z count as a-z."""
    data, bounds = flat_bytes(column)
    if lower:
        data = looked_up(LOWER, data)
    gap = looked_up(gaps, data)
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[inner] = after[inner - 1] = True
    starts, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    return Words(data, bounds, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, bounds))


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * _M1 + (b ^ (b >> np.uint64(29))) * _M3)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` consecutive words, by doubling; shorter than `hashes` by `size - 1`."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, at, level, width = None, 0, hashes, 1
    while size:
        if size & width:
            part = level[at:at + n]
            out = mix(part + _M1) if out is None else _joined(out, part)
            at, size = at + width, size - width
        if size:
            level, width = _joined(level[:-width], level[width:]), width * 2
    return out


def windows(text: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start words of all windows that lie in one document, and their hashes."""
    every = window_hashes(text.hashes, size)
    end = np.repeat(text.first[1:], text.counts)[:len(every)]
    starts = np.flatnonzero(np.arange(len(every)) + size <= end)
    return starts, every[starts]


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions ordered by key, and where in that order each key's run begins.

    The sort runs on integers that hold a key's high bits and its position, which
    is far faster than an argsort; the few keys that agree in those high bits are
    put in order afterwards.
    """
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    bits = np.uint64(len(keys).bit_length())
    low = keys.min()
    spare = np.uint64(min(63, 64 - int(keys.max() - low).bit_length()))
    packed = ((((keys - low) << spare) >> bits) << bits) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    ranked = keys[order]
    mixed = np.flatnonzero(ranked[1:] < ranked[:-1])
    if len(mixed):
        high = packed >> bits
        for value in np.unique(high[mixed]):
            part = slice(np.searchsorted(high, value), np.searchsorted(high, value, "right"))
            order[part] = order[part][np.argsort(keys[order[part]], kind="stable")]
        ranked = keys[order]
    return order, np.concatenate([[0], np.flatnonzero(ranked[1:] != ranked[:-1]) + 1])


def member(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each key is among the known ones (which are sorted)."""
    out = np.zeros(len(keys), bool)
    if len(known) and len(keys):
        shift = np.uint64(64 - max(10, min(27, len(known).bit_length() + 3)))
        seen = np.zeros(1 << int(64 - shift), bool)
        seen[known >> shift] = True
        maybe = np.flatnonzero(seen[keys >> shift])
        at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
        out[maybe[known[at] == keys[maybe]]] = True
    return out
