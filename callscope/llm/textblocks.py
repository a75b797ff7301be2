"""Words of many texts at once, as numpy arrays.

Text columns reach Python as Arrow arrays. The helpers here look at their
UTF-8 bytes directly, about a megabyte at a time, so memory stays bounded
whatever the batch size and no Python object is made per word.

A word is a run of characters other than space and the ASCII controls tab to
carriage return. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
WINDOW = 1 << 16

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(7)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.r_[np.uint64(1), np.full(WINDOW, _BASE, np.uint64)])
_INVERSES = np.cumprod(np.r_[np.uint64(1), np.full(WINDOW, pow(_BASE, -1, 1 << 64), np.uint64)])


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over the whole range (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, in slices of at most so many bytes or one text."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(texts):
        done = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text starts (with a last end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``flags`` between consecutive bounds."""
    return np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][bounds])


@dataclass
class Words:
    """Words of some texts: byte spans, hashes, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = ~BLANK[data]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    joined = inside[1:] & inside[:-1]
    joined[edges - 1] = False
    starts = np.flatnonzero(inside & ~np.r_[False, joined][: len(data)])
    ends = np.flatnonzero(inside & ~np.r_[joined, False][: len(data)]) + 1
    return Words(starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, bounds))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, by a polynomial over running sums."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = int(np.searchsorted(ends, low + WINDOW, "right"))
        if last <= first:
            out[first] = xxhash.xxh3_64_intdigest(data[low : ends[first]].tobytes())
            first += 1
            continue
        codes = _BYTE_CODES[data[low : ends[last - 1]]]
        sums = np.r_[np.uint64(0), np.cumsum(codes * _POWERS[: len(codes)])]
        at, to = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (sums[to] - sums[at]) * _INVERSES[at]
        first = last
    return mixed(out)


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within one text, and their first words."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + found.hashes[k : k + n]
    room = np.repeat(found.bounds[1:], found.counts)[:n] - np.arange(n)
    first = np.flatnonzero(room >= size)
    return mixed(total[first]), first
