"""Hashes of the words and word windows of many texts at once, worked out on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BLOCK = 1 << 18

# Each byte's part in a hash, with capital letters as small ones; and the factor between places.
PARTS = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
PARTS[65:91] = PARTS[97:123]
FACTOR = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of each number over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared and so on, modulo 2**64."""
    factors = np.full(count, base % 2**64, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


UP, DOWN = powers(FACTOR, BLOCK), powers(pow(FACTOR, -1, 2**64), BLOCK)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(offsets, hashes)``: text i has the words ``hashes[offsets[i]:offsets[i + 1]]``.

    A word is a run of bytes other than the space and tab to carriage return; A to Z count as small
    letters.  A null text has no words.  The bytes are hashed in blocks of whole words, so memory
    stays near that of the texts unless a single word is very long.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, limits, data = texts.buffers()
    limits = np.frombuffer(limits, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[limits[0] : limits[-1]] if data and len(limits) else np.zeros(0, np.uint8)
    limits = limits - limits[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    borders = np.unique(limits[(limits > 0) & (limits < len(data))])  # no word runs on into the next text
    starts[borders] |= inside[borders + 1]
    ends[borders - 1] |= inside[borders]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes, at = np.empty(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, side="right")))
        first, size = starts[at], int(ends[to - 1] - starts[at])
        up, down = (UP, DOWN) if size <= BLOCK else (powers(FACTOR, size), powers(pow(FACTOR, -1, 2**64), size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(PARTS[data[first : first + size]] * up[:size], out=sums[1:])
        begin = starts[at:to] - first
        hashes[at:to] = (sums[ends[at:to] - first] - sums[begin]) * down[begin]
        at = to
    return np.searchsorted(starts, limits), mix(hashes)


def shingle_sets(texts: pa.Array, length: int = 5) -> list[np.ndarray]:
    """Sorted hashes of the different ``length``-word windows of each text.

    A text with fewer words has its whole word sequence as one window; a text without words has none.
    """
    offsets, words = word_hashes(texts)
    windows = np.zeros(max(len(words) - length + 1, 0), dtype=np.uint64)
    for k, factor in enumerate(powers(FACTOR, length)):
        windows += words[k : k + len(windows)] * factor
    windows = mix(windows)
    sets = []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start >= length:
            sets.append(np.unique(windows[start : end - length + 1]))
        else:
            short = words[start:end] * powers(FACTOR, length)[: end - start]
            sets.append(mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - start)) if end > start else short)
    return sets
