"""Hashed word shingles of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space, A-Z lower-cased. Each word
gets a 64-bit polynomial hash over random byte values; a shingle's hash mixes the
hashes of its words. Equal shingles have equal hashes; that two different ones
collide is as unlikely as for any 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skiff.llm.common import text_slices

WORDS = 5

_random = np.random.default_rng(20_240_601)
_byte = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_byte[ord("A") : ord("Z") + 1] = _byte[ord("a") : ord("z") + 1]
_space = np.zeros(256, dtype=bool)
_space[[0x20, *range(0x09, 0x0E)]] = True
_factor = _random.integers(1, 2**63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_base = 0x9E3779B97F4A7C15
_powers = {"n": 0}
#: Powers kept from one call to the next; longer texts than this compute their own, so that no task holds on to them.
_KEPT = 1 << 21


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base modulo 2**64, and of its inverse."""
    if _powers["n"] >= n:
        return _powers["up"], _powers["down"]
    size, tables = max(n, 1 << 16), []
    for base in (_base, pow(_base, -1, 2**64)):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64, out=table))
    if size <= _KEPT:
        _powers.update(n=size, up=tables[0], down=tables[1])
    return tables[0], tables[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``values``, wherever it lies."""
    up, down = _power_tables(values.size + 1)
    total = np.zeros(values.size + 1, dtype=np.uint64)
    np.cumsum(values * up[: values.size], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and where each row's words begin (one entry more than rows)."""
    if not data.size:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_space[data]
    follows = np.zeros(data.size + 1, dtype=bool)  # the byte before is in the same row and word
    follows[1:] = inside
    follows[offsets] = False
    starts = np.flatnonzero(inside & ~follows[:-1])
    ends = np.empty_like(starts)
    gaps = np.flatnonzero(inside & ~(np.append(inside[1:], False) & follows[1:]))
    ends[:] = gaps + 1
    return span_hashes(_byte[data], starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of five words.

    A text of fewer words has one shingle, its whole sequence; one without words has none.
    """
    for _, _, offsets, data in text_slices(column):
        hashes, first = word_hashes(data, offsets)
        runs = np.zeros(max(0, hashes.size - WORDS + 1), dtype=np.uint64)
        for k in range(WORDS):
            runs += hashes[k : k + runs.size] * _factor[k]
        runs = mixed(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            if b - a >= WORDS:
                found = np.sort(runs[a : b - WORDS + 1])
                keep = np.empty(found.size, dtype=bool)
                keep[0] = True
                np.not_equal(found[1:], found[:-1], out=keep[1:])
                yield found[keep]
            elif b > a:
                short = (hashes[a:b] * _factor[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mixed(np.array([short], dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)
