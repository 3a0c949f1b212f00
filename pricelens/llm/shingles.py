"""Word shingles of whole texts as 64-bit hashes, computed a batch at a time."""

from __future__ import annotations

import numpy as np

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[0x20, *range(0x09, 0x0E)]] = True
_PIECE = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP, _DOWN = _powers(_MULTIPLIER, _PIECE), _powers(_INVERSE, _PIECE)


def _inverse_power(at: np.ndarray) -> np.ndarray:
    """_INVERSE ** at, modulo 2 ** 64."""
    step = _powers(pow(_INVERSE, _PIECE, 1 << 64), int(at.max(initial=0)) // _PIECE + 1)
    return _DOWN[at % _PIECE] * step[at // _PIECE]


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of every text, and the number of words before each text.

    Words are runs of bytes other than space and \\t to \\r; A to Z count as lower case.
    """
    apart = _BREAK[data]
    inside = np.concatenate([[False], ~apart, [False]])
    first = ~apart & ~inside[:-2]
    last = ~apart & ~inside[2:]
    texts = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[texts] = ~apart[texts]
    ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    last[ends] = ~apart[ends]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    # Piece by piece, so that only the sums themselves take eight bytes per byte of text.
    total = np.zeros(len(data) + 1, np.uint64)
    for at in range(0, len(data), _PIECE):
        part = _LOWER[data[at:at + _PIECE]] + np.uint64(1)
        total[at + 1:at + 1 + len(part)] = part * _UP[:len(part)] * np.uint64(pow(_MULTIPLIER, at, 1 << 64))
    np.cumsum(total, out=total)
    value = (total[stop] - total[start]) * _inverse_power(start)
    return mix(value + (stop - start).astype(np.uint64)), np.searchsorted(start, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every text's distinct runs of n words, sorted, and their bounds.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    hashes, before = word_hashes(data, offsets)
    counts = np.diff(before)
    run = hashes.copy()
    for k in range(1, n):
        run[:-k] = mix(run[:-k] * np.uint64(_MULTIPLIER) + hashes[k:]) if k < len(run) else run[:-k]
    sizes = np.where(counts == 0, 0, np.maximum(1, counts - n + 1))
    text = np.repeat(np.arange(len(counts)), sizes)
    at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + before[:-1][text]
    value = run[at]
    for k in np.flatnonzero((counts > 0) & (counts < n)):
        whole = np.uint64(counts[k])
        for h in hashes[before[k]:before[k + 1]]:
            whole = mix(np.array([whole * np.uint64(_MULTIPLIER) + h]))[0]
        value[np.cumsum(sizes)[k] - 1] = whole
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(value), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    text, value = text[new], value[new]
    return value, np.searchsorted(text, np.arange(len(counts) + 1))
