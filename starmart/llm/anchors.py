"""Content-defined anchors: the same positions are chosen wherever a text occurs.

Every ``length``-byte string of a text has one anchor, its ``gram``-byte
substring with the smallest hash (the leftmost of equals). Equal strings have
equal anchors at equal offsets, so texts can be compared anchor by anchor
instead of byte by byte: there is about one anchor for every
``(length - gram + 2) / 2`` bytes.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEP = 1 << 20
_PLACE = np.uint64((1 << 20) - 1)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _STEP + 4096), _powers(_INVERSE, _STEP + 4096)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of each ``gram``-byte substring, equal for equal substrings.

    A polynomial hash from running sums (arithmetic modulo 2**64), mixed so that
    its order is unrelated to the bytes. Works in steps, so memory stays bounded
    by a multiple of the output."""
    n = len(data) - gram + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.empty(n, np.uint64)
    for at in range(0, n, _STEP):
        part = data[at:at + _STEP + gram - 1].astype(np.uint64)
        part += np.uint64(1)
        part *= _UP[:len(part)]
        sums = np.cumsum(part)
        hashes = sums[gram - 1:].copy()
        hashes[1:] -= sums[:-gram]
        hashes *= _DOWN[:len(hashes)]
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes ^= hashes >> np.uint64(32)
        out[at:at + len(hashes)] = hashes
    return out


def anchor_runs(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, count, key)`` of each run of string starts that share one anchor.

    The low bits of a hash are replaced by its place, so that the smallest value
    also tells where the anchor is, and only the high bits make the key. Long texts are
    worked through in steps whose places fit these bits. A run that goes on in the next
    step is given in two parts with one key."""
    window = length - gram + 1
    hashes, step = gram_hashes(data, gram), int(_PLACE) + 1 - window
    runs = [np.empty((3, 0), np.int64)]
    for at in range(0, len(data) - length + 1, step):
        low = hashes[at:at + step + window - 1]
        low = (low & ~_PLACE) | np.arange(len(low), dtype=np.uint64)
        width = 1
        while width < window:  # the minimum of each window, by doubling
            more = min(width, window - width)
            low = np.minimum(low[:-more], low[more:])
            width += more
        first = np.concatenate(([0], np.flatnonzero(low[1:] != low[:-1]) + 1))
        runs.append(np.stack([first + at, np.diff(first, append=len(low)), (low[first] >> np.uint64(20)).astype(np.int64)]))
    return tuple(np.concatenate(runs, axis=1))
