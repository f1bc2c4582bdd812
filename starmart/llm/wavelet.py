"""A wavelet matrix: a sequence of numbers as compressed bit planes that can be searched.

Plane by plane, from the highest bit, the numbers are divided stably into those with a 0
and those with a 1. With the count of ones before each block of a plane, one
number, the occurrences of a value, or their places are found by opening a few blocks
for each plane instead of reading the whole sequence.
"""

from __future__ import annotations

import struct
from functools import lru_cache

import numpy as np
import zstandard

_MAGIC = b"WAVELET1"
_HEAD = struct.Struct("<8sIQ")  # magic, planes, length
BLOCK = 1 << 15  # bits that are compressed together


def packed(values: np.ndarray) -> bytes:
    """The wavelet matrix of an array of unsigned integers below 2**32.

    After the head come, for each plane, the ones before every block and at the end, then
    the ends of all compressed blocks, then the blocks."""
    level = values
    planes = int(level.max()).bit_length() if len(level) else 0
    ranks, blocks, compress = [], [], zstandard.ZstdCompressor(level=1).compress
    for shift in range(planes - 1, -1, -1):
        ones = (level & level.dtype.type(1 << shift)).astype(bool)
        starts = np.arange(0, len(ones), BLOCK)
        ranks.append(np.concatenate(([0], np.cumsum(np.add.reduceat(ones, starts, dtype=np.int64)))))
        bits = np.packbits(ones).tobytes()
        blocks += [compress(bits[at // 8:(at + BLOCK) // 8]) for at in starts.tolist()]
        level = np.concatenate((level[~ones], level[ones]))
    ends = np.cumsum([len(b) for b in blocks], dtype=np.int64)
    tables = [r.astype("<i8").tobytes() for r in (*ranks, ends)]
    return b"".join([_HEAD.pack(_MAGIC, planes, len(level)), *tables, *blocks])


class WaveletMatrix:
    """Reads what ``packed`` wrote, from ``data`` at byte ``at`` on."""

    def __init__(self, data: bytes | memoryview, at: int = 0):
        magic, self.planes, self.length = _HEAD.unpack_from(data, at)
        if magic != _MAGIC:
            raise ValueError("not a wavelet matrix")
        at += _HEAD.size
        self.blocks = -(-self.length // BLOCK)
        self.ranks = np.frombuffer(data, "<i8", self.planes * (self.blocks + 1), at).reshape(self.planes, self.blocks + 1)
        at += self.ranks.nbytes
        ends = np.frombuffer(data, "<i8", self.planes * self.blocks, at)
        self.data, self.places = memoryview(data), at + ends.nbytes + np.concatenate(([0], ends))
        self.zeros = self.length - self.ranks[:, -1]
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._bits = lru_cache(maxsize=256)(self._opened)

    def __len__(self) -> int:
        return self.length

    def _opened(self, plane: int, block: int) -> np.ndarray:
        """The bits of one block, each a byte."""
        k = plane * self.blocks + block
        bits = np.frombuffer(self._decompress(self.data[self.places[k]:self.places[k + 1]]), np.uint8)
        return np.unpackbits(bits, count=min(BLOCK, self.length - block * BLOCK))

    def _read(self, plane: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits at these places, and the ones before each."""
        bits, ones = np.zeros(len(at), np.int64), np.empty(len(at), np.int64)
        own = at // BLOCK
        for block in np.unique(own).tolist():
            here = own == block
            ones[here] = self.ranks[plane, block]
            if block < self.blocks:  # else the place is the end of the sequence
                found, within = self._bits(plane, block), at[here] - block * BLOCK
                upto = np.cumsum(np.append(found, 0), dtype=np.int64)
                bits[here] = np.append(found, 0)[within]
                ones[here] += upto[within] - bits[here]
        return bits, ones

    def values(self, at: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.uint32)
        for plane in range(self.planes):
            bits, ones = self._read(plane, at)
            out = out << np.uint32(1) | bits.astype(np.uint32)
            at = np.where(bits == 1, self.zeros[plane] + ones, at - ones)
        return out

    def all_values(self) -> np.ndarray:
        """The whole sequence, by undoing the divisions from the last plane to the first."""
        level = np.zeros(self.length, np.uint16 if self.planes <= 16 else np.uint32)
        for plane in range(self.planes - 1, -1, -1):
            ones = np.concatenate([self._opened(plane, b) for b in range(self.blocks)]).astype(bool)
            whole, zeros = np.empty_like(level), int(self.zeros[plane])
            whole[~ones] = level[:zeros]
            whole[ones] = level[zeros:] | level.dtype.type(1 << self.planes - 1 - plane)
            level = whole
        return level

    def _range(self, value: int, start: int, end: int) -> np.ndarray:
        """Where the occurrences of ``value`` between two places lie after the last plane."""
        span = np.array([start, end if value >> self.planes == 0 else start], np.int64)
        for plane in range(self.planes):
            _, ones = self._read(plane, span)
            span = self.zeros[plane] + ones if value >> self.planes - 1 - plane & 1 else span - ones
        return span

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often ``value`` occurs between two places."""
        first, last = self._range(value, start, self.length if end is None else end)
        return int(last - first)

    def find(self, value: int, start: int = 0, end: int | None = None) -> np.ndarray:
        """The places of ``value`` between two places, ascending."""
        at = np.arange(*self._range(value, start, self.length if end is None else end))
        for plane in range(self.planes - 1, -1, -1):
            one = value >> self.planes - 1 - plane & 1
            before = self.ranks[plane] if one else np.minimum(np.arange(self.blocks + 1) * BLOCK, self.length) - self.ranks[plane]
            nth = at - self.zeros[plane] if one else at
            own = np.searchsorted(before, nth, "right") - 1
            for block in np.unique(own).tolist():
                here = own == block
                at[here] = block * BLOCK + np.flatnonzero(self._bits(plane, block) == one)[nth[here] - before[block]]
        return at
