"""Working through texts in parts of bounded size, and remembering what repeats in them.

Tokenizers treat each word alone, so a word needs encoding only once. What a task
remembers is bounded by its bytes, not by the number of words: in a script without
spaces, one "word" may be a whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Value = TypeVar("Value")


def parts(batch: pa.RecordBatch, text: int, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts, in column ``text``, have about ``size`` bytes together. A
    longer text comes alone."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(upto):
        done = upto[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(upto, done + size, "right")))
        yield batch.slice(start, end - start)
        start = end


class Remembered(Generic[Value]):
    """What ``make`` gives for each word, made once while the word is used again soon enough.

    ``make`` takes distinct words and gives as many values. ``size`` is the bytes of a value.
    Beyond ``limit`` bytes, words that were not used since the last time are forgotten."""

    def __init__(self, make: Callable[[list[str]], Iterable[Value]], size: Callable[[Value], int], limit: int = 64_000_000):
        self.make, self.size, self.limit = make, size, limit
        self.known: dict[str, Value] = {}
        self.before: dict[str, Value] = {}  # known when the limit was last reached
        self.held = 0

    def of(self, texts: list[list[str]]) -> dict[str, Value]:
        """Values of at least all words of these texts; valid until the next call."""
        if 2 * self.held > self.limit:
            self.before, self.known, self.held = self.known, {}, 0
        missing = set().union(*texts).difference(self.known)
        used = {w: self.before[w] for w in missing if w in self.before}
        fresh = list(missing.difference(used))
        used.update(zip(fresh, self.make(fresh) if fresh else ()))
        self.known.update(used)
        self.held += sum(map(self.size, used.values())) + sum(map(len, used)) + 200 * len(used)
        return self.known
