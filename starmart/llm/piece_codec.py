"""SentencePiece encoding and decoding of a text column.

Encoding finds the best path of pieces through each distinct marked word with a
Viterbi search, for short words all at once. The other distinct
words of a batch are sorted, which lists them in
the order of a depth-first walk over their trie: a word keeps the forward states
of the prefix that it shares with the word before it and computes only the rest.

For a unigram model a path's score is the sum of its pieces' scores. In a
byte-pair model two pieces may follow each other only if merging their joined
text would leave exactly these two; one path meets this for every prefix, and it
is the one that the merges produce. Both therefore give the library's own ids.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from sys import intern

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.pieces import Vocabulary, marked_words
from starmart.llm.remembered import Remembered, parts
from starmart.llm.word_paths import WordPaths

#: Pairs of pieces that a Python process remembers.
REMEMBERED_PAIRS = 400_000


class WordEncoder:
    """Encodes marked words, and remembers some words and pairs of pieces.

    ``begins`` holds every beginning of a piece, with its score if it is a piece, so that
    the search tries only pieces that can still end at the current character."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.begins: dict[str, float | None] = {p[:n]: None for p in vocabulary.scores for n in range(1, len(p))}
        self.begins.update(vocabulary.scores)
        self.lowest = min(vocabulary.scores.values(), default=0.0) - 10.0
        self.followers: dict[tuple[str, str], bool] = {}
        self.paths = WordPaths(vocabulary.scores, self.ids, self.stay_apart if vocabulary.merges else None)
        self.words = Remembered(self._encoded, len, limit=40_000_000)

    def merged(self, text: str) -> list[str]:
        """``text`` after all merges of a byte-pair model: best score first, then leftmost."""
        scores, parts = self.vocabulary.scores, list(text)
        while True:
            pairs = [(-scores[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in scores]
            if not pairs:
                return parts
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging leaves these two pieces as they are."""
        if len(self.followers) >= REMEMBERED_PAIRS:
            self.followers.clear()
        known = self.followers[intern(left), intern(right)] = self.stay_apart(left, right)
        return known

    def stay_apart(self, left: str, right: str) -> bool:
        """What ``may_follow`` remembers."""
        return left + right not in self.vocabulary.scores and self.merged(left + right) == [left, right]

    def ids(self, piece: str) -> list[int]:
        v = self.vocabulary
        if piece in v.ids:
            return [v.ids[piece]]
        return [v.byte_ids[b] for b in piece.encode()] if v.byte_ids else [v.unknown_id]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Each distinct word with its ids, in sorted order."""
        begins, followers, merges, lowest = self.begins, self.followers, self.vocabulary.merges, self.lowest
        # for each prefix of the current word: best score, its last piece, where that
        # begins, and where pieces begin that may end further on
        states: list[tuple[float, str, int, list[int]]] = [(0.0, "", 0, [])]
        before = ""
        for word in sorted(set(words)):
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            begun = states[shared][3]
            for end in range(shared + 1, len(word) + 1):
                best, going = None, []
                for start in (*begun, end - 1):
                    piece = word[start:end]
                    score = begins.get(piece, False)
                    if score is False:
                        continue
                    going.append(start)
                    if score is None or merges and best:
                        continue
                    forward, last, _, _ = states[start]
                    if merges and start:
                        allowed = followers.get((last, piece))
                        if not (self.may_follow(last, piece) if allowed is None else allowed):
                            continue
                    if best is None or forward + score > best[0]:
                        best = forward + score, piece, start, going
                begun = going
                states.append(best or (states[end - 1][0] + lowest, word[end - 1], end - 1, going))
            before = word
            path, at = [], len(word)
            while at:
                _, piece, at, _ = states[at]
                path.append(piece)
            yield word, [i for piece in reversed(path) for i in self.ids(piece)]

    def encode_texts(self, texts: Iterable[str | None]) -> list[np.ndarray | None]:
        """The ids of whole texts; null for null."""
        rows = [None if t is None else marked_words(t) for t in texts]
        known = self.words.of([words for words in rows if words])
        return [None if words is None else np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in rows]

    def _encoded(self, words: list[str]) -> list[bytes]:
        found = self.paths.encode(words)
        others = dict(self.encode(w for w, ids in zip(words, found) if ids is None))
        return [np.array(others[w], np.int32).tobytes() if ids is None else ids for w, ids in zip(words, found)]


@lru_cache(maxsize=2)
def word_encoder(model: bytes) -> WordEncoder:
    """The encoder of a model, built once in each Python process."""
    return WordEncoder(Vocabulary.of(model))


def text_of(ids: np.ndarray | None, surfaces: list[bytes]) -> str | None:
    """The text of one array of ids."""
    if ids is None:
        return None
    return b"".join(map(surfaces.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


def encode(docs: DataFrame, model: bytes, text: str = "text", into: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``docs`` with the ids of each whole text in ``into``, without begin or end tokens.

    Null gives null and an empty text an empty array. A ``▁`` in the text counts as a
    space, as in the library. ``decoded`` names a column for the text that the ids give
    again. Columns of these names are replaced. A task holds about a megabyte of
    texts at a time, or one longer text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in (into, decoded)]
    added = [T.StructField(into, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded, T.StringType())] if decoded else [])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for part in parts(batch, names.index(text), 1_000_000):
                ids = encoder.encode_texts(part.column(names.index(text)).to_pylist())
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32()))]
                if decoded:
                    columns.append(pa.array([text_of(x, encoder.vocabulary.surfaces) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*names, *(f.name for f in added)])

    rows = docs.select(*names)
    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))


def decode(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text of each array of ids; null gives null. The exact inverse of
    ``encode`` for every text without ``▁`` if the model has single-byte pieces."""
    shared = spark.sparkContext.broadcast(Vocabulary.of(model).surfaces)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for rows in batches:
            yield pd.Series([text_of(ids, shared.value) for ids in rows], dtype=object)

    return F.pandas_udf(run, "string")(ids)
