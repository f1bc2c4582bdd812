"""Counting the tokens of whole texts without encoding most of them.

Some strings of a vocabulary encode, alone, as exactly one token. They are proved
once with the tokenizer's own library. A marked word in that set counts as one
token by a lookup; only the remaining words are merged, each distinct one once
for a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.llm.pieces import MARK, library, marked_words
from starmart.llm.remembered import Remembered

#: Texts whose remaining words are merged in one call.
ROWS = 256


@lru_cache(maxsize=2)
def whole_tokens(model: bytes) -> frozenset[str]:
    """The marked words that the model keeps as one token, behind any other word."""
    encode = library(model)
    words = [p for p in map(encode.id_to_piece, range(encode.get_piece_size())) if p.startswith(MARK)]
    tokens = encode.encode(["a" + w.replace(MARK, " ") for w in words], out_type=str, num_threads=1)
    first = encode.encode("a", out_type=str)
    return frozenset(w for w, found in zip(words, tokens) if found == [*first, w])


@lru_cache(maxsize=2)
def merged_sizes(model: bytes) -> Remembered[int]:
    """The number of tokens of marked words, remembered in each Python process."""
    merge = library(model).encode
    return Remembered(lambda words: map(len, merge([w[1:].replace(MARK, " ") for w in words], num_threads=1)), lambda size: 8)


def count_tokens(spark: SparkSession, text: Column, model: bytes) -> Column:
    """The number of tokens of each whole text as the library gives them, without
    begin or end tokens. A null or empty text has none."""
    shared = spark.sparkContext.broadcast((model, whole_tokens(model)))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, whole = shared.value
        merged = merged_sizes(model)
        for texts in batches:
            counts: list[int] = []
            for at in range(0, len(texts), ROWS):
                rows = [marked_words(text or "") for text in texts.iloc[at:at + ROWS]]
                others = [[w for w in words if w not in whole] for words in rows]
                known = merged.of(others)
                counts += [len(a) - len(b) + sum(map(known.__getitem__, b)) for a, b in zip(rows, others)]
            yield pd.Series(counts, dtype="int64")

    return F.pandas_udf(run, "long")(text)
