"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers see the text behind one space. Where a token of each ends at the same byte,
the text is cut into groups, the smallest stretches that both spell in whole tokens. All
tokens of one side are linked to all of the other within a group. How many documents
link two ids tells which id of one vocabulary best stands for an id of the other.

Neither tokenizer joins text across a space behind a visible character. Texts are cut there, and
the groups of each distinct part are found once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.pieces import Vocabulary, library
from starmart.llm.remembered import Remembered, parts
from starmart.llm.tables import written

#: Pairs of ids whose counts are broadcast together (17 bytes each), and pairs that a task counts together.
BROADCAST_PAIRS, COUNTED_PAIRS = 4_000_000, 4_000_000
_SPACE_BEFORE = re.compile(r"(?:^|\s) ")
_COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]


def text_parts(text: str) -> list[str]:
    """``text`` behind a space, cut before each space that follows a visible character. The space
    that begins each part is left out."""
    found = text.split(" ")
    if not _SPACE_BEFORE.search(text):
        return found
    out, opened = [], [found[0]]
    for part in found[1:]:
        if opened[-1] and not opened[-1][-1].isspace():
            out.append(" ".join(opened))
            opened = []
        opened.append(part)
    return [*out, " ".join(opened)]


def common_groups(a: list[int], ends_a: Iterable[int], b: list[int], ends_b: Iterable[int]) -> list[tuple[list[int], list[int]]]:
    """The ids of both sides in each group; ``ends`` are the bytes upto the end of each token."""
    index_a, index_b = dict(zip(ends_a, range(1, len(a) + 1))), dict(zip(ends_b, range(1, len(b) + 1)))
    groups, at_a, at_b = [], 0, 0
    for end in sorted(index_a.keys() & index_b.keys()):
        upto_a, upto_b = index_a[end], index_b[end]
        groups.append((a[at_a:upto_a], b[at_b:upto_b]))
        at_a, at_b = upto_a, upto_b
    return groups


class Part(NamedTuple):
    """The groups of a part of a text, written out, and its linked pairs of ids (the first
    id times 2**32 plus the second) with how often each is linked."""

    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    pairs: bytes
    times: bytes
    groups: str
    same_bytes: bool


@lru_cache(maxsize=256)
def _ones(size: int) -> bytes:
    return np.ones(size, np.int64).tobytes()


def linked(groups: list[tuple[list[int], list[int]]]) -> tuple[int, bytes, bytes]:
    """The number of links, the linked pairs and how often each is linked. Pairs may repeat, unless
    a group is long."""
    pairs, long = [], []
    for a, b in groups:
        if len(a) * len(b) <= 64:
            pairs += [i << 32 | j for i in a for j in b]
        else:
            long.append((Counter(a), Counter(b)))
    if not long:
        return len(pairs), array("q", pairs).tobytes(), _ones(len(pairs))
    counted = Counter(pairs)
    for a, b in long:
        counted.update({i << 32 | j: n * m for i, n in a.items() for j, m in b.items()})
    return counted.total(), array("q", counted).tobytes(), array("q", counted.values()).tobytes()


@lru_cache(maxsize=2)
def part_groups(tokenizer: str, pieces: bytes) -> Remembered[Part]:
    """The aligned parts of texts, remembered in each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
    first = Tokenizer.from_str(tokenizer)
    first.encode_special_tokens = True  # their strings in a text are ordinary text
    vocabulary = first.get_vocab(with_added_tokens=False)
    size_a, names_a = ({i: use(t, i) for t, i in vocabulary.items()} for use in (lambda t, i: len(t), lambda t, i: str(i)))
    second, bytes_b = library(pieces), Vocabulary.of(pieces).surfaces
    size_b, names_b = list(map(len, bytes_b)), list(map(str, range(len(bytes_b))))
    lead = len(second.encode("a"))

    def make(texts: list[str]) -> Iterator[Part]:
        found_a = first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        found_b = second.encode(["a " + t for t in texts], num_threads=1)
        for text, a, b in zip(texts, found_a, found_b):
            a, b, spelled = a.ids, b[lead:], b" " + text.encode()
            # A byte-level token has a character for each of its bytes.
            same = sum([size_a[i] for i in a]) == len(spelled) and b"".join([bytes_b[i] for i in b]) == spelled
            groups = common_groups(a, accumulate([size_a[i] for i in a]), b, accumulate([size_b[i] for i in b])) if same else []
            written_out = ";".join([",".join([names_a[i] for i in x]) + "|" + ",".join([names_b[j] for j in y]) for x, y in groups])
            yield Part(len(a), len(b), len(groups), *linked(groups), written_out, same)

    return Remembered(make, lambda p: len(p.groups) + len(p.pairs) + 250)


def aligned(docs: DataFrame, tokenizer: str, pieces: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The aligned tokens of each whole text under a byte-level tokenizer (a) and a SentencePiece model (b).

    ``groups`` writes the ids as ``a1,a2|b1;a3|b2,b3``. ``pairs`` are the distinct linked ids of the document
    (a * 2**32 + b), ``times`` how often each is linked. Texts that are null or empty, or that
    one side does not spell byte by byte, have no tokens: zeros and an empty string.
    Each row is a document of its own, also if ids repeat or are null."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, pieces))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = part_groups(*shared.value)
        for batch in batches:
            for some in parts(batch, 1, 1_000_000):
                texts = [text_parts(t) if t else [] for t in some.column(1).to_pylist()]
                known, rows = memory.of(texts), []
                for found in texts:
                    *columns, same = zip(*map(known.__getitem__, found)) if found else ((),) * 8
                    n_a, n_b, n_groups, n_links, pairs, times, groups = columns if all(same) else ((),) * 7
                    distinct, index = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
                    total = np.bincount(index, np.frombuffer(b"".join(times), np.int64), len(distinct)).astype(np.int64)
                    rows.append((sum(n_a), sum(n_b), sum(n_groups), sum(n_links), ";".join(groups), distinct, total))
                types = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
                yield pa.RecordBatch.from_arrays([some.column(0), *(pa.array([r[i] for r in rows], t) for i, t in enumerate(types))], _COLUMNS)

    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")


def pair_counts(documents: DataFrame) -> DataFrame:
    """``pair``, ``documents`` that link it, and whether no pair of its first id has more (``best``).

    Tasks count many documents together first, so a pair that is in all of them is shuffled a
    few times only."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.column(0).flatten().to_numpy())
            size += len(held[-1])
            if size >= COUNTED_PAIRS:
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held), return_counts=True))], ["pair", "n"])
                held, size = [], 0
        if size:
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held), return_counts=True))], ["pair", "n"])

    counted = documents.select("pairs").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("documents"))
    counted = written(counted.withColumn("_a", F.shiftright("pair", 32)), "pair_counts")
    most = counted.groupBy("_a").agg(F.max("documents").alias("_most"))
    return counted.join(most, "_a").select("pair", "documents", (F.col("documents") == F.col("_most")).alias("best"))


def with_link_counts(documents: DataFrame) -> DataFrame:
    """``documents``, a stored result of ``aligned``, with ``n_best`` and ``count_sum`` instead of its pairs.

    ``count_sum`` adds, over all links, how many documents link the same ids. ``n_best`` counts the
    links whose number is the highest of their first id. Counts are broadcast in blocks of a fixed
    size; documents pass once for each block, and nearly always there is one."""
    spark, names = documents.sparkSession, [c for c in documents.columns if c not in ("pairs", "times")]
    counts = written(pair_counts(documents), "link_counts")
    blocks = max(1, -(-counts.count() // BROADCAST_PAIRS))

    def summed(shared: Broadcast) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, number, best = shared.value
            for batch in batches:
                column = batch.column("pairs")
                pairs, times = column.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
                at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
                times = np.where(keys[at] == pairs, times, 0) if len(keys) else times * 0
                ends = np.cumsum(column.value_lengths().to_numpy())
                per_row = lambda values: np.diff(np.concatenate(([0], np.cumsum(values)))[np.concatenate(([0], ends))])
                new = {"n_best": per_row(times * best[at]) if len(keys) else ends * 0, "count_sum": per_row(times * number[at]) if len(keys) else ends * 0}
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column(c).to_numpy() + new[c]) if c in new else batch.column(c) for c in batch.schema.names], batch.schema.names)
        return run

    out = documents.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(blocks):
        block = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == k).sort("pair").toArrow()
        values = tuple(block.column(i).to_numpy() for i in range(3))
        out = out.mapInArrow(summed(spark.sparkContext.broadcast(values)), out.schema)
        if k + 1 < blocks:
            out = written(out, "link_sums")
    return out.select(*names, "n_best", "count_sum")
