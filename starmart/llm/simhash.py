"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``bits`` of 64 bits have at least
``8 - bits`` equal bytes at equal positions. An inverted index on positional bytes
therefore finds every such pair: candidates share a posting, their equal
positional bytes are tallied, those below the guaranteed number are dropped, and
the rest are verified bit by bit. A posting list of a single byte would hold one
256th of all fingerprints, so lists are keyed on groups of up to three positions
chosen such that every guaranteed set of equal positions contains one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import texts_of, written

#: Fingerprints of one posting list that are compared in one step.
BLOCK = 4096
_HASHED = 1 << 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit SimHash of a whole text's word shingles, 0 if it has no word.

    A bit is set if it is set in over half of the shingles' XXH64 hashes (seed 42).
    Only A-Z are lower-cased; words are separated by ASCII white space."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[len(words) - n:].tolist()))
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _HASHED):
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at:at + _HASHED]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in texts_of(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(run, f"doc_id {kind}, fingerprint long")


def position_groups(matches: int) -> list[tuple[int, ...]]:
    """Groups of at most three of the 8 positions; any ``matches`` positions contain one."""
    size = min(3, matches)
    open_sets = [set(s) for s in combinations(range(8), matches)]
    groups = []
    while open_sets:
        best = max(combinations(range(8), size), key=lambda g: sum(s.issuperset(g) for s in open_sets))
        groups.append(best)
        open_sets = [s for s in open_sets if not s.issuperset(best)]
    return groups


def _forest(prints: np.ndarray, nodes: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of one posting list that are connected by
    close pairs, one fewer than there are members at most."""
    left = np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            differ = prints[left] ^ prints[one]
            tally = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
            close = tally >= 8 - bits
            close[close] = np.bitwise_count(differ[close]) <= bits
            for other in left[close].tolist():
                queue.append(other)
                yield int(nodes[one]), int(nodes[other])
            left = left[~close]


def links(distinct: DataFrame, bits: int) -> DataFrame:
    """Links ``(a, b)`` between the nodes of distinct ``(fingerprint, node)`` rows, such that
    two nodes are connected exactly if a chain of pairs within ``bits`` connects them.

    A posting list longer than ``BLOCK`` is cut into blocks and every two blocks
    meet in a task of their own, so no list is gathered whole."""
    masks = [int(np.uint64(sum(0xFF << 8 * p for p in g)).astype(np.int64)) for g in position_groups(8 - bits)]
    postings = distinct.select(
        "fingerprint", "node", F.explode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("mask")
    ).withColumn("bytes", F.expr("fingerprint & mask"))
    sizes = written(postings.groupBy("mask", "bytes").count().where("count > 1"), "posting_sizes")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    shared = postings.join(sizes, ["mask", "bytes"]).select(
        "mask", "bytes", "fingerprint", "node",
        F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
            F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))).alias("cell"),
    ).select("*", "cell.low", "cell.high").drop("cell")
    keys = ["mask", "bytes", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):  # None: no more rows
            rows = None if batch is None else np.column_stack([batch.column(i).to_numpy() for i in range(6)])
            if held is not None:
                rows = held if rows is None else np.concatenate((held, rows))
            if rows is None or not len(rows):
                continue
            cuts = np.flatnonzero((rows[1:, :4] != rows[:-1, :4]).any(1)) + 1
            ends = [*cuts.tolist(), *([len(rows)] if batch is None else [])]
            found, start = [], 0
            for end in ends:
                if end - start > 1:
                    found += _forest(np.ascontiguousarray(rows[start:end, 4]).view(np.uint64), rows[start:end, 5], bits)
                start = end
            held = rows[start:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    ordered = shared.repartition(*keys).sortWithinPartitions(*keys)
    return ordered.select(*[F.col(k).cast("long") for k in keys], "fingerprint", "node").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that is reachable over fingerprints that differ
    in at most ``bits`` bits (0 to 7).

    Equal fingerprints meet once: only one node per distinct fingerprint is
    compared. Documents without words (null, empty or white space) have
    fingerprint zero and are linked like any other. Ids are integers; a row
    with a null id takes part through its text only."""
    if not 0 <= bits <= 7:
        raise ValueError("bits must be between 0 and 7")
    prints = written(fingerprints(docs, shingle, id, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(F.col("doc_id").cast("long")).alias("node"))
    distinct = written(distinct.where("node is not null"), "distinct_fingerprints")
    found = components(links(distinct, bits))
    labelled = distinct.join(found, "node", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(labelled, F.col("fingerprint") == F.col("_print"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
