"""Removing every passage that already occurred earlier in the corpus.

A byte is repeated if it lies in a string of ``length`` bytes that also starts at an
earlier place. Sorting all suffixes would find these strings; here almost all are
settled without it. Each text is cut into regions of string starts that share a
content-defined anchor. A region that occurred before is repeated whole. Only
where regions with the same anchor differ must their strings be compared one by one.

Those strings are ordered as when Burrows-Wheeler transforms are merged: the
interleaving of all shards' suffixes is refined one preceding character at a time.
After ``length`` refinements, suffixes that still share an interval have that long a
common prefix. Suffixes that are alone in their interval leave early, so no text is
sorted whole. The preceding characters are read from the regions themselves.

A line that very many texts share gives one anchor a differing region in each of them.
The strings of such a crowded anchor are spread by their hashes instead, so no task
gathers an anchor whose regions grow with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.anchors import anchor_runs
from starmart.llm.tables import texts_of, written

#: Regions that a task compares before they are shuffled, and strings that are refined together.
HELD_REGIONS, HELD_STRINGS = 500_000, 1_000_000
#: Differing regions of an anchor that a task passes on under that anchor, and strings of
#: an anchor that are compared in one task. Beyond either they are spread.
ANCHOR_REGIONS, ANCHOR_STRINGS = 64, 20_000
_GRAM = 32
_REGION = "anchor long, digest long, doc_id long, start long, count long, kind int"
_NAMES = ["anchor", "digest", "doc_id", "start", "count", "kind"]
_NEW, _REPEATED, _UNCLEAR, _CROWDED = 0, 1, 2, 3


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _firsts(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by anchor, digest and place, and whether each is its region's first.
    Of rows for the same place, which repeated input rows give, one stays."""
    rows = rows[:, np.lexsort((rows[3], rows[2], rows[1], rows[0]))]
    rows = rows[:, np.concatenate(([True], (rows[:4, 1:] != rows[:4, :-1]).any(0)))[:rows.shape[1]]]
    first = np.ones(rows.shape[1], bool)
    first[1:] = (rows[0, 1:] != rows[0, :-1]) | (rows[1, 1:] != rows[1, :-1])
    return rows, first


def _runs(doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``doc, start, count`` of the runs of consecutive places."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    opens = np.flatnonzero(np.concatenate(([True], (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1)))[:len(doc)])
    return doc[opens], start[opens], np.diff(opens, append=len(doc))


def _regions(docs: DataFrame, length: int) -> DataFrame:
    """The regions of all texts. Those that repeat within a task are marked there, so a
    region that is in very many texts reaches the shuffle a few times only. So does an
    anchor with very many differing regions: they are known to need comparing, and one
    row tells the other tasks' regions so."""

    def flush(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if parts:
            rows, first = _firsts(np.concatenate(parts, axis=1))
            kind = np.where(first, _NEW, _REPEATED).astype(np.int32)
            anchors, index, sizes = np.unique(rows[0, first], return_inverse=True, return_counts=True)
            crowded = anchors[sizes > ANCHOR_REGIONS]
            kind[np.flatnonzero(first)[sizes[index] > ANCHOR_REGIONS]] = _UNCLEAR
            spread = kind != _NEW
            rows[1, spread] = rows[0, spread]
            rows[0, spread] = -1 - rows[2, spread]  # by document; no anchor is negative
            yield _batch([*rows, kind], _NAMES)
            if len(crowded):
                yield _batch([crowded, *np.zeros((4, len(crowded)), np.int64), np.full(len(crowded), _CROWDED, np.int32)], _NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), texts_of(batch.column(1))):
                if text is None or len(text) < length:
                    continue
                first, count, key = anchor_runs(np.frombuffer(text, np.uint8), length, _GRAM)
                ends = (first + count + length - 1).tolist()
                digest = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends)], np.uint64)
                parts.append(np.stack([key, digest.view(np.int64), np.full(len(key), doc_id), first, count]))
                held += len(key)
                if held >= HELD_REGIONS:
                    yield from flush(parts)
                    parts, held = [], 0
        yield from flush(parts)

    return docs.mapInArrow(run, _REGION)


def _settled(regions: DataFrame) -> DataFrame:
    """Repeated regions, and those to compare: the first of each region whose anchor has several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((6, 0), np.int64)
        for batch in chain(batches, [None]):  # None: no more rows
            if batch is not None:
                held = np.concatenate((held, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
            end = held.shape[1]
            if batch is not None and end:  # the last anchor may go on in the next batch
                end = int(np.searchsorted(held[0], held[0, -1]))
            done, held = held[:, :end], held[:, end:]
            known, spread = done[:5, done[5] == _REPEATED], done[:5, done[5] == _UNCLEAR]
            spread[0] = spread[1]  # the anchor
            rows, first = _firsts(done[:5, done[5] == _NEW])
            distinct = rows[:, first]
            _, index, sizes = np.unique(distinct[0], return_inverse=True, return_counts=True)
            unclear = distinct[:, (sizes[index] > 1) | np.isin(distinct[0], done[0, done[5] == _CROWDED])]
            parts = ((known, _REPEATED), (rows[:, ~first], _REPEATED), (unclear, _UNCLEAR), (spread, _UNCLEAR))
            for found, kind in parts:
                if found.shape[1]:
                    yield _batch([*found, np.full(found.shape[1], kind, np.int32)], _NAMES)

    return regions.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, _REGION)


def repeated_strings(text: np.ndarray, starts: np.ndarray, block: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Groups of equal ``length``-byte strings of ``text``, as indexes into ``starts``.

    ``block`` (sorted) gives strings that need comparing the same number. The
    strings' ends are interleaved first; each refinement moves every suffix one
    character to the left and orders it stably by that character."""
    index, at = np.arange(len(starts)), starts + length
    for _ in range(length):
        size = len(index)
        if size < 2:
            return
        at = at - 1
        before = text[at]
        order = np.argsort(before, kind="stable")
        before, block = before[order], block[order]
        opens = np.ones(size + 1, bool)
        opens[1:-1] = (before[1:] != before[:-1]) | (block[1:] != block[:-1])
        shared = ~(opens[:-1] & opens[1:])
        order = order[shared]
        index, at, block = index[order], at[order], np.cumsum(opens[:-1])[shared]
    yield from np.split(index, np.flatnonzero(block[1:] != block[:-1]) + 1) if len(index) else ()


def _pieces(unclear: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The bytes of the unclear regions. For crowded anchors there is a row for each string
    instead, with its hash as ``digest``; those that repeat within a task are marked
    there, so a string that is in very many texts reaches the next shuffle a few times only."""
    crowded = unclear.groupBy("anchor").agg(F.sum("count").alias("n")).where(F.col("n") > ANCHOR_STRINGS)
    crowded = written(crowded.select("anchor", F.lit(True).alias("crowded")), "crowded_anchors")
    wanted = unclear.join(crowded, "anchor", "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "count", F.coalesce("crowded", F.lit(False)).alias("crowded"))).alias("regions"))
    names = [*_NAMES, "bytes"]

    def flush(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if parts:
            rows, first = _firsts(np.concatenate(parts, axis=1))
            new, (doc, start, count) = rows[:, first], _runs(*rows[2:4, ~first])
            none = np.zeros(len(doc), np.int64)
            for found, kind in ((new, _NEW), ((none, none, doc, start, count), _REPEATED)):
                size = len(found[0])
                yield _batch([*found, np.full(size, kind, np.int32), pa.nulls(size, pa.binary())], names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for doc_id, text, regions in zip(batch.column(0).to_pylist(), texts_of(batch.column(1)), batch.column(2)):
                rows = regions.values
                anchor, start, count = (rows.field(i).to_numpy() for i in range(3))
                many = rows.field(3).to_numpy(zero_copy_only=False)
                for key, a, n in zip(anchor[many].tolist(), start[many].tolist(), count[many].tolist()):
                    digest = np.array([xxhash.xxh3_64_intdigest(text[i:i + length]) for i in range(a, a + n)], np.uint64)
                    parts.append(np.stack([np.full(n, key), digest.view(np.int64), np.full(n, doc_id), np.arange(a, a + n), np.ones(n, np.int64)]))
                    held += n
                if held >= HELD_REGIONS:
                    yield from flush(parts)
                    parts, held = [], 0
                anchor, start, count = anchor[~many], start[~many], count[~many]
                if len(anchor):
                    pieces = [text[a:a + n + length - 1] for a, n in zip(start.tolist(), count.tolist())]
                    size = len(anchor)
                    yield _batch([anchor, np.zeros(size, np.int64), np.full(size, doc_id), start, count, np.full(size, _UNCLEAR, np.int32), pa.array(pieces, pa.binary())], names)
        yield from flush(parts)

    return docs.join(wanted, "doc_id").select("doc_id", "text", "regions").mapInArrow(cut, f"{_REGION}, bytes binary")


def _compared(pieces: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, count)``: repeated string starts inside the unclear regions."""

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, doc_id, first = (rows.column(i).to_numpy() for i in range(3))
        pieces = rows.column(3).to_pylist()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        text, offset = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
        counts = sizes - length + 1
        row = np.repeat(np.arange(len(counts)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        groups = list(repeated_strings(text, offset[row] + within, anchor[row], length))
        if groups:
            index = np.concatenate(groups)
            group = np.repeat(np.arange(len(groups)), [len(g) for g in groups])
            doc, start = doc_id[row[index]], first[row[index]] + within[index]
            order = np.lexsort((start, doc, group))
            heads = order[np.searchsorted(group, group)]  # the first place of each one's group
            later = order[(doc[order] != doc[heads]) | (start[order] != start[heads])]
            yield _batch([*_runs(doc[later], start[later])], ["doc_id", "start", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, strings = [], 0
        for batch in batches:
            if held and strings >= HELD_STRINGS:
                rows = pa.Table.from_batches(held)
                anchors = rows.column(0).to_numpy()
                end = int(np.searchsorted(anchors, anchors[-1]))
                if end:
                    yield from compare(rows.slice(0, end))
                    held, strings = rows.slice(end).to_batches(), 0
            held.append(batch)
            strings += batch.column(3).nbytes - (length - 1) * len(batch)
        if held:
            yield from compare(pa.Table.from_batches(held))

    places = "doc_id", "start", "count"
    whole = pieces.where(f"kind = {_UNCLEAR}").select("anchor", "doc_id", "start", "bytes")
    whole = whole.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "doc_id long, start long, count long")
    place = F.struct("doc_id", "start")
    head = F.first(place).over(Window.partitionBy("anchor", "digest").orderBy("doc_id", "start"))
    spread = pieces.where(f"kind = {_NEW}").withColumn("head", head).where(place != F.col("head"))
    return whole.unionByName(spread.select(*places)).unionByName(pieces.where(f"kind = {_REPEATED}").select(*places))


def repeated_spans(docs: DataFrame, length: int = 100, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, spans)`` for each text with repeated bytes: an array of ``start, count``
    of the string starts that occurred before, in any order.

    Places are ordered by id, then by byte. Ids are integers; rows
    that share an id must be copies, and count as one text. Null and shorter texts
    have no such string."""
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")
    own = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    settled = written(_settled(_regions(own, length)), "repeated_regions")
    pieces = written(_pieces(settled.where(f"kind = {_UNCLEAR}"), own, length), "unclear_pieces")
    found = _compared(pieces, length)
    spans = settled.where(f"kind = {_REPEATED}").select("doc_id", "start", "count").unionByName(found)
    return written(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans")), "repeated_spans")


def kept_and_removed(text: bytes, spans: list[tuple[int, int]], length: int) -> tuple[bytes, int, int]:
    """What is left of a text, how many bytes are removed and in how many runs."""
    kept, upto, removed, runs, reached = [], 0, 0, 0, -1
    for start, count in sorted(spans):
        end = start + count + length - 1
        if end <= upto:
            continue
        if start > upto or reached < 0:
            kept.append(text[max(upto, 0):start])
            runs += 1
        removed += end - max(start, upto)
        upto = reached = end
    return b"".join([*kept, text[upto:]]), removed, runs


def without_repeats(docs: DataFrame, length: int = 100, id: str = "doc_id", text: str = "text", as_text: bool = False) -> DataFrame:
    """``docs`` with ``kept`` (binary: the text's UTF-8 bytes without the repeated ones; null
    for null), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` added.

    A cut may fall within a character, hence the binary column. With ``as_text``, ``kept`` is
    a string instead, without what is left of such characters; the other columns
    don't change. Rows with a null id keep their whole text."""
    spans = repeated_spans(docs, length, id, text)
    spans = spans.select(F.col("doc_id").alias("_span_id"), F.col("spans").alias("_spans"))
    names = ["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    others = [c for c in docs.columns if c not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, found in zip(texts_of(batch.column(text)), batch.column("_spans")):
                places = [(s["start"], s["count"]) for s in found.as_py() or ()]
                kept, removed, runs = kept_and_removed(value or b"", places, length)
                left = kept.decode(errors="ignore") if as_text else kept
                rows.append((None if value is None else left, len(value or b""), removed, runs, hashlib.sha256(kept).hexdigest()))
            types = [pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            added = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *added], [*others, *names])

    joined = docs.select(*others).join(spans, F.col(id) == F.col("_span_id"), "left").drop("_span_id")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*others).schema)
    return joined.mapInArrow(run, f"{schema}, kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
