"""Splitting a corpus into shards of nearly equal bytes, with equal texts together.

Rows are ordered by a hash of their text, and a shard is a range of hashes. The
range bounds are found by a histogram sort: exact bytes are counted below evenly
spaced candidate bounds, and only the intervals that hold a bound are counted
again with finer candidates until the bounds are close enough. Then rows move once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import written

_KEY_BITS, _STEP_BITS = 63, 12


@dataclass(frozen=True)
class Bounds:
    """``own``: keys of texts whose copies fill a shard of their own. ``upper``: for each
    other shard but the last, the first key that is beyond it."""

    own: list[int]
    upper: list[int]

    def shard(self, key: Column) -> Column:
        number = F.lit(len(self.own))
        for bound in self.upper:
            number = number + (key >= F.lit(bound)).cast("int")
        for i, single in enumerate(self.own):
            number = F.when(key == F.lit(single), F.lit(i)).otherwise(number)
        return number.cast("int")


def _key(text: str) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(F.lit((1 << _KEY_BITS) - 1))


def _size(text: str) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def find_bounds(sizes: DataFrame, shards: int, tolerance: float) -> Bounds:
    """Bounds for rows ``key, size`` with one row per key. Bounds end within ``tolerance``
    of a shard's bytes of their target, or at the nearest key."""
    left = sizes.agg(F.sum("size")).first()[0] or 0
    own: list[int] = []
    for row in sizes.orderBy(F.desc("size"), "key").limit(shards - 1).collect():
        if row["size"] * (shards - len(own)) < left:
            break
        own.append(row["key"])
        left -= row["size"]
    rest = sizes.where(~F.col("key").isin(own)) if own else sizes
    n = shards - len(own)
    close = tolerance * left / n
    # for each bound: the interval that holds it, and the bytes below that interval
    upper, open_bounds, shift = {}, {k: (0, 0) for k in range(1, n)}, _KEY_BITS
    while open_bounds:
        width = min(_STEP_BITS, shift)
        parents = sorted({p for p, _ in open_bounds.values()})
        inside = rest.where(F.shiftright("key", shift).isin(parents)) if shift < _KEY_BITS else rest
        shift -= width
        counted = {r["part"]: r["size"] for r in inside.groupBy(F.shiftright("key", shift).alias("part")).agg(F.sum("size").alias("size")).collect()}
        refined = {}
        for k, (parent, below) in open_bounds.items():
            target = left * k / n
            part, end = parent << width, (parent + 1) << width
            while part < end - 1 and below + counted.get(part, 0) < target:
                below += counted.get(part, 0)
                part += 1
            size = counted.get(part, 0)
            if size <= close or not shift:
                upper[k] = (part + (below + size - target < target - below)) << shift
            else:
                refined[k] = (part, below)
        open_bounds = refined
    return Bounds(own, [upper[k] for k in sorted(upper)])


def sharded(docs: DataFrame, shards: int = 16, tolerance: float = 0.001, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``size`` (bytes of the text plus one), ``shard`` and ``slot`` added.

    Shards have nearly equal bytes, as far as whole groups of equal texts allow; a
    group that is larger than a shard gets one to itself. Null counts as an empty
    text. ``slot`` numbers a shard's rows from 0 without gaps. Rows are numbered in
    blocks by hashes of text and id, so that neither a shard nor a group of
    copies is sorted in one task; ids should be unique for a repeatable order."""
    if shards < 1:
        raise ValueError("shards must be positive")
    sizes = docs.select(_key(text).alias("key"), _size(text).alias("size")).groupBy("key").agg(F.sum("size").alias("size"))
    bounds = find_bounds(written(sizes, "text_sizes"), shards, tolerance)
    block = F.shiftright("_key", _KEY_BITS - 8) * 1024 + F.pmod(F.xxhash64(F.col(id)), F.lit(1024))
    names = [c for c in docs.columns if c not in ("size", "shard", "slot")]
    placed = docs.select(*names, _size(text).alias("size"), _key(text).alias("_key"))
    placed = placed.withColumns({"shard": bounds.shard(F.col("_key")), "_block": block})
    counts = placed.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_block")) - F.col("_n")
    offsets = written(counts.select("shard", "_block", before.alias("_before")), "shard_offsets")
    own = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_key", id)) - 1
    return placed.withColumn("_own", own).join(offsets, ["shard", "_block"]).select(
        *names, "size", "shard", (F.col("_before") + F.col("_own")).alias("slot"))
