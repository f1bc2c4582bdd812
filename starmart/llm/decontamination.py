"""Finding benchmark items inside documents.

A containment search: an item of a few dozen words can lie in a document of any
length, so their similarity says nothing. Items are partitioned by size. Each
partition has a MinHash sketch length of one more than the shingles that an item
of that size may miss, and so a document that contains enough of an item always
has one of its sketch's shingles. Those candidates are verified by the exact share
of the item's shingles that the document has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import bound, written


def _with_shingles(rows: DataFrame, text: str, shingle: int) -> DataFrame:
    """Add ``shingles``: a hash of each run of ``shingle`` words (the whole text if it has
    fewer words, none if it has no word). Case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(shingle)]))

    return rows.withColumn("shingles", bound(words, lambda w: F.when(F.size(w) > 0, hashes(w)).otherwise(F.array().cast("array<bigint>"))))


def sketched(items: DataFrame, containment: float, shingle: int, id: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, shingles, sketch)`` for each item that has a word.

    Items with up to 2**k distinct shingles share a sketch length. A shingle is a
    hash already, so an item's sketch is its smallest ones."""
    rows = _with_shingles(items.select(F.col(id).alias("item_id"), F.col(text).alias("_text")), "_text", shingle)
    rows = rows.select("item_id", F.array_sort(F.array_distinct("shingles")).alias("shingles")).where("size(shingles) > 0")
    largest = F.pow(F.lit(2), F.ceil(F.log2(F.size("shingles"))))
    length = (F.floor(largest * F.lit(1 - containment)) + 1).cast("int")
    return rows.withColumn("sketch", F.slice("shingles", F.lit(1), length))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = 0.8, shingle: int = 5,
                    id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item of which it has at least ``containment`` of
    the distinct shingles: ``doc_id, item_id, n_shingles, n_found``.

    Items and documents of fewer than ``shingle`` words have one shingle, their whole
    text; those without words match nothing. Rows with a null id are not searched.
    Rows that repeat a document id count as one document. Sketches are broadcast
    only if the planner finds their table small enough."""
    sketches = written(sketched(items.where("item_id is not null"), containment, shingle), "benchmark_sketches")
    own = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("_text")).where("doc_id is not null")
    probes = _with_shingles(own, "_text", shingle).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    sketch = written(sketches.select("item_id", F.explode("sketch").alias("shingle")), "sketch_index")
    candidates = written(probes.join(sketch, "shingle").select("doc_id", "item_id").distinct(), "candidate_leaks")
    suspects = own.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    found = (
        _with_shingles(suspects, "_text", shingle).select("doc_id", F.array_distinct("shingles").alias("held"))
        .join(candidates, "doc_id").join(sketches.select("item_id", "shingles"), "item_id")
        .select("doc_id", "item_id", F.size("shingles").alias("n_shingles"), F.size(F.array_intersect("shingles", "held")).alias("n_found"))
    )
    enough: Column = F.col("n_found") >= F.lit(containment) * F.col("n_shingles")
    return found.where(enough).groupBy("doc_id", "item_id").agg(F.max("n_shingles").alias("n_shingles"), F.max("n_found").alias("n_found"))
