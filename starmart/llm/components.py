"""Connected components of a graph that may not fit one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import written


def _hooked(edges: DataFrame, larger: bool) -> DataFrame:
    """One star step: each node's neighbours (the larger or the smaller ones) are
    linked to the smallest node among them and itself. ``edges`` has u > v."""
    if larger:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = both.join(least, "u")
    if larger:
        linked = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        own = least.select("u", F.col("m").alias("v"))
        linked = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(own)
    return linked.where("u > v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``(node, component)``.

    ``edges`` has two integer columns. Alternates two star steps until nothing
    changes, which takes a number of rounds that grows with the logarithm of the
    longest path. Minima are combined before the shuffle, so a node with very many
    neighbours costs no more than others. Self-links and nulls are ignored; nodes
    without links are not returned."""
    a, b = edges.columns[:2]
    current = written(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a) != F.col(b)).distinct(),
        "links",
    )
    seen = None
    while True:
        state = current.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum("v")).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        current = written(_hooked(_hooked(current, larger=True), larger=False), "links")
