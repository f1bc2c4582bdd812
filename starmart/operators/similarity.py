"""Products whose descriptions share nearly all of their words.

Two sets of words can only be similar enough if they share one of their rarest words, so
each set is compared only with sets that meet it there. Equal sets are compared
once, however many products carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import reliable_checkpoint


def words_of(text: str) -> Column:
    """The distinct words between spaces of a text in lower case, in order; null without any."""
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower(text), " "), lambda w: w != "")))
    return F.when(F.size(words) > 0, words)


def _rarest_first(sets: DataFrame) -> DataFrame:
    """``words`` with each set's words in ``ranked``, those of the fewest sets first."""
    each = sets.select("words", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("sets"))
    ranked = each.join(counts, "word").groupBy("words").agg(F.array_sort(F.collect_list(F.struct("sets", "word"))).alias("_ranked"))
    return ranked.select("words", F.col("_ranked.word").alias("ranked"))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """``words_a``, ``words_b`` and ``similarity`` (shared words by all words) of each pair of
    different rows of ``sets`` that reaches ``threshold``, once, the smaller first."""
    size = F.size("words")
    # A similar set shares at least threshold * size words, so it holds one of these first ones.
    first = size - F.ceil(threshold * size - 1e-9).cast("int") + 1
    ranked = reliable_checkpoint(_rarest_first(sets).select("words", size.alias("size"), F.slice("ranked", 1, first).alias("first")))
    side = lambda name: ranked.select("*", F.explode("first").alias("word")).select(
        "word", *[F.col(c).alias(f"{c}_{name}") for c in ("words", "size", "first")])
    near = (F.col("size_a") >= threshold * F.col("size_b") - 1e-9) & (F.col("size_b") >= threshold * F.col("size_a") - 1e-9)
    met = side("a").join(side("b"), "word").where((F.col("words_a") < F.col("words_b")) & near)
    # A pair that meets at several words counts at the first of them.
    once = met.where(F.array_intersect("first_a", "first_b")[0] == F.col("word"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    similarity = shared / (F.col("size_a") + F.col("size_b") - shared)
    return once.select("words_a", "words_b", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


def similar_products(products: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Pairs of different ``ProductID`` whose ``Description`` has a similarity of at least
    ``threshold``, above 0 and at most 1. Products without an id or words form no pair."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold {threshold} is not above 0 and at most 1")
    known = products.select(F.col("ProductID").alias("code"), words_of("Description").alias("words")).dropna()
    known = reliable_checkpoint(known)
    pairs = similar_sets(known.select("words").distinct(), threshold)
    side = lambda name: known.select(F.col("code").alias(f"_{name}"), F.col("words").alias(f"words_{name}"))
    different = pairs.join(side("a"), "words_a").join(side("b"), "words_b")
    equal = side("a").join(side("b"), F.col("words_a") == F.col("words_b")).where("_a < _b").withColumn("similarity", F.lit(1.0))
    both = different.select("_a", "_b", "similarity").unionByName(equal.select("_a", "_b", "similarity"))
    return both.select(F.least("_a", "_b").alias("code_a"), F.greatest("_a", "_b").alias("code_b"), "similarity")
