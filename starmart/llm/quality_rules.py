"""Quality rules for texts: fixed limits, then robust outliers per language and source.

Each text has a few counts. Texts that pass the fixed limits are compared with
others of their language and source. A minimum-covariance-determinant estimate
gives the centre and spread of the usual texts of each group without being drawn
towards the unusual ones, and texts far from the centre in Mahalanobis distance
are rejected. Everything is SQL expressions and grouped sums.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import bound, written

_SPACE = r"[\x20\x09-\x0D]+"
#: Transformed statistics, and the least spread assumed for each (for groups where one is constant).
FEATURES = {"x0": 0.05, "x1": 0.05, "x2": 0.05, "x3": 0.05, "x4": 0.3}
_X = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_X)) for j in range(i + 1)]
#: Median of the chi-squared distribution with as many degrees of freedom as features.
_CHI2_MEDIAN = 4.3515


def _repeated_words(words: Column) -> Column:
    """How many of the words lie in a 3-word window that occurs again."""

    def covered(windows: Column) -> Column:
        same = lambda i, h: F.coalesce(F.get(windows, i)["h"] == h, F.lit(False))
        again = F.filter(windows, lambda x, i: same(i - 1, x["h"]) | same(i + 1, x["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def counted(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), bound(placed, covered)).otherwise(0)

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(3)]))
    return F.when(F.size(words) > 3, bound(hashes, counted)).otherwise(0)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each whole text; a null text has none of anything.

    ``n_words`` (separated by ASCII white space), ``word_chars`` (code points in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words in 3-word windows that the text has
    at least twice)."""
    full = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    found = bound(F.array_remove(F.split(full, _SPACE), ""), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    return docs.withColumn("_found", found).select(
        *docs.columns, "_found.*",
        F.regexp_count(full, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def _features() -> dict[str, Column]:
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {
        "x0": F.log(F.greatest(per_word("word_chars"), F.lit(0.1))),
        "x1": F.sqrt(per_word("n_symbols")),
        "x2": F.sqrt(per_word("n_dup_lines")),
        "x3": F.sqrt(per_word("n_repeat_words")),
        "x4": F.log(F.greatest("n_words", F.lit(1))),
    }


def _quantile(rows: DataFrame, keys: list[str], value: str, share: float, step: float) -> DataFrame:
    """The ``share`` quantile of ``value`` in each group, to a ``step``. From counts per step,
    so it is the same however the rows are spread, and no group is gathered."""
    steps = rows.groupBy(*keys, F.floor(F.col(value) / step).alias("_step")).agg(F.count("*").alias("_n"))
    own = Window.partitionBy(*keys)
    upto = F.sum("_n").over(own.orderBy("_step"))
    steps = steps.select(*keys, "_step", upto.alias("_upto"), F.sum("_n").over(own).alias("_all"))
    return steps.where(F.col("_upto") >= share * F.col("_all")).groupBy(*keys).agg(((F.min("_step") + 1) * step).alias("q"))


def _factored(moments: DataFrame) -> DataFrame:
    """Add the Cholesky factor ``l_ij`` of each group's covariance ``c_ij``, and its ``log_det``."""
    for i, j in _PAIRS:
        rest = reduce(lambda a, k: a - F.col(f"l_{i}{k}") * F.col(f"l_{j}{k}"), range(j), F.col(f"c_{i}{j}"))
        moments = moments.withColumn(f"l_{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}{j}"))
    return moments.withColumn("log_det", 2 * reduce(Column.__add__, [F.log(f"l_{i}{i}") for i in range(len(_X))]))


def _with_distance(rows: DataFrame, factored: DataFrame) -> DataFrame:
    """Add ``distance``, the squared Mahalanobis distance to the centre of the row's group."""
    kept = ["_group", *[f"m_{i}" for i in range(len(_X))], *[f"l_{i}{j}" for i, j in _PAIRS]]
    out = rows.join(factored.select(*kept), "_group")
    for i, x in enumerate(_X):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}{k}") * F.col(f"y_{k}"), range(i), F.col(x) - F.col(f"m_{i}"))
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}{i}"))
    squares = [F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(_X))]
    return out.withColumn("distance", reduce(Column.__add__, squares)).select(*rows.columns, "distance")


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and covariance of each group, with the least spread added."""
    sums = rows.groupBy("_group").agg(
        *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(_X)],
        *[F.covar_pop(_X[i], _X[j]).alias(f"v_{i}{j}") for i, j in _PAIRS])
    return sums.withColumns({
        f"c_{i}{j}": F.col(f"v_{i}{j}") + (FEATURES[_X[i]] ** 2 if i == j else 0.0) for i, j in _PAIRS})


def robust_estimates(rows: DataFrame, support: float = 0.75) -> DataFrame:
    """Centre and factored covariance of each ``_group`` of feature rows.

    Starts from medians and absolute deviations. Each step takes the ``support`` share
    of rows with the smallest distance and estimates anew, which lowers the
    determinant; it ends when no group's determinant falls any more."""
    long = rows.select("_group", F.explode(F.map_from_arrays(F.array(*map(F.lit, _X)), F.array(*_X))).alias("x", "v"))
    middle = _quantile(long, ["_group", "x"], "v", 0.5, 0.01)
    spread = _quantile(long.join(middle, ["_group", "x"]).withColumn("v", F.abs(F.col("v") - F.col("q"))), ["_group", "x"], "v", 0.5, 0.01)
    start = middle.join(spread.withColumnRenamed("q", "s"), ["_group", "x"]).groupBy("_group").agg(
        *[F.max(F.when(F.col("x") == x, F.col("q"))).alias(f"m_{i}") for i, x in enumerate(_X)],
        *[(F.pow(1.4826 * F.max(F.when(F.col("x") == x, F.col("s"))), F.lit(2)) + FEATURES[x] ** 2).alias(f"c_{i}{i}") for i, x in enumerate(_X)])
    start = start.withColumns({f"c_{i}{j}": F.lit(0.0) for i, j in _PAIRS if i != j})
    best = None
    current = written(_factored(start), "robust_start")
    while True:
        near = _with_distance(rows, current)
        limit = _quantile(near, ["_group"], "distance", support, 0.05)
        current = written(_factored(_moments(near.join(limit, "_group").where("distance <= q"))), "robust_step")
        if best is None:
            best = current
            continue
        both = best.join(current.select("_group", F.col("log_det").alias("_new")), "_group")
        if both.where("_new < log_det - 0.001").isEmpty():
            return best
        lower = both.where("_new < log_det").select("_group")
        best = written(current.join(lower, "_group", "left_semi").unionByName(best.join(lower, "_group", "left_anti")), "robust_best")


def judged(docs: DataFrame, cutoff: float = 100.0, min_words: int = 50, max_repeat: float = 0.5, min_group: int = 200,
           id: str = "doc_id", text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per document: id, the counts, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than a ``max_repeat`` share
    of them in repeated windows. Others are kept if their squared distance, scaled to
    the median of a normal group, is at most ``cutoff``. A language and source with
    fewer than ``min_group`` texts joins the other small sources of its language, and
    those join all other small ones. Null languages and sources are groups too."""
    named = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("_text"), F.col(lang).alias("_lang"), F.col(source).alias("_source"))
    counts = text_counts(named, "_text").drop("_text").withColumn("base_failed", (
        F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat * F.col("n_words")))
    counts = written(counts.withColumns(_features()), "text_counts")
    groups = counts.where("not base_failed").groupBy("_lang", "_source").agg(F.count("*").alias("n"))
    by_lang = Window.partitionBy("_lang", F.col("n") < min_group)
    groups = groups.withColumn("_small", F.sum("n").over(by_lang)).select(
        F.struct("_lang", "_source").alias("_key"),
        F.when(F.col("n") >= min_group, F.to_json(F.struct("_lang", "_source")))
        .when(F.col("_small") >= min_group, F.to_json(F.struct("_lang"))).otherwise("all").alias("_group"))
    groups = written(groups, "text_groups")
    key = F.struct("_lang", "_source")
    rows = counts.where("not base_failed").join(groups, key.eqNullSafe(F.col("_key"))).select("doc_id", "_group", *_X)
    rows = written(rows, "text_features")
    far = _with_distance(rows, robust_estimates(rows))
    scale = _quantile(far, ["_group"], "distance", 0.5, 0.05)
    verdict = far.join(scale, "_group").select("doc_id", (F.col("distance") * _CHI2_MEDIAN / F.greatest("q", F.lit(_CHI2_MEDIAN))).alias("distance"))
    return counts.join(verdict.groupBy("doc_id").agg(F.max("distance").alias("distance")), "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(True))).alias("kept"))
