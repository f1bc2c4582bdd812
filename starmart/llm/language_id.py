"""Language identification with character models learned from labelled texts.

Each language has an interpolated Kneser-Ney model of the characters in its words.
The models are one sorted array of n-gram hashes with a column of terms for each
language, so a lookup serves all languages at once. A text gets the language with
the lowest cross-entropy per character. It is rejected if even that lies above what
labelled texts of the language show.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Texts whose new words are scored together, and words that a task remembers.
ROWS, REMEMBERED = 256, 300_000
#: The share of a language's labelled texts that sets its limit, and the bits per character
#: that a text may cost beyond it: with one more bit each character is half as likely.
USUAL, MARGIN = 0.95, 1.0
_WORD = re.compile(r"[^\W\d_]+")
_SPACE = ord(" ")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``order``: the hash of the characters that end at each
    place, and whether they lie within one word (a space may stand at either end)."""
    value, factor, inside = np.zeros(len(codes), np.uint64), np.uint64(1), np.ones(len(codes), bool)
    for n in range(1, order + 1):
        inside = inside.copy()
        inside[:n - 1] = False
        if n > 2:
            inside[n - 2:] &= codes[:len(codes) - n + 2] != _SPACE
        value = value.copy()
        value[n - 1:] += (codes[:len(codes) - n + 1] + np.uint64(1)) * factor
        factor = np.uint64(int(factor) * int(_BASE) % 2**64)
        yield value ^ (value >> np.uint64(31)), inside


def _codes(words: list[str]) -> np.ndarray:
    """Code points of the words, each between spaces."""
    return np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)


@dataclass
class CharacterModels:
    """The terms of all languages. ``gain`` is an n-gram's own discounted share and
    ``carry`` the weight that it passes, as a context, to the next shorter order."""

    languages: list[str]
    order: int
    hashes: list[np.ndarray]
    gain: list[np.ndarray]
    carry: list[np.ndarray]
    start_carry: np.ndarray
    floor: float
    limits: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def of(cls, grams: pd.DataFrame, languages: list[str], order: int) -> CharacterModels:
        """From rows ``lang, gram, n`` (Kneser-Ney counts of every length up to ``order``)."""
        letters = grams["gram"][grams["gram"].str.len() == 1].nunique()
        model = cls(languages, order, [], [], [], np.ones(len(languages)), 1.0 / (letters + 1))
        column = {x: i for i, x in enumerate(languages)}
        carried: dict[str, np.ndarray] = {}
        gains: list[dict[str, np.ndarray]] = []
        for n in range(1, order + 1):
            rows = grams[grams["gram"].str.len() == n]
            own: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
            for lang, part in rows.groupby("lang"):
                at = column[lang]
                once, twice = (part["n"] == 1).sum(), (part["n"] == 2).sum()
                discount = once / (once + 2 * twice) if once else 0.5
                context = part["gram"].str[:-1]
                total = part.groupby(context)["n"].agg(["sum", "size"])
                share = np.maximum(part["n"] - discount, 0) / context.map(total["sum"])
                for gram, value in zip(part["gram"], share):
                    own[gram][at] = value
                for text, rest in zip(total.index, discount * total["size"] / total["sum"]):
                    carried.setdefault(text, np.ones(len(languages)))[at] = rest
            gains.append(own)
        model.start_carry = carried.get("", model.start_carry)
        for n, own in enumerate(gains, 1):
            known = sorted(own)
            hashes = np.array([list(_hashes(np.frombuffer(g.encode("utf-32-le"), np.uint32).astype(np.uint64), n))[-1][0][-1] for g in known], np.uint64)
            by_hash = np.argsort(hashes)
            none = np.ones(len(languages))
            model.hashes.append(np.append(hashes[by_hash], np.uint64(2**64 - 1)))
            model.gain.append(np.vstack([*(own[known[i]] for i in by_hash), 0 * none]))
            model.carry.append(np.vstack([*(carried.get(known[i], none) for i in by_hash), none]))
        return model

    def costs(self, words: list[str]) -> np.ndarray:
        """For each word its bits in each language, then its number of characters."""
        if not words:
            return np.empty((0, len(self.languages) + 1))
        codes = _codes(words)
        chance = np.full((len(codes), len(self.languages)), self.floor)
        context = None
        for n, (hashes, inside) in enumerate(_hashes(codes, self.order)):
            known, last = self.hashes[n], len(self.hashes[n]) - 1
            at = np.searchsorted(known, hashes)
            at[(known[np.minimum(at, last)] != hashes) | ~inside] = last
            carry = self.start_carry if context is None else self.carry[n - 1][np.concatenate(([len(self.carry[n - 1]) - 1], context[:-1]))]
            chance = np.where(inside[:, None], self.gain[n][at] + carry * chance, chance)
            context = at
        bits = -np.log2(chance)
        ends = np.flatnonzero(codes == _SPACE)
        sums = np.add.reduceat(bits, ends[:-1] + 1)
        return np.column_stack((sums, np.diff(ends)))


class Scorer:
    """Scores texts, and remembers the costs of words."""

    def __init__(self, model: CharacterModels):
        self.model, self.known = model, {}
        self.table = np.empty((0, len(model.languages) + 1))

    def totals(self, texts: list[str | None]) -> np.ndarray:
        """For each whole text its bits in each language, then its number of characters."""
        rows = [_WORD.findall(t.lower()) if t else [] for t in texts]
        found = {w for words in rows for w in words}
        if len(self.known) + len(found) > REMEMBERED:
            self.known, self.table = {}, self.table[:0]
        fresh = list(found.difference(self.known))
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        costs = self.model.costs(fresh)
        costs[[not any(map(str.isalpha, w)) for w in fresh]] = 0
        self.table = np.concatenate((self.table, costs))
        return np.array([self.table[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(0) for words in rows])

    def verdicts(self, texts: list[str | None]) -> pd.DataFrame:
        model, totals = self.model, self.totals(texts)
        n = totals[:, -1]
        rates = totals[:, :-1] / np.maximum(n, 1)[:, None]
        best = rates.argmin(1)
        lowest = rates[np.arange(len(rates)), best]
        odds = np.exp2(-(rates - lowest[:, None]) * np.minimum(n, 64)[:, None])
        some = n > 0
        limits = model.limits[best] if len(model.limits) else np.inf
        return pd.DataFrame({
            "lang": np.where(some, np.array(model.languages, dtype=object)[best], UNDETERMINED),
            "score": np.where(some, 1 / odds.sum(1), 0.0),
            "bits_per_char": np.where(some, lowest, np.nan),
            "accepted": some & (lowest <= limits),
        })


def identify(spark: SparkSession, text: Column, model: CharacterModels) -> Column:
    """A struct for each whole text: ``lang`` (``und`` without any letter), ``score`` (0 to
    1, the language's weight against the others), ``bits_per_char`` and ``accepted``."""
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_char"), F.lit(False).alias("accepted"))
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(shared.value)
        for texts in batches:
            parts = [texts.iloc[at:at + ROWS].tolist() for at in range(0, len(texts), ROWS)]
            yield pd.concat([scorer.verdicts(p) for p in parts] or [scorer.verdicts([]).iloc[:0]], ignore_index=True)

    found = F.pandas_udf(run, "lang string, score double, bits_per_char double, accepted boolean")
    # A filter on the result would otherwise make the planner score every text once more.
    return found.asNondeterministic()(text)


def _sample(labelled: DataFrame, rows: int, id: str) -> tuple[DataFrame, list[str]]:
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64(F.col(id).cast("string"), "text"), F.lit(1 << 30)) / (1 << 30)
    share = F.coalesce(*[F.when(F.col("lang") == x, F.lit(rows / n)) for x, n in sizes.items()], F.lit(0.0))
    return labelled.where(place < share), sorted(sizes)


def fit(labelled: DataFrame, order: int = 4, sample_rows: int = 2000,
        id: str = "doc_id", text: str = "text", lang: str = "lang") -> CharacterModels:
    """Learn a model for each value of ``lang`` from rows that have a text and a language.

    About ``sample_rows`` rows of each language are used, chosen by a hash of id and
    text. Half of them give the counts. The other half calibrates: texts are rejected if they
    cost over ``MARGIN`` bits per character more than the ``USUAL`` share of correctly identified
    texts of the language, so a few odd texts don't lift the limit. A language
    with no text left to calibrate rejects only what costs more than random letters.
    The number of languages must be small; it is the number of models. Without any
    labelled text, nothing will be recognised."""
    spark = labelled.sparkSession
    rows = labelled.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample, languages = _sample(rows.where("text is not null and lang is not null"), sample_rows, "doc_id")
    if not languages:
        return CharacterModels([], order, [], [], [], np.ones(0), 1.0)
    sample = sample.withColumn("fitted", F.pmod(F.xxhash64("text"), F.lit(2)) == 0).persist()
    few = sample.groupBy("lang").agg(F.count_if("fitted").alias("n")).where("n = 0").select("lang")
    counted = sample.join(F.broadcast(few), "lang", "left_semi").unionByName(sample.where("fitted"))
    words = counted.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
    words = words.groupBy("lang", F.concat(F.lit(" "), "word", F.lit(" ")).alias("word")).count()
    lengths = F.array(*[F.lit(n) for n in range(1, order + 1)])
    grams = words.select("lang", "word", "count", F.explode(lengths).alias("k")).where("length(word) >= k").select(
        "lang", "k", "count", F.explode(F.expr("transform(sequence(1, length(word) - k + 1), i -> substring(word, i, k))")).alias("gram"),
    ).where("gram != ' '").groupBy("lang", "k", "gram").agg(F.sum("count").alias("n")).persist()
    whole = grams.where((F.col("k") == order) | F.col("gram").startswith(" "))
    followed = grams.where("k > 1").groupBy("lang", F.expr("substring(gram, 2)").alias("gram")).agg(F.count("*").alias("n"))
    counts = whole.select("lang", "gram", "n").unionByName(followed).toPandas()
    model = CharacterModels.of(counts, languages, order)
    held_back = sample.where("not fitted").join(F.broadcast(few), "lang", "left_anti")
    found = held_back.select("lang", identify(spark, F.col("text"), model).alias("found"))
    usual = found.where("lang = found.lang").groupBy("lang").agg(F.percentile("found.bits_per_char", F.lit(USUAL)).alias("bits"))
    limits = {r["lang"]: r["bits"] + MARGIN for r in usual.collect()}
    model.limits = np.array([limits.get(x, -np.log2(model.floor)) for x in languages])
    sample.unpersist()
    grams.unpersist()
    return model
