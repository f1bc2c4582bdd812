"""Cleaning a table of documents for training: each stage works on what the last one kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, language_id, piece_codec, repeated_text, simhash
from starmart.llm.queries import tokenizer_model
from starmart.llm.tables import without_ids, written
from starmart.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose language is recognised; ``lang`` becomes that language."""
    model = language_id.fit(docs)
    found = docs.withColumn("_found", language_id.identify(spark, F.col("text"), model)).where("_found.accepted")
    return found.withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, shingle=4, bits=4)
    return without_ids(docs, groups.where("doc_id != component_id").select("doc_id"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes that occurred before; documents with nothing left go."""
    cut = repeated_text.without_repeats(docs, length=100, as_text=True)
    left = cut.where("n_removed = 0 or n_removed < n_bytes").withColumns({"text": F.col("kept"), "n_chars": F.length("kept").cast("long")})
    return left.select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_ids(docs, decontamination.contained_items(docs, read_table(spark, folder, "benchmark")).select("doc_id"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the token ids of their text."""
    return piece_codec.encode(docs, tokenizer_model())


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("suffix-array dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("SentencePiece encoding and decoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is stored before the next
    stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
