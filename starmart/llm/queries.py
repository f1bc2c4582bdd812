"""Runnable jobs over a folder of text tables; each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import alignment, decontamination, language_id, piece_codec, quality_rules, repeated_text, sharding, simhash, token_counts, token_files, whitening
from starmart.llm.pieces import read_model
from starmart.llm.tables import written
from starmart.session import scratch_path
from starmart.sources.tables import read_table


def tokenizer_model(name: str = "piece_bpe_32k.model", folder: str | None = None) -> bytes:
    """A SentencePiece model from ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_model(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return piece_codec.encode(docs, tokenizer_model(), decoded="decoded").select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality_rules.judged(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit``."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        token_counts.count_tokens(spark, F.col("text"), tokenizer_model()).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the share that they contain."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, bits=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    found = repeated_text.without_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=100)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return sharding.sharded(docs, shards=16).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out of learning."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.bits_per_char", "found.accepted")


def stored_tokens(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Every document's place and tokens in searchable token files, written below ``path`` and read back.

    Ids are of a lower-case word vocabulary; each document ends with id 2."""
    path = path or scratch_path(spark, "token_files")
    tokenizer = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer, end=2)
    found = token_files.read_documents(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the 16 largest principal components, in standard deviations."""
    return whitening.whitened(read_table(spark, folder, "embeddings"), components=16)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer match in every document."""
    names = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(names, "byte_bpe_50k.json"), encoding="utf-8") as file:
        byte_level = file.read()
    found = alignment.aligned(read_table(spark, folder, "documents"), byte_level, tokenizer_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = written(found.withColumn("groups_sha256", digest).drop("groups"), "aligned_documents")
    return alignment.with_link_counts(stored).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
