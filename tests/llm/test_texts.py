"""Each operator against a plain version of what it computes, on small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from starmart.llm import decontamination, language_id, piece_codec, quality_rules, repeated_text, sharding, simhash, token_counts
from starmart.llm.pieces import read_model
from starmart.sources.tables import read_table

ODD = [None, "", " ", "  a  b ", "x", "a" * 5000, "☃ é\n\tß  漢字\x00", "one two three four five", "THE the The", "\n\n\n", "<s> </s> <0x0A>"]


def words(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = [words(80, i) for i in range(12)]
    mixed = [long[0], long[0], long[0].upper(), long[1] + " " + long[2], long[2] + "\n" + long[1][:150], long[3].replace(" ", "  ")]
    return dict(enumerate([*ODD, *long, *mixed]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "web", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, fingerprint string").repartition(3).persist()


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = piece_codec.encode(docs, model, into="ids", decoded="fingerprint")
    for row in ids.withColumn("back", piece_codec.decode(spark, F.col("ids"), model)).collect():
        assert row["ids"] == (None if row["text"] is None else library.encode(row["text"]))
        assert row["back"] == row["fingerprint"] == row["text"]


def test_unigram_model_takes_the_best_total():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.0, "ab": -3.5, "▁a": -2.5, "▁ab": -6.0}
    ids = {p: i for i, p in enumerate(scores)}
    encoder = piece_codec.WordEncoder(piece_codec.Vocabulary(scores, ids, [], 99, [], merges=False))
    assert dict(encoder.encode(["▁ab", "▁abz"])) == {"▁ab": [ids["▁a"], ids["b"]], "▁abz": [ids["▁a"], ids["b"], 99]}


def test_token_counts_equal_the_library(spark, docs, texts, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = dict(docs.select("doc_id", token_counts.count_tokens(spark, F.col("text"), model)).collect())
    assert found == {i: len(library.encode(t or "")) for i, t in texts.items()}


def counts(text):
    found = re.findall("[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
    times = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    return len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_outliers(spark, docs, texts):
    usual = [(100 + i, words(120, i), "en", "web") for i in range(150)]
    strange = [(900 + i, words(120, i).replace(" ", "*** "), "en", "web") for i in range(5)]
    again = [(990, "a b c d " * 30, None, None)]
    rows = docs.drop("fingerprint").unionByName(spark.createDataFrame([*usual, *strange, *again], "doc_id long, text string, lang string, source string"))
    found = {r["doc_id"]: r for r in quality_rules.judged(rows, min_group=50).collect()}
    for i, text in texts.items():
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts(text)
    assert all(found[i]["kept"] for i, *_ in usual)
    assert not any(found[i]["kept"] or found[i]["base_failed"] for i, *_ in strange)
    assert found[990]["base_failed"] and not found[990]["kept"]


def test_benchmark_items_are_found_inside_long_texts(spark):
    item, other = words(40, 1), words(12, 2)
    changed = item.split()
    changed[2] = "changed"
    rows = [(1, words(3000, 3) + " " + item.upper().replace(" ", ", ") + " " + words(3000, 4)), (2, " ".join(changed)), (3, item[:100]),
            (4, None), (5, ""), (6, words(500, 5)), (7, "short one"), (8, "a short one"), (None, item)]
    items = [(10, item), (11, other), (12, None), (13, ""), (14, "Short one!"), (15, item)]
    found = decontamination.contained_items(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 10), (1, 15), (2, 10), (2, 15), (7, 14)}


def simhash_of(text):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall("[^\x20\x09-\x0D]+", found)
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(docs, texts):
    prints = {i: simhash_of(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_links_keep_chains_in_long_posting_lists(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    chain = [(((1 << i) - 1) << 20, i) for i in range(0, 40, 4)] + [((0xFFF << 50) | i, 100 + i) for i in range(60)]
    rows = spark.createDataFrame(chain, "fingerprint long, node long")
    found = {r["node"]: r["component"] for r in simhash.components(simhash.links(rows, 4)).collect()}
    assert {found.get(n, n) for _, n in chain[:10]} == {0} and {found[n] for _, n in chain[10:] if n > 100} == {100}


@pytest.mark.parametrize("matches", range(1, 9))
def test_every_set_of_equal_positions_has_a_group(matches):
    groups = simhash.position_groups(matches)
    assert all(any(set(g) <= set(s) for g in groups) for s in combinations(range(8), matches))


def cut(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(rows.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if data[p:p + length] in seen:
                gone[p:p + length] = b"\1" * length
            seen.add(data[p:p + length])
        left = bytes(b for b, g in zip(data, gone) if not g)
        out[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()
    return out


def test_repeated_passages_equal_a_search_of_all_strings(spark, docs, texts):
    rng = random.Random(7)
    parts = ["".join(rng.choices("ab é", k=k)) for k in (60, 99, 100, 101, 250, 400)]
    rows = texts | {100 + i: "".join(rng.choices(parts, k=3))[rng.randint(0, 50):] for i in range(40)} | {200: "ab" * 300}
    frame = spark.createDataFrame([*rows.items(), (100, rows[100])], "doc_id long, text string").repartition(4)
    found = repeated_text.without_repeats(frame).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert len(found) == len(rows) + 1 and {r[0]: tuple(r[1:]) for r in found} == cut(rows)


def test_passages_beyond_a_megabyte_are_found(spark):
    """Made-up long texts that repeat passages around and beyond the first 2**20 bytes."""
    noise = random.Random(3).randbytes(600_000).hex()
    passage, other = words(60, 5), words(50, 6)
    edge = 2**20 - 150
    rows = {1: noise[:edge] + passage + noise[edge:] + other, 2: "start " + passage + " between " + other, 3: "x" * 3 + noise[edge - 400:edge + 900], 4: noise[::-1][:edge] + "ab" * 300}
    found = repeated_text.without_repeats(spark.createDataFrame([*rows.items()], "doc_id long, text string"))
    found = found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == cut(rows)


def test_a_line_in_every_text_is_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(repeated_text, "ANCHOR_STRINGS", 500, raising=False)
    line, passages = words(20, 1)[:80], [words(30, k) for k in range(2, 5)]
    rows = {i: f"{words(12, 100 + i)} {passages[i % 3] if i % 4 == 0 else ''}{line}{words(12, 1000 + i % 350)}" for i in range(600)}
    frame = spark.createDataFrame([*rows.items(), (8, rows[8])], "doc_id long, text string").repartition(3)
    sizes = repeated_text._regions(frame, 100).groupBy("anchor").count()
    assert sizes.agg(F.max("count")).first()[0] <= 3 * 65
    found = repeated_text.without_repeats(frame).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert len(found) == len(rows) + 1 and {r[0]: tuple(r[1:]) for r in found} == cut(rows)


@pytest.mark.parametrize("shards", [1, 4])
def test_shards_are_even_whole_and_gapless(spark, docs, shards):
    rows = [(i, words(5 + i % 40, i % 900)) for i in range(2000)] + [(5000 + i, words(60, -1)) for i in range(400)]
    found = sharding.sharded(spark.createDataFrame(rows, "doc_id long, text string"), shards).toPandas()
    assert len(found) == len(rows) and found.groupby("text")["shard"].nunique().max() == 1
    for _, part in found.groupby("shard"):
        assert sorted(part["slot"]) == list(range(len(part)))
    assert found.groupby("shard")["size"].sum().max() <= found["size"].sum() / shards + found.groupby("text")["size"].sum().max()
    assert sharding.sharded(docs, shards).count() == docs.count()


def test_languages_of_held_out_texts(spark):
    docs = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    own = spark.createDataFrame([(-1, None, None, None, None), (-2, "12 ½ !", "en", None, None)], docs.schema)
    found = docs.where(held_out).unionByName(own).select("doc_id", "lang", language_id.identify(spark, F.col("text"), model).alias("p")).collect()
    known = [r for r in found if r["doc_id"] >= 0]
    assert sum(r["lang"] == r["p"]["lang"] for r in known) > 0.98 * len(known) and sum(r["p"]["accepted"] for r in known) > 0.99 * len(known)
    assert all(r["p"]["lang"] == "und" and not r["p"]["accepted"] and r["p"]["score"] == 0 for r in found if r["doc_id"] < 0)


@pytest.mark.parametrize("unknown", ["es", "en"])
def test_a_language_that_was_not_learned_is_rejected(spark, unknown):
    docs = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01", "documents").where("text is not null")
    # Made-up keys, labelled as each language: a few odd texts must not lift its limit.
    odd = [(-i, hashlib.sha256(b"%d" % i).hexdigest() * 3, x) for i in range(1, 4) for x in {"de", "en", "es", "fr"} - {unknown}]
    learned = docs.where(F.col("lang") != unknown).select("doc_id", "text", "lang")
    model = language_id.fit(learned.unionByName(spark.createDataFrame(odd, "doc_id long, text string, lang string")))
    found = docs.select("lang", language_id.identify(spark, F.col("text"), model)["accepted"].alias("accepted")).toPandas()
    share = found.groupby(found["lang"] == unknown)["accepted"].mean()
    assert share[True] < 0.02 and share[False] > 0.99


def test_empty_tables_give_empty_results(spark, docs, model):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id long, text string")
    learned = language_id.fit(none)
    results = [
        quality_rules.judged(none), decontamination.contained_items(none, items), simhash.near_duplicates(none),
        repeated_text.without_repeats(none), sharding.sharded(none), piece_codec.encode(none, model),
        none.select(token_counts.count_tokens(spark, F.col("text"), model)), none.select(language_id.identify(spark, F.col("text"), learned))]
    assert all(r.isEmpty() for r in results)
