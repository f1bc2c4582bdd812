"""Token files and token alignment against plain versions that use the tokenizers' own libraries."""

import os
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from starmart.llm import alignment, byte_level, token_files, wavelet, word_paths
from starmart.llm.piece_codec import WordEncoder
from starmart.llm.pieces import Vocabulary, marked_words, read_model
from starmart.llm.remembered import Remembered
from starmart.llm.tables import written
from starmart.sources.tables import read_table

# Made-up texts with unusual spaces, marks, letters and strings that look like special tokens.
ODD = [
    None, "", " ", "  a  b ", "x", "a" * 5000, "☃ é\n\tß  漢字\x00", "\x1c one\x85two　three  fOUr's 12'll <|endoftext|>b <s> </s>",
    "İ ΑΣ Σ é ́x", "\n\n", "\n \n  foo", "a▁b c", "foo \n  bar   ", "\t x   y  z", "漢字" * 3000]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    known = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "documents").select("doc_id", "text")
    odd = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    return known.unionByName(odd).selectExpr("*", "'clash' AS ids", "'clash' AS pairs").repartition(4).persist()


@pytest.mark.parametrize("block", [64, 1 << 15])
@pytest.mark.parametrize("length, values", [(0, 5), (1, 1), (8, 3), (1000, 50), (5000, 70000)])
def test_wavelet_matrix_equals_the_array(monkeypatch, block, length, values):
    monkeypatch.setattr(wavelet, "BLOCK", block)
    given = np.random.default_rng(length).integers(0, values, length)
    found = wavelet.WaveletMatrix(b"..." + wavelet.packed(given), 3)
    assert (found.all_values() == given).all() and (found.values(np.arange(length)) == given).all()
    for value in {0, 1, values - 1, values, 99999, *given[:5].tolist()}:
        for start, end in ((0, length), (length // 3, length // 2)):
            places = np.flatnonzero(given[start:end] == value) + start
            assert found.find(value, start, end).tolist() == places.tolist() and found.count(value, start, end) == len(places)


def test_token_files_hold_the_library_ids_in_order(spark, docs, workdir):
    text = token_files.read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    library = Tokenizer.from_str(text)
    token_files.write_token_files(docs, workdir, text, end=2, file_ids=5000)
    assert len([f for f in os.listdir(workdir) if f.endswith(".tokens")]) > 8
    found = {r["doc_id"]: (r["start"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_documents(spark, workdir).collect()}
    before, places = 0, []
    for row in sorted(docs.collect(), key=lambda r: r["doc_id"]):
        ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert found.pop(row["doc_id"]) == (before, ids)
        before += len(ids)
        places += [(row["doc_id"], i) for i, x in enumerate(ids) if x == 539]
    assert not found and places
    assert sorted(map(tuple, token_files.find_token(spark, workdir, 539).collect())) == places


def test_repeated_and_missing_ids_keep_all_rows(spark, workdir):
    text = token_files.read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    rows = [(None, "none"), (3, "x y"), (3, "x y"), (3, "z"), (None, None)] * 20
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), workdir, text, end=2, file_ids=20)
    found = sorted(token_files.read_documents(spark, workdir).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None] * 40 + [3] * 60
    assert [r["start"] for r in found] == np.cumsum([0, *(len(r["ids"]) // 4 for r in found)])[:-1].tolist()


def groups_of(text, first, second):
    """The groups by walking both lists of tokens side by side."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    pieces = [second.id_to_piece(i) for i in b]
    sizes_a = [len(byte_level.bytes_of(first.id_to_token(i))) for i in a]
    spelled = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in pieces]
    if b"".join(spelled) != (" " + text).encode():
        return []
    groups, i, end_b = [([], [])], 0, 0
    end_a = 0
    for j, piece in zip(b, spelled):
        end_b += len(piece)
        groups[-1][1].append(j)
        while end_a < end_b:
            end_a += sizes_a[i]
            groups[-1][0].append(a[i])
            i += 1
            if end_a > end_b:
                break
        if end_a == end_b:
            groups.append(([], []))
    return groups[:-1]


@pytest.mark.parametrize("block", [4_000_000, 3000])
def test_alignment_equals_a_walk_over_both_lists(spark, docs, monkeypatch, block):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", block)
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    first, second = Tokenizer.from_str(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=model)
    first.encode_special_tokens = True
    expected = {r["doc_id"]: groups_of(r["text"], first, second) for r in docs.collect()}
    links = {i: [(x, y) for a, b in groups for x in a for y in b] for i, groups in expected.items()}
    number = Counter(pair for found in links.values() for pair in set(found))
    most = defaultdict(int)
    for (a, _), n in number.items():
        most[a] = max(most[a], n)
    found = alignment.with_link_counts(written(alignment.aligned(docs, tokenizer, model), "aligned")).collect()
    assert len(found) == len(expected)
    for row in found:
        groups, own = expected[row["doc_id"]], links[row["doc_id"]]
        assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (row["n_a"], row["n_b"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert (row["n_groups"], row["n_links"]) == (len(groups), len(own))
        assert (row["n_best"], row["count_sum"]) == (sum(number[p] == most[p[0]] for p in own), sum(number[p] for p in own))


def test_empty_tables(spark, docs, workdir):
    text = token_files.read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    token_files.write_token_files(docs.where("false"), workdir, text, end=2)
    assert token_files.read_documents(spark, workdir).isEmpty() and token_files.find_token(spark, workdir, 5).isEmpty()
    model = read_model(tokenizer_file("piece_bpe_32k.model"))
    assert alignment.with_link_counts(written(alignment.aligned(docs.where("false"), tokenizer, model), "none")).isEmpty()


def test_memory_is_bounded_by_bytes():
    memory = Remembered(lambda words: [w * 2 for w in words], len, limit=10_000)
    for i in range(50):
        known = memory.of([[f"{i}" + "a" * 3000, "b"]])
        assert known["b"] == "bb" and sum(map(len, known)) <= 20_000


@pytest.mark.parametrize("merges", [True, False])
def test_words_searched_together_get_the_ids_of_a_search_for_each(monkeypatch, merges):
    monkeypatch.setattr(word_paths, "REMEMBERED_PAIRS", 500)
    vocabulary = replace(Vocabulary.of(read_model(tokenizer_file("piece_bpe_32k.model"))), merges=merges)
    rng = np.random.default_rng(5)
    parts = [*rng.choice(list(vocabulary.scores), 300), *"aeé\n\t漢字ا🙂𐍈'.,0Ж"]
    words = sorted({w for _ in range(3000) for w in marked_words("".join(rng.choice(parts, rng.integers(1, 9))))})
    encoder = WordEncoder(vocabulary)
    each = dict(encoder.encode(words))
    for some in (words[::2], words[1::2], words):
        found = encoder.paths.encode(some)
        assert [np.frombuffer(ids, np.int32).tolist() for ids in found] == [each[w] for w in some]
    assert encoder.paths.encode(["", "▁" * 101]) == [None, None] and encoder.paths.encode([]) == []
