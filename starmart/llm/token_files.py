"""Token ids of a corpus in binary files that can be searched.

Texts are encoded where they lie, ids are exchanged by ranges of document ids, and each
range is written as files of about equal numbers of ids. A file is one wavelet
matrix behind a table of its documents. It gives single ids, counts of an id and its places
without being read whole. Names of files tell their order and their number of
ids, so a document's place in the whole corpus follows from a list of names.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import byte_level
from starmart.llm.remembered import Remembered, parts
from starmart.llm.tables import written
from starmart.llm.wavelet import WaveletMatrix, packed

#: Ids after which a file ends with the current document.
FILE_IDS = 1 << 22
_SUFFIX = ".tokens"
_HEAD = struct.Struct("<8sQ")  # magic, documents
_MAGIC = b"TOKENS01"
#: Latin letters between marks that begin no contraction and are in no special token's string.
_SIMPLE = re.compile(r"([.,;:!?()\"-]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?()\"-]*)").fullmatch


def read_tokenizer(path: str) -> str:
    """The text of a ``tokenizers`` file, checked for what ``encoded`` relies on."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    ids = lambda value: Tokenizer.from_str(text).encode(value, add_special_tokens=False).ids
    if ids("one, two\n 3") != ids("one,") + ids("two") + ids("3"):
        raise ValueError(f"{path}: only tokenizers that drop white space are supported")
    return text


def id_type(tokenizer: str, end: int) -> str:
    """The smallest little-endian number that holds all ids."""
    return "<u2" if max(Tokenizer.from_str(tokenizer).get_vocab_size() - 1, end) < 1 << 16 else "<u4"


@lru_cache(maxsize=2)
def word_ids(tokenizer: str, kind: str) -> Remembered[bytes]:
    """The ids of words as numbers of type ``kind``, remembered in each Python process.

    Most words are Latin letters, perhaps between punctuation marks. They need no normalising, so
    the library's model merges them directly, unless a trial shows that the tokenizer splits them otherwise."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
    library = Tokenizer.from_str(tokenizer)
    code = {"<u2": "H", "<u4": "I"}[kind]
    whole = lambda words: [e.ids for e in library.encode_batch_fast(words, add_special_tokens=False)]
    merge = lru_cache(maxsize=1000)(lambda text: [t.id for t in library.model.tokenize(text)])
    characters = {ord(c): byte_level.written(c.lower()) for c in map(chr, range(0x21, 0x100))}

    def direct(match: re.Match) -> list[int]:
        before, letters, after = match.groups()
        ids = [t.id for t in library.model.tokenize(letters.translate(characters))]
        return [*(merge(before) if before else ()), *ids, *(merge(after) if after else ())]

    trial = ["Word", "été,", "(Über)", "x?!"]
    simple = _SIMPLE if [direct(_SIMPLE(w)) for w in trial] == whole(trial) else lambda word: None

    def make(words: list[str]) -> list[bytes]:
        found = list(map(simple, words))
        others = iter(whole([w for w, match in zip(words, found) if not match]))
        ids = (direct(match) if match else next(others) for match in found)
        return [struct.pack(f"<{len(i)}{code}", *i) for i in ids]

    return Remembered(make, len)


def encoded(docs: DataFrame, tokenizer: str, end: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of each whole text: numbers of the type that ``id_type`` gives, ``end`` last.

    A null text counts as empty. A special token's string in a text becomes that token,
    as in the library."""
    kind = id_type(tokenizer, end)
    shared, last = docs.sparkSession.sparkContext.broadcast(tokenizer), np.array([end], kind).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory = word_ids(shared.value, kind)
        for batch in batches:
            for part in parts(batch, 1):
                texts = [(t or "").replace("\n", " ").split(" ") for t in part.column(1).to_pylist()]
                known = memory.of(texts)
                ids = [b"".join([*map(known.__getitem__, words), last]) for words in texts]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(run, "doc_id long, ids binary")


def file_content(doc_ids: pa.Array, ids: list[bytes], kind: str) -> bytes:
    """The content of a file: its documents' ids, whether each is present and its number of
    tokens, then all tokens."""
    known = np.asarray(doc_ids.is_valid(), np.uint8)
    table = [doc_ids.fill_null(0).to_numpy().astype("<i8"), np.array([len(i) // int(kind[-1]) for i in ids], "<i8"), known]
    return b"".join([_HEAD.pack(_MAGIC, len(ids)), *(t.tobytes() for t in table), packed(np.frombuffer(b"".join(ids), kind))])


class TokenFile:
    """A file's documents (``doc_ids``, ``counts``) and their tokens, a searchable sequence."""

    def __init__(self, content: bytes):
        magic, size = _HEAD.unpack_from(content)
        if magic != _MAGIC:
            raise ValueError("not a token file")
        at = _HEAD.size
        known = np.frombuffer(content, np.uint8, size, at + 16 * size).astype(bool)
        self.doc_ids = pa.array(np.frombuffer(content, "<i8", size, at), mask=~known)
        self.counts = np.frombuffer(content, "<i8", size, at + 8 * size)
        self.ends = np.cumsum(self.counts)
        self.tokens = WaveletMatrix(content, at + 17 * size)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path) if re.match(r"\w+:", path) else f"file://{os.path.abspath(path)}")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int, id: str = "doc_id", text: str = "text", file_ids: int = FILE_IDS) -> None:
    """Write the tokens of all documents below ``path``, a folder that all machines share, in ascending
    order of their ids (null first, repeated ids in an order of their own).

    A task that runs again writes the same files again, each under a passing name until it is whole."""
    kind = id_type(tokenizer, end)
    stored = written(encoded(docs, tokenizer, end, id, text), "encoded")
    _store(path)[0].create_dir(_store(path)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = _store(path)
        number, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        rows: list[pa.RecordBatch] = []
        held = written_files = 0

        def flush() -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            name = f"{folder}/{number:08d}-{written_files:06d}-{held}{_SUFFIX}"
            with store.open_output_stream(f"{name}.{attempt}") as out:
                out.write(file_content(table.column(0).chunk(0), table.column(1).to_pylist(), kind))
            store.move(f"{name}.{attempt}", name)
            return pa.RecordBatch.from_pydict({"file": [name], "ids": [held]})

        for batch in batches:
            upto, start = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64) // int(kind[-1])), 0
            while start < len(upto):
                before = int(upto[start - 1]) if start else 0
                stop = min(len(upto), int(np.searchsorted(upto, before + file_ids - held)) + 1)
                rows.append(batch.slice(start, stop - start))
                held, start = held + int(upto[stop - 1]) - before, stop
                if held >= file_ids:
                    yield flush()
                    rows, held, written_files = [], 0, written_files + 1
        if rows:
            yield flush()

    # Rows that share an id are told apart by their ids' hash and their place, so none is too many for a task.
    order = ["doc_id", "_hash", "_row"]
    placed = stored.select("doc_id", "ids", F.xxhash64("ids").alias("_hash"), F.monotonically_increasing_id().alias("_row"))
    files = placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids").mapInArrow(run, "file string, ids long")
    files.write.format("noop").mode("overwrite").save()


def _files(spark: SparkSession, path: str) -> tuple[DataFrame, dict[str, int]]:
    """The files below ``path`` with their content, and how many ids come before each."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{_SUFFIX}").load(path)
    before, starts = 0, {}
    for name in sorted(r["path"].rsplit("/", 1)[-1] for r in files.select("path").collect()):
        starts[name] = before
        before += int(name.removesuffix(_SUFFIX).rsplit("-", 1)[-1])
    return files.select("path", "content"), starts


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files below ``path``: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (little-endian 32-bit numbers)."""
    files, starts = _files(spark, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                file = TokenFile(content.as_py())
                ends, ids = file.ends, file.tokens.all_values().astype("<u4")
                for at in range(0, len(ends), 1000):
                    own = slice(at, at + 1000)
                    first = ends[own] - file.counts[own]
                    found = [ids[a:b].tobytes() for a, b in zip(first.tolist(), ends[own].tolist())]
                    yield pa.RecordBatch.from_arrays([file.doc_ids[own], pa.array(first + starts[name.rsplit("/", 1)[-1]]), pa.array(found, pa.binary())], ["doc_id", "start", "ids"])

    return files.mapInArrow(run, "doc_id long, start long, ids binary")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where a token occurs: ``doc_id`` and ``position`` in its document, by searching the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(1):
                file = TokenFile(content.as_py())
                places = file.tokens.find(token)
                own = np.searchsorted(file.ends, places, "right")
                yield pa.RecordBatch.from_arrays([file.doc_ids.take(pa.array(own)), pa.array(places - (file.ends - file.counts)[own])], ["doc_id", "position"])

    return _files(spark, path)[0].mapInArrow(run, "doc_id long, position long")
