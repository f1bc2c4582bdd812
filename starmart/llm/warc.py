"""Web archives: writing pages as WARC records, reading them back, and indexing them.

Pages are written as text files of WARC records. A payload that another page has
too is stored once, and the other records refer to it. Reading gives captures
without payloads. Their index is built by an external merge: each archive's
captures are sorted where they are read, ranges of URL keys are exchanged, and each
range merges the sorted runs it receives with a loser tree.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import written
from starmart.session import scratch_path

_CRLF = "\r\n"
_CAPTURE = pa.schema([
    ("url_key", pa.string()), ("fetched_at", pa.string()), ("page_id", pa.int64()), ("url", pa.string()),
    ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to", pa.int64()), ("archive", pa.string()), ("position", pa.int64())])
_DDL = "url_key string, fetched_at string, page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, archive string, position long"


def base32_digest(payload: Column) -> Column:
    """The SHA-1 of a string or binary column in upper-case base 32."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id: str = "page_id", url: str = "url", html: str = "html",
                   fetched_at: str = "fetched_at", records: int = 4096) -> None:
    """Write one record per page below ``path``, at most ``records`` in a file.

    Ids are integers; rows that share one must be copies, and each gives a record. Of pages with equal payloads the one with the smallest
    id is the ``response`` and the others are ``revisit`` records of it. A null payload is
    empty; a null time is the start of 1970. Control characters and spaces in a URL
    are percent-encoded."""
    payload = F.coalesce(html, F.lit(""))
    # A time without zone that counts from 1970 in UTC, so the session's zone changes nothing.
    seconds = F.coalesce(F.unix_seconds(F.col(fetched_at).cast("timestamp")), F.lit(0))
    fetched = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    rows = pages.select(
        F.col(id).cast("long").alias("id"), payload.alias("payload"), base32_digest(payload).alias("digest"),
        F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "%20").alias("url"),
        F.date_format(fetched, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"))
    digests = written(rows.select("id", "digest"), "payload_digests")
    shared = digests.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = digests.join(shared.select("digest", "first"), "digest").where("id != first").select("id", F.col("first").alias("refers_to")).distinct()
    rows = rows.join(written(again, "revisits"), "id", "left")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "), F.octet_length("payload"), F.lit(_CRLF * 2))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    fields = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "id", F.lit(">")), F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length("block"))]
    record = F.concat(F.concat_ws(_CRLF, *fields), F.lit(_CRLF * 2), "block")
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _CRLF * 2).option("maxRecordsPerFile", records).text(path)


def url_key(url: str) -> str:
    """A URL as sort key: host parts from the right, then path and query, without scheme."""
    host, slash, rest = re.sub(r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?", "", url).partition("/")
    return ",".join(reversed(host.lower().removeprefix("www.").split("."))) + ")" + slash + rest


def _page(field: str | None) -> int | None:
    return int(field.removeprefix("<urn:page:").removesuffix(">")) if field else None


def records(archive: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each record; raises on a broken archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split(_CRLF)
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        start = end + 4
        stop = start + int(fields["Content-Length"])
        if archive[stop:stop + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} has a wrong length")
        yield at, fields, archive[start:stop]
        at = stop + 4


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives below ``path``, sorted within each archive by URL key,
    time and page. The digest of every stored payload is verified."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = []
                for at, fields, block in records(content.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"{name}: the payload at byte {at} is damaged")
                    url = fields["WARC-Target-URI"]
                    found.append((url_key(url), fields["WARC-Date"], _page(fields["WARC-Record-ID"]), url, fields["WARC-Type"], size, digest, _page(fields.get("WARC-Refers-To")), name, at))
                found.sort(key=lambda r: r[:3])
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(_CAPTURE)], schema=_CAPTURE)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "content").mapInArrow(run, _DDL)


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """The items of sorted runs in order, by a loser tree: each inner node keeps the run
    that lost there, so the next item costs one comparison per level."""
    heads = [run[0] if run else None for run in runs]
    places, k = [0] * len(runs), len(runs)

    def beats(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and (heads[a], a) < (heads[b], b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if k else 0
    while k and heads[best] is not None:
        yield heads[best]
        places[best] += 1
        heads[best] = runs[best][places[best]] if places[best] < len(runs[best]) else None
        node = (best + k) // 2
        while node:
            if beats(losers[node], best):
                losers[node], best = best, losers[node]
            node //= 2


def capture_histories(captures: DataFrame) -> DataFrame:
    """All captures ordered by URL key, time and page, across and within partitions.

    A range of keys arrives as sorted runs, one or more from each archive. Runs are
    found by where the order breaks, so the merge is right whatever the order of
    arrival. A URL with very many captures is divided by time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, _CAPTURE)
        runs: list[list[tuple]] = []
        for place, key in enumerate(zip(*(table.column(i).to_pylist() for i in range(3)))):
            if not runs or key < runs[-1][-1][:3]:
                runs.append([])
            runs[-1].append((*key, place))
        order = pa.array([r[3] for r in merged(runs)], pa.int64())
        yield from table.take(order).combine_chunks().to_batches()

    return captures.repartitionByRange("url_key", "fetched_at", "page_id").mapInArrow(run, _DDL)


def archived(pages: DataFrame, path: str | None = None, **columns: str) -> DataFrame:
    """Write ``pages`` as archives below ``path`` (by default in the run's shared folder), read
    them back and return their capture histories, one row per page."""
    spark = pages.sparkSession
    path = path or scratch_path(spark, "archives")
    write_archives(pages, path, **columns)
    return capture_histories(written(read_captures(spark, path), "captures"))
