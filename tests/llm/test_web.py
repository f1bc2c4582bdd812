"""Web archives and domain lists against plain versions, on made-up pages."""

import base64
import datetime as dt
import hashlib
import heapq
import random

from starmart.llm import url_filters, warc


def test_pages_survive_an_archive(spark):
    at = dt.datetime(2024, 5, 1, 12)
    rows = [(5, "http://b.org/x y", "same", at), (2, "https://www.b.org/", "same", at), (3, None, None, None), (4, "http://a.org", "", at),
            (7, "http://a.org/é", "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", at), (8, "http://a.org", "x" * 70000, at - dt.timedelta(1))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp").repartition(3)
    found = {r["page_id"]: r for r in warc.archived(pages, records=2).collect()}
    assert len(found) == len(rows)
    for page, _, html, _ in rows:
        data = (html or "").encode()
        assert (found[page]["payload_bytes"], found[page]["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {p: r["refers_to"] for p, r in found.items() if r["record_type"] == "revisit"} == {5: 2, 4: 3}


def test_histories_are_in_order(spark):
    rng = random.Random(3)
    rows = [(i, f"http://{rng.choice('abc')}.org/{rng.randint(0, 9)}", str(i), dt.datetime(2024, 1, rng.randint(1, 28))) for i in range(300)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, fetched_at timestamp").repartition(5)
    found = [(r["url_key"], r["fetched_at"], r["page_id"]) for r in warc.archived(pages).collect()]
    assert len(found) == 300 and found == sorted(found)


def test_loser_tree_equals_a_heap_merge():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randint(0, 20), i, j) for j in range(rng.randint(0, 12))) for i in range(k)]
        assert list(warc.merged(runs)) == list(heapq.merge(*runs))


def test_no_pages(spark):
    assert warc.archived(spark.createDataFrame([], "page_id long, url string, html string, fetched_at timestamp")).isEmpty()


def test_lists_count_as_of_the_fetch_day(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    changes = [("Bad.org", "adult", day(10), True), ("bad.org", "adult", day(50), False), ("bad.org", "adult", day(400), True),
               ("x.bad.org", "malware", day(0), True), (None, "adult", day(0), True), ("once.org", "adult", day(5), False)]
    urls = ["http://u:p@X.bad.org:80/a", "https://bad.org", "http://notbad.org/bad.org", None, "no url", "http://once.org", "http://org/"]
    rows = [(i * 1000 + n, u, day(n) if n != 9 else None) for i, u in enumerate(urls) for n in (9, 10, 49, 50, 399, 400, 500)]
    rows.append(rows[0])
    found = url_filters.filtered(
        spark.createDataFrame(rows, "page_id long, url string, fetched_on date"),
        spark.createDataFrame(changes, "domain string, category string, changed_on date, listed boolean")).collect()
    assert len(found) == len(rows)
    for r in found:
        n, which = r["page_id"] % 1000, r["page_id"] // 1000
        listed = n in (10, 49, 400, 500)
        expected = [] if n == 9 or which > 1 else ["adult"] * listed + ["malware"] * (which == 0)
        assert (r["categories"] or []) == expected and r["blocked"] == bool(expected)
        assert r["matched_domain"] == (None if not expected else "x.bad.org" if which == 0 else "bad.org")


def test_long_hosts_and_addresses_match_like_others(spark):
    deep = ".".join(["label"] * 60) + ".bad.org"
    urls = [f"http://{deep}/", "http://[2001:DB8::1]:80/a", "http://[2001:db8::2]/", "http://bad.org.example/"]
    day = dt.date(2024, 1, 1)
    changes = [("bad.org", "adult", day, True), ("[2001:db8::1]", "malware", day, True)]
    found = url_filters.filtered(
        spark.createDataFrame([(i, u, day) for i, u in enumerate(urls)], "page_id long, url string, fetched_on date"),
        spark.createDataFrame(changes, "domain string, category string, changed_on date, listed boolean")).collect()
    assert {r["page_id"]: r["matched_domain"] for r in found} == {0: "bad.org", 1: "[2001:db8::1]", 2: None, 3: None}


def test_dates_are_utc_and_copies_give_one_record_each(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        pages = spark.sql("SELECT page_id, 'http://a.org' AS url, 'same' AS html, timestamp_seconds(0) AS fetched_at FROM VALUES 1L, 2L, 2L AS t(page_id)")
        found = warc.archived(pages).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted((r["page_id"], r["record_type"], r["fetched_at"]) for r in found) == [
        (1, "response", "1970-01-01T00:00:00Z"), (2, "revisit", "1970-01-01T00:00:00Z"), (2, "revisit", "1970-01-01T00:00:00Z")]
