"""Streams that carry open lines from batch to batch, against plain loops over all lines at once."""

import datetime as dt
import random
from collections import defaultdict
from dataclasses import replace

import pytest

from starmart.operators.cleaning import dedup_groups, staged_lines, typed_groups
from starmart.streaming import carried, jobs

FIRST = dt.date(2011, 3, 1)


def made_up(spark):
    """Made-up lines of three customers over 90 days: late ones, ones of the year 2110, gaps of exactly
    seven and thirty days, and returns that arrive before their sale."""
    rng = random.Random(9)
    rows = []
    for i in range(700):
        day = rng.choice(range(0, 90, rng.choice([1, 7, 10])))
        landed = FIRST + dt.timedelta(day + rng.choice([0, 0, 0, 1, 2, 3, 40]))
        year = 2110 if rng.random() < 0.02 else 2011
        sold = FIRST.replace(year=year) + dt.timedelta(day)
        back = rng.random() < 0.3
        rows.append((landed, f"{'C' if back else ''}{rng.randrange(60)}", rng.choice(["A", "B", None]), str(rng.randint(1, 9) * (-1 if back else 1)),
                     f"{sold.month}/{sold.day}/{sold.year} {rng.choice(['9:00', '9:00', '17:30'])}", rng.choice(["1", "2.5"]), rng.choice(["1", "2", "3", None])))
    rows = [(i, landed, invoice, code, None, units, at, price, customer, None) for i, (landed, invoice, code, units, at, price, customer) in enumerate(sorted(rows, key=lambda r: r[0]))]
    return spark.createDataFrame(rows, jobs.INVOICE_LINES_SCHEMA)


def run(spark, job, lines, workdir):
    """Four arriving files, with a stop after each second one."""
    days = sorted({r[0] for r in lines.select("load_date").collect()})
    size = -(-len(days) // 4)
    for number, at in enumerate(range(0, len(days), size)):
        lines.where(lines.load_date.isin(days[at:at + size])).coalesce(1).write.mode("append").parquet(f"{workdir}/in")
        if number % 2:
            carried.run_carried(job, jobs.arriving_files(spark, f"{workdir}/in", jobs.INVOICE_LINES_SCHEMA), f"{workdir}/out", f"{workdir}/ckpt")
    return carried.read_carried(job, spark, f"{workdir}/out").collect()


@pytest.fixture()
def kept(spark):
    """All lines that count, in order of sale."""
    typed = typed_groups(dedup_groups(staged_lines(made_up(spark)))).collect()
    on_time = [r for r in typed if r["customer_id"] and (r["load_date"] - r["invoice_date"].date()).days <= 2]
    return sorted(on_time, key=lambda r: (r["invoice_date"], r["line_id"]))


def test_sessions_equal_a_plain_loop(spark, workdir, kept):
    found = defaultdict(list)
    for r in (r for r in kept if r["ok_measures"]):
        own = found[r["customer_id"]]
        if not own or r["invoice_date"] - own[-1][-1]["invoice_date"] > dt.timedelta(days=7):
            own.append([])
        own[-1].append(r)
    expected = {(c, s[0]["invoice_date"], s[-1]["invoice_date"], len({r["invoice"] for r in s}), len(s), sum(r["quantity"] * r["price"] for r in s))
                for c, own in found.items() for s in own}
    rows = run(spark, carried.CUSTOMER_SESSIONS, made_up(spark), workdir)
    names = ("customer_id", "session_start", "session_end", "invoices", "lines", "revenue")
    assert len(rows) == len(expected) and {tuple(r[n] for n in names) for r in rows} == expected
    # Sessions of 2011 have left what is carried; mistyped years stay, as their day is still to come.
    assert {r["customer_id"] for r in spark.read.parquet(f"{workdir}/out/finished").collect()} == set(found)


def test_returns_equal_a_plain_loop(spark, workdir, kept):
    expected = {}
    for r in kept:
        if not r["ok_measures"] and r["invoice"].startswith("C"):
            sold = sum(s["quantity"] for s in kept if s["ok_measures"] and s["customer_id"] == r["customer_id"] and r["stock_code"] is not None
                       and s["stock_code"] == r["stock_code"] and dt.timedelta(0) <= r["invoice_date"] - s["invoice_date"] <= dt.timedelta(days=30))
            expected[r["line_id"]] = (-r["quantity"], sold, sold >= -r["quantity"])
    rows = run(spark, carried.UNEXPLAINED_RETURNS, made_up(spark), workdir)
    assert len(rows) == len(expected) and {r["line_id"]: tuple(r)[1:] for r in rows} == expected
    assert spark.read.parquet(f"{workdir}/out/finished").count() > 0


def test_each_delivery_is_cleaned_once(spark, workdir):
    stored = []

    def merged(rows, horizon):
        stored.append("InMemoryRelation" in rows._jdf.queryExecution().withCachedData().toString())
        return carried.in_sessions(rows, horizon)

    run(spark, replace(carried.CUSTOMER_SESSIONS, merged=merged), made_up(spark), workdir)
    assert len(stored) == 4 and all(stored)
