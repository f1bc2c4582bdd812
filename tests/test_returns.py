"""Returned units against a plain first-in-first-out loop."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from starmart.operators.cleaning import dedup_groups, staged_lines, typed_groups
from starmart.operators.returns import allocated_returns, net_sales
from starmart.sources.tables import invoice_lines
from tests.compare import data_dir

SCHEMA = "line_id long, invoice string, customer_id string, stock_code string, quantity double, price double, invoice_date timestamp_ntz, ok_measures boolean"


def made_up(spark):
    """Made-up lines of few customers and products, with ties in time, fractions and a large order."""
    rng = random.Random(5)
    rows = []
    for i in range(900):
        back = rng.random() < 0.4
        units = rng.choice([1.0, 2.0, 2.5, 7.0, 40.0, 5000.0 if i % 50 == 0 else 3.0])
        at = dt.datetime(2011, 1, 1) + dt.timedelta(minutes=20 * rng.randrange(400))
        rows.append((i, "C1" if back else "1", rng.choice(["1", "2", None]), rng.choice(["A", "B", None]), -units if back else units, rng.choice([1.0, 2.5]), at, not back))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("scale", ["made up", "sf0.001"])
def test_returns_equal_a_plain_loop(spark, workdir, scale):
    typed = made_up(spark) if scale == "made up" else typed_groups(dedup_groups(staged_lines(invoice_lines(spark, data_dir(scale)))))
    typed = typed.persist()
    open_sales, taken, unallocated, lines = defaultdict(list), defaultdict(float), {}, {}
    for r in sorted(typed.collect(), key=lambda r: (r["invoice_date"], r["line_id"])):
        known = r["customer_id"] is not None and r["stock_code"] is not None
        if r["ok_measures"]:
            lines[r["line_id"]] = r
            if known:
                open_sales[r["customer_id"], r["stock_code"]].append([r["line_id"], r["quantity"]])
        elif known and r["invoice"].startswith("C") and (r["quantity"] or 0) < 0 and (r["price"] or 0) > 0:
            left = -r["quantity"]
            for sale in open_sales[r["customer_id"], r["stock_code"]]:
                units = min(left, sale[1])
                if units:
                    taken[sale[0], r["line_id"]] += units
                    sale[1] -= units
                    left -= units
            unallocated[r["line_id"]] = left
    found = allocated_returns(typed, workdir)
    assert {(r["sale_line_id"], r["return_line_id"]): r["units"] for r in found.taken.collect()} == taken
    assert {r["line_id"]: r["unallocated"] for r in found.returns.collect()} == unallocated
    back = defaultdict(float)
    for (sale, _), units in taken.items():
        back[sale] += units
    result = {r["line_id"]: tuple(r)[1:] for r in net_sales(typed.where("ok_measures"), found.taken).collect()}
    assert result == {i: (back[i], r["quantity"] - back[i], (r["quantity"] - back[i]) * r["price"]) for i, r in lines.items()}


def test_only_products_that_a_customer_returned_are_put_in_order(spark, workdir):
    at = dt.datetime(2011, 1, 1)
    rows = [(1, "1", "1", "A", 3.0, 1.0, at, True), (2, "C1", "1", "A", -1.0, 1.0, at, False), (3, "1", "1", "B", 3.0, 1.0, at, True), (4, "1", "2", "A", 3.0, 1.0, at, True)]
    taken = allocated_returns(spark.createDataFrame(rows, SCHEMA), workdir).taken
    assert [tuple(r) for r in taken.collect()] == [(1, 2, 1.0)]
    assert {r["line_id"] for r in spark.read.parquet(f"{workdir}/totals").collect()} == {1, 2}
