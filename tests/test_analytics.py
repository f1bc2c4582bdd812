import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.functions.measures import line_total
from starmart.operators import analytics
from starmart.operators.cleaning import dedup_groups, silver_invoices, staged_lines, typed_groups
from starmart.operators.segments import FEATURES, kmeans_segments, rfm_features
from starmart.plans import analytics as jobs
from starmart.plans import analytics_sql
from starmart.sources.tables import invoice_lines
from tests.compare import assert_same_rows, data_dir

SQL_CASES = [
    "customer_rfm", "cohort_retention", "new_customers_by_month", "daily_revenue_running_total",
    "top_products_per_country", "returns_by_product", "product_attribute_drift", "customer_country_changes",
    "customer_history_scd2", "basket_pair_counts",
]


@pytest.mark.parametrize("name", SQL_CASES)
def test_analytics_match_sql(spark, name):
    folder = data_dir("odd")
    assert_same_rows(getattr(jobs, name)(spark, folder), getattr(analytics_sql, name.upper() + "_SQL"), folder)


@pytest.fixture(scope="module")
def silver(spark):
    return silver_invoices(invoice_lines(spark, data_dir("sf0.01"))).persist()


def test_approx_distinct_customers_within_tolerance(silver):
    exact = {r["month"]: r["n"] for r in analytics.named_in_range(silver).groupBy(
        F.trunc(F.to_date("invoice_date"), "month").alias("month")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    approx = {r["month"]: r["approx_customers"] for r in analytics.approx_distinct_customers_by_month(silver).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_quantiles_within_rank_tolerance(silver):
    values = {}
    for r in silver.where(F.col("country").isNotNull()).select("country", line_total().alias("v")).collect():
        values.setdefault(r["country"], []).append(r["v"])
    for r in analytics.approx_line_total_quantiles(silver).collect():
        vals = sorted(values[r["country"]])
        n = len(vals)
        assert r["lines"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_approx_top_products_meet_guarantees(silver):
    counts = Counter(r["stock_code"] for r in silver.select("stock_code").collect())
    n = sum(counts.values())
    got = {r["stock_code"]: r["approx_lines"] for r in analytics.approx_top_products(silver).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.005 * n:
            assert code not in got
    assert all(abs(got[code] - counts[code]) <= 0.005 * n for code in got)


def test_frequent_itemsets_match_brute_force(spark):
    import datetime as dt
    import random
    rnd = random.Random(11)
    products = [f"P{i}" for i in range(8)] + ["p0"]
    rows, line = [], 0
    for b in range(40):
        for code in rnd.sample(products, rnd.randint(1, 6)):
            for _ in range(rnd.randint(1, 2)):
                line += 1
                rows.append((line, dt.date(2010, 1, 1), f"{1000 + b}", code, 1.0, 1.0))
    # Made-up silver lines: 40 invoices over nine product codes.
    silver = spark.createDataFrame(
        rows, "line_id long, load_date date, invoice string, stock_code string, quantity double, price double")
    baskets = {}
    for _, _, inv, code, _, _ in rows:
        baskets.setdefault(inv, set()).add(code)
    n = len(baskets)
    expected = {}
    for size in range(1, len(products) + 1):
        for combo in itertools.combinations(products, size):
            c = sum(1 for b in baskets.values() if set(combo) <= b)
            if c / n >= 0.2:
                expected[frozenset(combo)] = c
    got = {frozenset(r["items"]): (r["invoices"], r["size"], r["items"]) for r in
           analytics.frequent_itemsets(silver, min_support=0.2).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    assert all(v[1] == len(k) and v[2] == sorted(k, key=lambda s: s.encode()) for k, v in got.items())


def test_kmeans_segments_are_converged(spark):
    silver = silver_invoices(invoice_lines(spark, data_dir("sf0.01")))
    features = rfm_features(analytics.customer_rfm(silver))
    seg = kmeans_segments(features)
    rows = seg.join(features, "customer_id").collect()
    assert len(rows) == features.count()
    members = {}
    for r in rows:
        members.setdefault(r["segment"], []).append([r[f] for f in FEATURES])
    assert sorted(members) == [0, 1, 2, 3]
    centroids = {s: [sum(col) / len(col) for col in zip(*pts)] for s, pts in members.items()}
    for r in rows:
        point = [r[f] for f in FEATURES]
        dists = {s: math.dist(point, c) for s, c in centroids.items()}
        best = min(dists.values())
        assert dists[r["segment"]] <= best + 1e-9
        assert abs(r["distance"] - dists[r["segment"]]) <= 1e-9


def test_cancellations_link_to_latest_earlier_purchase(spark):
    typed = typed_groups(dedup_groups(staged_lines(invoice_lines(spark, data_dir("sf0.01")))))
    got = {r["cancel_line_id"]: r["purchase_line_id"] for r in
           __import__("starmart.operators.segments", fromlist=["x"]).cancellation_matches(typed).collect()}
    rows = typed.where(F.col("customer_id").isNotNull()).collect()
    purchases = {}
    for r in rows:
        if r["ok_measures"]:
            purchases.setdefault((r["customer_id"], r["stock_code"]), []).append((r["invoice_date"], r["line_id"]))
    expected = {}
    for r in rows:
        if r["invoice"] is not None and r["invoice"].startswith("C") and r["quantity"] is not None and r["quantity"] < 0:
            earlier = [p for p in purchases.get((r["customer_id"], r["stock_code"]), []) if p[0] <= r["invoice_date"]]
            expected[r["line_id"]] = max(earlier)[1] if earlier else None
    assert got == expected
