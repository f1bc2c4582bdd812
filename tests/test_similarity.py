"""Products with nearly equal descriptions, and customers estimated from summaries."""

import random

import pytest

from starmart.operators.similarity import similar_products
from starmart.plans import analytics, analytics_sql
from tests.compare import assert_same_rows, data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_similar_products_match_all_pairs(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(analytics.similar_products(spark, folder), analytics_sql.SIMILAR_PRODUCTS_SQL, folder)


@pytest.mark.parametrize("threshold", [0.3, 0.56, 0.75, 1.0])
def test_similar_sets_equal_a_plain_loop(spark, threshold):
    # Made-up products with few words, so that many sets are equal or differ by one word.
    rng = random.Random(3)
    rows = [(f"p{i}", " ".join(rng.choices(["Red", "red", "", "BOX", "of", "tin", "é\n", "jar"], k=rng.randint(0, 7)))) for i in range(150)]
    rows += [(None, "red box"), ("none", None), ("P1", rows[1][1])]
    words = {code: {w for w in text.lower().split(" ") if w} for code, text in rows if code and text}
    expected = {}
    for a in words:
        for b in words:
            if a < b and words[a] and words[b]:
                similarity = len(words[a] & words[b]) / len(words[a] | words[b])
                if similarity >= threshold:
                    expected[a, b] = similarity
    found = similar_products(spark.createDataFrame(rows, "ProductID string, Description string"), threshold).collect()
    assert len(found) == len(expected) and {(r["code_a"], r["code_b"]): r["similarity"] for r in found} == expected


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_customers_at_every_level_are_within_five_percent(spark, workdir, scale):
    folder = data_dir(scale)
    found = analytics.approx_customers_by_level(spark, folder, f"{workdir}/summaries")
    assert_same_rows(found, analytics_sql.CUSTOMERS_BY_LEVEL_SQL, folder, rel=0.05)
