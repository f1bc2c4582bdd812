import pytest
from pyspark.sql import functions as F

from starmart.plans import analytics, analytics_sql, gold_changes, gold_changes_sql
from starmart.sources import gold
from tests.compare import assert_same_rows, data_dir

JOBS = [
    (analytics.product_abc_classes, analytics_sql.PRODUCT_ABC_CLASSES_SQL),
    (gold_changes.fact_customer_versions, gold_changes_sql.FACT_CUSTOMER_VERSIONS_SQL),
    (gold_changes.product_snapshot_changes, gold_changes_sql.PRODUCT_SNAPSHOT_CHANGES_SQL),
    (gold_changes.merge_duplicate_customers, gold_changes_sql.MERGE_DUPLICATE_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, job, sql, scale):
    assert_same_rows(job(spark, data_dir(scale)), sql, data_dir(scale))


def test_merging_customers_again_changes_nothing(spark, workdir):
    gold_changes.merge_duplicate_customers(spark, data_dir("sf0.001"), workdir)
    before = {name: gold.read_table(spark, workdir, name).collect() for name in ("Dim_Customer", "Fact_Invoice")}
    again = gold_changes.merged_customers(spark, workdir)
    assert again.where("CustomerKey != surviving_key").isEmpty()
    for name, rows in before.items():
        assert sorted(map(repr, gold.read_table(spark, workdir, name).collect())) == sorted(map(repr, rows))
    orphans = gold.read_table(spark, workdir, "Fact_Invoice").join(gold.read_table(spark, workdir, "Dim_Customer"), "CustomerKey", "left_anti")
    assert orphans.isEmpty()


def test_sql_reports_equal_the_same_sums(spark, workdir):
    found = gold_changes.warehouse_sql_reports(spark, data_dir("sf0.001"), workdir)
    rows = found.collect()
    assert found.columns == ["report", "rank", "ProductID", "Description", "Year", "Month", "value"]
    fact = gold.read_table(spark, workdir, "Fact_Invoice")
    units = sorted((r[0] for r in fact.groupBy("ProductKey").agg(F.sum("Quantity").alias("n")).select("n").collect()), reverse=True)
    assert [r["value"] for r in sorted(rows, key=lambda r: r["rank"]) if r["report"] == "best_sellers"] == units[:10]
    dated = fact.join(gold.read_table(spark, workdir, "Dim_Date"), "DateKey").groupBy("Year", "Month").agg(F.sum(F.col("Quantity") * F.col("Price")).alias("value"))
    months = {(r["Year"], r["Month"]): r["value"] for r in dated.collect()}
    top = sorted(((v, k) for k, v in months.items()), key=lambda x: (-x[0], x[1]))[:3]
    assert [(r["Year"], r["Month"]) for r in sorted(rows, key=lambda r: r["rank"]) if r["report"] == "top_months"] == [k for _, k in top]
    assert [r["value"] for r in rows if r["report"] == "december_2009"] == pytest.approx([months[2009, 12]] if (2009, 12) in months else [])
