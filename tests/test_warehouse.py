import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.errors import CheckFailedError
from starmart.operators import dimensions, facts
from starmart.plans import warehouse
from starmart.plans.warehouse import Warehouse
from tests.compare import data_dir


SILVER = "line_id long, invoice_date timestamp_ntz, customer_id string, stock_code string, quantity double, price double"


@pytest.fixture()
def small_dims(spark):
    """A week of calendar behind the unknown day, two customers and the null member, two products."""
    week = [(dt.date(1999, 1, 1), 1)] + [(dt.date(2010, 3, d), d + 1) for d in range(1, 8)]
    return (
        spark.createDataFrame(week, "InvoiceDate date, DateKey int"),
        spark.createDataFrame([(1, None, None), (2, "17850", "France"), (3, "13047", "EIRE")],
                              "CustomerKey int, CustomerID string, Country string"),
        spark.createDataFrame([(1, "85123A", "LANTERN", 2.55), (2, "POSTAGE", None, 18.0)],
                              "ProductKey int, ProductID string, Description string, Price double"))


def sold(spark, *rows):
    """Silver lines, numbered from 1, of (time, customer, product, quantity, price)."""
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows, 1)], SILVER)


def test_fact_keys_cover_anonymous_and_undated_lines(spark, small_dims):
    silver = sold(
        spark,
        (dt.datetime(2010, 3, 7, 16, 45), "13047", "85123A", 12.0, 2.5),
        (dt.datetime(2010, 3, 1), None, "POSTAGE", 1.0, 18.0),
        (dt.datetime(2110, 3, 1, 9, 30), "17850", "85123A", 4.0, 0.25),
    )
    fact = facts.fact_invoice(silver, *small_dims)
    assert fact.columns == list(facts.FACT_COLUMNS)
    assert sorted(tuple(r) for r in fact.collect()) == [
        (1, 8, 3, 1, 12.0, 2.5, 30.0), (2, 2, 1, 2, 1.0, 18.0, 18.0), (3, 1, 2, 1, 4.0, 0.25, 1.0)]


@pytest.mark.parametrize("customer, product", [("17850", "22423"), ("99999", "POSTAGE")])
def test_fact_rejects_lines_without_a_member(spark, small_dims, customer, product):
    known = (dt.datetime(2010, 3, 2, 8), "17850", "POSTAGE", 1.0, 18.0)
    with pytest.raises(CheckFailedError):
        facts.fact_invoice(sold(spark, known, (known[0], customer, product, 3.0, 1.0)), *small_dims)


def test_fact_rejects_repeated_customer(spark, small_dims):
    dim_date, dim_customer, dim_product = small_dims
    twice = dim_customer.unionByName(dim_customer.withColumn("CustomerKey", F.col("CustomerKey") + 3))
    silver = sold(spark, (dt.datetime(2010, 3, 3), "17850", "85123A", 5.0, 2.0))
    with pytest.raises(CheckFailedError):
        facts.fact_invoice(silver, dim_date, twice, dim_product)


def test_repeated_product_keeps_first(spark, small_dims):
    dim_date, dim_customer, dim_product = small_dims
    twice = dim_product.unionByName(dim_product.withColumn("ProductKey", F.col("ProductKey") + 2))
    silver = sold(spark, (dt.datetime(2010, 3, 3), "17850", "85123A", 5.0, 2.0))
    assert facts.fact_invoice(silver, dim_date, dim_customer, twice).first()["ProductKey"] == 1


def test_calendar_without_unknown_member_fails(spark, small_dims):
    dim_date, _, _ = small_dims
    lines = spark.createDataFrame([(1, None)], "line_id long, DateKey int")
    with pytest.raises(CheckFailedError):
        facts.unknown_member_fill(lines, dim_date.where("DateKey <> 1"))


def test_unknown_date_inside_calendar_fails(spark):
    with pytest.raises(CheckFailedError):
        dimensions.dim_date(spark, unknown=dt.date(2010, 1, 1))


def test_default_calendar(spark):
    cal = dimensions.dim_date(spark)
    assert cal.count() == 9134
    first = cal.orderBy("DateKey").limit(2).collect()
    assert [(r["DateKey"], r["InvoiceDate"]) for r in first] == [(1, dt.date(1999, 1, 1)), (2, dt.date(2000, 1, 1))]


def test_dimension_keys_do_not_depend_on_partitioning(spark):
    wh = Warehouse.from_folder(spark, data_dir("sf0.001"))
    one = {r["CustomerID"]: r["CustomerKey"] for r in dimensions.dim_customer(wh.silver.repartition(1)).collect()}
    many = {r["CustomerID"]: r["CustomerKey"] for r in dimensions.dim_customer(wh.silver.repartition(16)).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(1, len(one) + 1))


def test_exact_date_match_gives_unknown_to_times_of_day(spark):
    folder = data_dir("sf0.001")
    exact = Warehouse.from_folder(spark, folder, date_match="exact").fact
    joined = exact.join(warehouse.silver_invoices(spark, folder).select("line_id", "invoice_date"), "line_id")
    midnight = F.col("invoice_date") == F.date_trunc("day", "invoice_date")
    in_calendar = F.to_date("invoice_date").between(dt.date(2000, 1, 1), dt.date(2025, 1, 1))
    assert joined.where(~(midnight & in_calendar) & (F.col("DateKey") != 1)).count() == 0
    assert joined.where(midnight & in_calendar & (F.col("DateKey") == 1)).count() == 0


def test_dated_reports_read_only_what_they_need(spark):
    narrow = warehouse.Warehouse.from_folder(spark, data_dir("sf0.001"), warehouse.DATED_SALES, reuse=False)
    assert set(narrow.silver.columns) == {"line_id", "load_date", "invoice_date", "quantity", "price"}
    plan = warehouse.top_revenue_months(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "_compared" in plan
