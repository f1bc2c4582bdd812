"""Analytics jobs over the silver lines of every load date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.text import SOURCE_COLUMNS
from starmart.operators import analytics, reports
from starmart.operators.cleaning import dedup_groups, silver_invoices, staged_lines, typed_groups
from starmart.session import scratch_path
from starmart.sources.tables import invoice_lines


def _silver(spark: SparkSession, folder: str, columns=SOURCE_COLUMNS) -> DataFrame:
    return silver_invoices(invoice_lines(spark, folder), columns=columns)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per named customer."""
    return analytics.customer_rfm(_silver(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers per first-purchase cohort and month offset."""
    return analytics.cohort_retention(_silver(spark, folder))


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New and active named customers per month."""
    return analytics.new_customers_by_month(_silver(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct named customers per month."""
    return analytics.approx_distinct_customers_by_month(_silver(spark, folder))


def approx_line_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile line value per country."""
    return analytics.approx_line_total_quantiles(_silver(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes on at least 1% of silver lines, by mergeable summaries."""
    return analytics.approx_top_products(_silver(spark, folder))


def daily_revenue_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue, year-to-date total and seven-day average."""
    return analytics.daily_revenue_running_total(_silver(spark, folder))


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Three best-selling stock codes per country."""
    return analytics.top_products_per_country(_silver(spark, folder))


def returns_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Units returned on cancellations against units sold, per product."""
    typed = typed_groups(dedup_groups(staged_lines(invoice_lines(spark, folder))))
    return analytics.returns_by_product(typed)


def product_attribute_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions and prices per stock code, first and last description."""
    return analytics.product_attribute_drift(_silver(spark, folder))


def customer_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a customer's recorded country between lines."""
    return analytics.customer_country_changes(_silver(spark, folder))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 country history per customer."""
    return analytics.customer_history_scd2(_silver(spark, folder))


def basket_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together on at least 1% of invoices."""
    return analytics.basket_pair_counts(_silver(spark, folder))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets on at least 2% of invoices."""
    return analytics.frequent_itemsets(_silver(spark, folder, ["invoice", "stock_code"]))


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four behaviour segments of named customers from their RFM scores."""
    from starmart.operators.segments import kmeans_segments, rfm_features
    return kmeans_segments(rfm_features(analytics.customer_rfm(_silver(spark, folder))))


def cancellation_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each cancellation line with the earlier purchase line it reverses."""
    from starmart.operators.segments import cancellation_matches
    return cancellation_matches(typed_groups(dedup_groups(staged_lines(invoice_lines(spark, folder)))))


def net_sales_after_returns(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """What each sale is still worth once returned units are taken from the customer's earlier
    purchases, first in first out. The cleaned lines and the allocations are stored below ``path``."""
    from starmart.operators.returns import allocated_returns, net_sales, stored
    path = path or scratch_path(spark, "returns")
    typed = typed_groups(dedup_groups(staged_lines(invoice_lines(spark, folder))))
    typed = stored(typed.select("line_id", "invoice", "customer_id", "stock_code", "invoice_date", "quantity", "price", "ok_measures"), f"{path}/lines")
    return net_sales(typed.where("ok_measures"), allocated_returns(typed, path).taken)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's class by its share of total revenue."""
    return reports.product_abc_classes(_silver(spark, folder))


def similar_products(spark: SparkSession, folder: str, threshold: float = 0.75) -> DataFrame:
    """Pairs of stock codes with nearly equal descriptions, which probably name one product twice."""
    from starmart.operators import similarity
    from starmart.operators.dimensions import first_seen_members
    members = first_seen_members(_silver(spark, folder, ["stock_code", "description"]), "stock_code", {"Description": "description"})
    return similarity.similar_products(members.withColumnRenamed("stock_code", "ProductID"), threshold)


def approx_customers_by_level(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Estimated customers for any combination of month, country and product. One summary per
    month, country and product is stored at ``path``; all levels are answered from these."""
    from starmart.operators.summaries import customer_summaries, customers_by_level
    path = path or scratch_path(spark, "customer_summaries")
    summaries = customer_summaries(_silver(spark, folder, ["customer_id", "invoice_date", "country", "stock_code"]))
    summaries.write.mode("overwrite").parquet(path)
    return customers_by_level(spark.read.schema(summaries.schema).parquet(path))
