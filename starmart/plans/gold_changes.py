"""Jobs that compare, correct and query stored gold tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions
from starmart.operators.analytics import customer_history_scd2
from starmart.operators.cleaning import silver_invoices
from starmart.operators.versions import fact_with_versions, keyed_versions
from starmart.plans.gold_jobs import gold_multi_day_load
from starmart.plans.warehouse import Warehouse
from starmart.session import scratch_path
from starmart.sources import gold
from starmart.sources.tables import invoice_lines

REPORTS = {
    "best_sellers": """
        SELECT ProductID, Description, NULL AS Year, NULL AS Month, SUM(Quantity) AS value
        FROM Fact_Invoice JOIN (SELECT ProductKey, ProductID, Description FROM Dim_Product) USING (ProductKey)
        GROUP BY ProductID, Description ORDER BY value DESC, ProductID LIMIT 10""",
    "top_months": """
        SELECT NULL AS ProductID, NULL AS Description, Year, Month, SUM(Quantity * Price) AS value
        FROM Fact_Invoice JOIN Dim_Date USING (DateKey)
        GROUP BY Year, Month ORDER BY value DESC, Year, Month LIMIT 3""",
    "december_2009": """
        SELECT NULL AS ProductID, NULL AS Description, Year, NULL AS Month, SUM(Quantity * Price) AS value
        FROM Fact_Invoice JOIN Dim_Date USING (DateKey)
        WHERE Year = 2009 AND Month = 12 GROUP BY Year""",
}


def fact_customer_versions(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Store the customer history as a dimension, and the fact with the version that was valid
    at each sale; the fact as stored."""
    base = base or scratch_path(spark, "gold")
    silver = silver_invoices(invoice_lines(spark, folder))
    gold.write_table(keyed_versions(customer_history_scd2(silver)), base, "Dim_Customer_Version")
    fact = fact_with_versions(silver, gold.read_stored(spark, base, "Dim_Customer_Version"))
    gold.write_table(fact, base, "Fact_Invoice_Version")
    return gold.read_stored(spark, base, "Fact_Invoice_Version")


def changed_products(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products inserted, deleted or changed between two snapshots of the product dimension."""
    side = lambda df, name: df.select("ProductID", F.lit(name).alias("side"), F.struct("Description", "Price").alias("values"))
    value = lambda name: F.max(F.when(F.col("side") == name, F.col("values"))).alias(name)
    both = side(old, "old").unionByName(side(new, "new")).groupBy("ProductID").agg(value("old"), value("new"))
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    columns = [F.col(f"{name}.{c}").alias(f"{name}_{c.lower()}") for c in ("Description", "Price") for name in ("old", "new")]
    return both.select("ProductID", change.alias("change"), *columns).where("change is not null")


def product_snapshot_changes(spark: SparkSession, folder: str, base: str | None = None, split: dt.date = dt.date(2011, 1, 1)) -> DataFrame:
    """Store the product dimension of the lines landed before ``split``, refresh it from the later
    ones, and compare both snapshots."""
    base = base or scratch_path(spark, "gold")
    lines = invoice_lines(spark, folder)
    for part in (F.col("load_date") < F.lit(split), F.col("load_date") >= F.lit(split)):
        gold.write_table(dimensions.dim_product(silver_invoices(lines.where(part))), base, "Dim_Product")
    old, new = gold.snapshots(spark, base, "Dim_Product")[-2:]
    return changed_products(gold.read_snapshot(spark, base, "Dim_Product", old), gold.read_snapshot(spark, base, "Dim_Product", new))


def same_customer(customer_id: Column | str) -> Column:
    """A customer id without surrounding spaces and one trailing ``.0``."""
    return F.regexp_replace(F.regexp_replace(customer_id, "^ +| +$", ""), r"\.0$", "")


def survivors(dim_customer: DataFrame) -> DataFrame:
    """``CustomerKey, surviving_key`` of each member: the smallest key of all spellings of its id. The null
    member stays alone."""
    members = dim_customer.select("CustomerKey", same_customer("CustomerID").alias("_id"))
    first = members.where("_id is not null").groupBy("_id").agg(F.min("CustomerKey").alias("_first"))
    return members.join(first, "_id", "left").select("CustomerKey", F.coalesce("_first", "CustomerKey").alias("surviving_key"))


def merge_duplicate_customers(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Merge the members that spell one customer's id differently, in the stored dimension and
    fact; each earlier member with the key that survives and its fact lines."""
    base = base or scratch_path(spark, "gold")
    warehouse = Warehouse(silver_invoices(invoice_lines(spark, folder)))
    for name in ("Dim_Customer", "Fact_Invoice"):
        gold.write_table(warehouse.tables()[name], base, name, gold.GOLD_SCHEMAS[name])
    return merged_customers(spark, base)


def merged_customers(spark: SparkSession, base: str) -> DataFrame:
    """The merge over tables already stored below ``base``."""
    members, fact = (gold.read_table(spark, base, name) for name in ("Dim_Customer", "Fact_Invoice"))
    kept = survivors(members)
    moved = kept.where("CustomerKey != surviving_key")
    repointed = fact.join(moved, "CustomerKey", "left").withColumn("CustomerKey", F.coalesce("surviving_key", "CustomerKey"))
    gold.write_table(repointed.select(*fact.columns), base, "Fact_Invoice")
    gold.write_table(members.join(moved, "CustomerKey", "left_anti").select(*members.columns), base, "Dim_Customer")
    lines = fact.groupBy("CustomerKey").agg(F.count("*").alias("fact_lines"))
    return members.join(kept, "CustomerKey").join(lines, "CustomerKey", "left").select(
        "CustomerKey", "CustomerID", "surviving_key", F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"))


def warehouse_sql_reports(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The three report statements run over the stored tables by name."""
    base = base or scratch_path(spark, "gold")
    gold_multi_day_load(spark, folder, base)
    gold.register_views(spark, base)
    statements = [f"""
        SELECT '{name}' AS report, CAST(ROW_NUMBER() OVER (ORDER BY value DESC, ProductID, Year, Month) AS INT) AS rank,
               CAST(ProductID AS STRING) AS ProductID, CAST(Description AS STRING) AS Description,
               CAST(Year AS SMALLINT) AS Year, CAST(Month AS TINYINT) AS Month, value
        FROM ({statement})""" for name, statement in REPORTS.items()]
    return spark.sql(" UNION ALL ".join(statements))
