"""Reports over the star schema: grouped sums, top-k, rollups and filters.

Fact-to-calendar joins broadcast the calendar (bounded by its parameters);
joins to data-sized dimensions are left to the planner and adaptive
execution. Aggregations combine map-side before their shuffle, and top-k
queries keep k rows per task before the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.measures import amount, line_value, revenue, total, unit_value, units
from starmart.operators.sequence import dense_keys, running_sums
from starmart.session import reliable_checkpoint

#: Ranked products whose running sum is one task's work.
RANK_BLOCK = 1 << 16


def top_k(df: DataFrame, measure: str, k: int, tiebreak, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tiebreak``
    ascending, numbered 1..k in ``rank``. Only k rows leave each task."""
    order = [F.col(measure).desc(), *[F.col(c).asc() for c in tiebreak]]
    best = df.orderBy(*order).limit(k)
    ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *df.columns)


def top_k_per_group(df: DataFrame, group, measure: str, k: int, tiebreak, rank: str = "rank") -> DataFrame:
    """Top ``k`` rows per group; the rank filter lets Spark trim each group
    before the shuffle."""
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tiebreak])
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def with_calendar(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact lines with the Year and Month of their DateKey (inner join on the
    broadcast calendar)."""
    calendar = F.broadcast(dim_date.select("DateKey", "Year", "Month"))
    return fact.join(calendar, "DateKey")


def star_join(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fact lines with their product's natural key and description."""
    dim = dim_product.select("ProductKey", "ProductID", "Description")
    joined = fact.join(dim, "ProductKey")
    return joined.select("line_id", "ProductKey", "ProductID", "Description", "Quantity", "LineTotal")


def best_sellers(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the most units sold."""
    per_key = fact.groupBy("ProductKey").agg(total(unit_value("Quantity")).alias("_units"))
    dim = dim_product.select("ProductKey", "ProductID", "Description")
    totals = per_key.join(dim, "ProductKey").groupBy("ProductID", "Description").agg(
        amount(total("_units")).alias("TotalUnitsSold")
    )
    return top_k(totals.select("ProductID", "Description", "TotalUnitsSold"), "TotalUnitsSold", k, ["ProductID"])


def grouped_sum(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue, units and line count per calendar (Year, Month)."""
    return with_calendar(fact, dim_date).groupBy("Year", "Month").agg(
        revenue("Quantity", "Price").alias("revenue"), units("Quantity").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_revenue_months(fact: DataFrame, dim_date: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` calendar months with the highest revenue."""
    months = with_calendar(fact, dim_date).groupBy("Year", "Month").agg(revenue("Quantity", "Price").alias("TotalRevenue"))
    return top_k(months, "TotalRevenue", k, ["Year", "Month"])


def month_revenue(fact: DataFrame, dim_date: DataFrame, year: int = 2009, month: int = 12,
                  alias: str = "DecemberRevenue") -> DataFrame:
    """Revenue of one calendar month; a month without sales gives no row."""
    lines = filter_period(fact, dim_date, year, month, keep="all")
    out = lines.groupBy(F.lit(year).cast("smallint").alias("Year")).agg(revenue("Quantity", "Price").alias(alias))
    return out.orderBy("Year")


def filter_period(fact: DataFrame, dim_date: DataFrame, year: int = 2010, month: int = 12,
                  keep: str = "keys") -> DataFrame:
    """Fact lines whose calendar row has the given year and month."""
    days = dim_date.where((F.col("Year") == year) & (F.col("Month") == month)).select("DateKey")
    lines = fact.join(F.broadcast(days), "DateKey", "left_semi")
    return lines.select("line_id", "DateKey") if keep == "keys" else lines


def sort_rows(df: DataFrame, order, position: str = "position") -> DataFrame:
    """The rows in ascending ``order`` with an explicit 1..N ``position``."""
    return dense_keys(df, order, position).select(position, *df.columns).orderBy(position)


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` named customers with the highest revenue."""
    per_key = fact.groupBy("CustomerKey").agg(total(line_value("Quantity", "Price")).alias("_rev"))
    named = dim_customer.where(F.col("CustomerID").isNotNull()).select("CustomerKey", "CustomerID")
    totals = per_key.join(named, "CustomerKey").groupBy("CustomerID").agg(
        amount(total("_rev")).alias("revenue")
    )
    return top_k(totals.select("CustomerID", "revenue"), "revenue", k, ["CustomerID"])


def revenue_by_country_month(fact: DataFrame, dim_customer: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue and lines per (Year, Month, customer's first-seen Country)."""
    per_key = with_calendar(fact, dim_date).groupBy("Year", "Month", "CustomerKey").agg(
        total(line_value("Quantity", "Price")).alias("_rev"), F.count(F.lit(1)).alias("_lines")
    )
    countries = dim_customer.select("CustomerKey", "Country")
    return per_key.join(countries, "CustomerKey").groupBy("Year", "Month", "Country").agg(
        amount(total("_rev")).alias("revenue"), F.sum("_lines").cast("long").alias("lines")
    )


def revenue_rollup(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per month, per year and in total, in one rollup."""
    rolled = with_calendar(fact, dim_date).rollup("Year", "Month").agg(
        revenue("Quantity", "Price").alias("revenue"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, "month").when(F.col("_gid") == 1, "year").otherwise("total")
    return rolled.select(level.alias("level"), "Year", "Month", "revenue")


def invoice_totals(silver: DataFrame) -> DataFrame:
    """Per invoice: first-seen customer, earliest sale time, lines, units, value."""
    return silver.groupBy("invoice").agg(
        F.min_by("customer_id", F.col("line_id")).alias("customer_id"),
        F.min("invoice_date").alias("invoice_time"),
        F.count(F.lit(1)).alias("lines"),
        units("quantity").alias("units"),
        revenue("quantity", "price").alias("total"),
    )


def product_abc_classes(silver: DataFrame, a_share: float = 0.8, b_share: float = 0.95) -> DataFrame:
    """Products by descending revenue with the share of all revenue upto each. A product is in class A while the
    products before it have less than ``a_share`` of the revenue, in B below ``b_share``, else in C.

    Ranks and running sums come from ranges of products and their totals, not from one task."""
    sums = silver.groupBy("stock_code").agg(revenue().alias("revenue")).withColumn("_falling", -F.col("revenue"))
    ranked = reliable_checkpoint(dense_keys(sums, ["_falling", "stock_code"], "rank"))
    summed = reliable_checkpoint(running_sums(ranked, [], ["rank"], ["revenue"], F.floor(F.col("rank") / RANK_BLOCK)))
    whole = summed.agg(F.max("revenue_running")).first()[0] or 1.0
    before = (F.col("revenue_running") - F.col("revenue")) / F.lit(whole)
    return summed.select(
        "stock_code", F.round("revenue", 4).alias("revenue"), "rank", (F.col("revenue_running") / F.lit(whole)).alias("cumulative_share"),
        F.when((F.col("rank") == 1) | (before < a_share), "A").when(before < b_share, "B").otherwise("C").alias("abc_class"))
