"""Surrogate-key lookups and the invoice fact."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.errors import CheckFailedError
from starmart.functions.measures import line_total
from starmart.operators.dimensions import UNKNOWN_DATE
from starmart.operators.quality import check_many_to_one, enforce

FACT_COLUMNS = ("line_id", "DateKey", "CustomerKey", "ProductKey", "Quantity", "Price", "LineTotal")


def date_key_lookup(lines: DataFrame, dim_date: DataFrame, ts: str = "invoice_date",
                    date_match: str = "date") -> DataFrame:
    """Add ``DateKey``: the calendar row of the line's sale date, or null when
    the calendar has no such day. ``date_match='exact'`` matches only sale
    times at midnight. The calendar is bounded by its parameters (at most a
    million days), so it is broadcast."""
    t = F.col(ts)
    if date_match == "date":
        day = F.to_date(t)
    elif date_match == "exact":
        day = F.when(t == F.date_trunc("day", t), F.to_date(t))
    else:
        raise ValueError(f"date_match must be 'date' or 'exact', not {date_match!r}")
    calendar = F.broadcast(dim_date.select(F.col("InvoiceDate").alias("_day"), "DateKey"))
    return lines.withColumn("_day", day).join(calendar, "_day", "left").drop("_day")


def unknown_date_key(dim_date: DataFrame, unknown: dt.date = UNKNOWN_DATE) -> int:
    """Key of the unknown member's row; fails when the calendar lacks it."""
    rows = dim_date.where(F.col("InvoiceDate") == F.lit(unknown)).select("DateKey").limit(2).collect()
    if not rows:
        raise CheckFailedError(f"calendar has no row for the unknown date {unknown}")
    return int(rows[0]["DateKey"])


def unknown_member_fill(df: DataFrame, dim_date: DataFrame, unknown: dt.date = UNKNOWN_DATE,
                        key: int | None = None) -> DataFrame:
    """Give every unmatched line the unknown member's ``DateKey`` (looked up in
    the calendar unless the caller already knows it)."""
    if key is None:
        key = unknown_date_key(dim_date, unknown)
    return df.withColumn("DateKey", F.coalesce(F.col("DateKey"), F.lit(key).cast("int")))


def customer_key_lookup(lines: DataFrame, dim_customer: DataFrame, check: bool = True) -> DataFrame:
    """Add ``CustomerKey`` by exact customer id; anonymous lines match the null
    member. The join is null-safe; the planner broadcasts a small dimension
    and otherwise relies on skew-join handling for hot customers."""
    if check:
        check_many_to_one([("customer", dim_customer, "CustomerID")])
    dim = dim_customer.select(F.col("CustomerID").alias("_cid"), "CustomerKey")
    return lines.join(dim, lines["customer_id"].eqNullSafe(dim["_cid"]), "left").drop("_cid")


def unique_products(dim_product: DataFrame) -> DataFrame:
    """The product dimension reduced to one row per ProductID (smallest key)."""
    return dim_product.groupBy("ProductID").agg(F.min("ProductKey").alias("ProductKey"))


def product_key_lookup(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Add ``ProductKey`` by exact stock code; the line keeps its own price."""
    dim = unique_products(dim_product).select(F.col("ProductID").alias("_pid"), "ProductKey")
    return lines.join(dim, lines["stock_code"].eqNullSafe(dim["_pid"]), "left").drop("_pid")


def unresolved_lines(looked_up: DataFrame, keys=("CustomerKey", "ProductKey")) -> DataFrame:
    """Lines with an unresolved key: ``line_id`` and ``missing_key``, the first
    unresolved key in the given order."""
    missing = reduce(
        lambda acc, k: acc.when(F.col(k).isNull(), F.lit(k)), keys[1:],
        F.when(F.col(keys[0]).isNull(), F.lit(keys[0])),
    )
    return looked_up.select("line_id", missing.alias("missing_key")).where(F.col("missing_key").isNotNull())


def fact_invoice(silver: DataFrame, dim_date: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                 date_match: str = "date", unknown: dt.date = UNKNOWN_DATE, check: bool = True,
                 unknown_key: int | None = None, carry=()) -> DataFrame:
    """The invoice fact: one row per silver line with its three surrogate keys,
    quantity, price and line total.

    Before any lookup each dimension's join key must be unique; after it,
    every customer and product must resolve. Both are checked on keys alone
    (distinct ids against the dimension), not on the joined fact. ``carry``
    names silver columns to keep after the fact's own (such as ``load_date``).
    """
    products = unique_products(dim_product)
    if check:
        check_many_to_one([
            ("date", dim_date, "InvoiceDate"),
            ("customer", dim_customer, "CustomerID"),
            ("product", products, "ProductID"),
        ])
        _check_keys_resolve(silver, dim_customer, products)
    fact = date_key_lookup(silver, dim_date, date_match=date_match)
    fact = unknown_member_fill(fact, dim_date, unknown, unknown_key)
    fact = customer_key_lookup(fact, dim_customer, check=False)
    fact = product_key_lookup(fact, products)
    return fact.select(
        "line_id", "DateKey", "CustomerKey", "ProductKey",
        F.col("quantity").alias("Quantity"), F.col("price").alias("Price"),
        line_total("quantity", "price").alias("LineTotal"), *carry,
    )


def _check_keys_resolve(silver: DataFrame, dim_customer: DataFrame, products: DataFrame) -> None:
    enforce(orphan_keys(silver, dim_customer, products), "fact lines have unresolved keys")


def orphan_keys(silver: DataFrame, dim_customer: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct customer ids and stock codes of silver lines that no dimension
    member matches (null matching the null member)."""
    customers = silver.select(F.col("customer_id").alias("k")).distinct()
    orphan_customers = customers.join(
        dim_customer, customers["k"].eqNullSafe(dim_customer["CustomerID"]), "left_anti"
    ).select(F.lit("CustomerKey").alias("missing_key"), F.col("k").alias("value"))
    codes = silver.select(F.col("stock_code").alias("k")).distinct()
    orphan_products = codes.join(
        products, codes["k"].eqNullSafe(products["ProductID"]), "left_anti"
    ).select(F.lit("ProductKey").alias("missing_key"), F.col("k").alias("value"))
    return orphan_customers.unionByName(orphan_products)
