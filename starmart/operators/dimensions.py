"""Dimension builders: calendar, customer and product.

Data-driven dimensions take one member per natural key with the attributes of
its first-seen line, and number members 1..N in first-seen order with
:func:`dense_keys`, so keys are the same whatever the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import CheckFailedError
from starmart.functions.measures import date_parts
from starmart.operators.quality import check_unique
from starmart.operators.sequence import dense_keys

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2025, 1, 1)
UNKNOWN_DATE = dt.date(1999, 1, 1)
MAX_CALENDAR_DAYS = 1_000_000

DIM_DATE_COLUMNS = ("DateKey", "InvoiceDate", "Year", "Month", "Day")
DIM_CUSTOMER_COLUMNS = ("CustomerKey", "CustomerID", "CustomerName", "Country")
DIM_PRODUCT_COLUMNS = ("ProductKey", "ProductID", "Description", "Price")


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive as ``InvoiceDate``, with
    its 0-based ``day_index``; generated in parallel by ``spark.range``."""
    days = (end - start).days + 1
    if days < 1 or days > MAX_CALENDAR_DAYS:
        raise CheckFailedError(f"calendar of {days} days is outside 1..{MAX_CALENDAR_DAYS}")
    return spark.range(days).select(
        F.col("id").alias("day_index"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("InvoiceDate"),
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             unknown: dt.date = UNKNOWN_DATE, check: bool = True) -> DataFrame:
    """Calendar dimension: the unknown member's row plus every day from
    ``start`` to ``end``, keyed 1..N in date order.

    Keys follow from each day's position, so no sort is needed, and they are
    unique by construction unless the unknown date falls inside the range,
    which fails here (with ``check``) before anything is built.
    """
    n_days = (end - start).days + 1
    if check and start <= unknown <= end:
        raise CheckFailedError(f"unknown date {unknown} lies inside the calendar {start}..{end}")
    before = unknown < start
    spine = date_spine(spark, start, end).select(
        (F.col("day_index") + F.lit(2 if before else 1)).cast("int").alias("DateKey"), "InvoiceDate"
    )
    unknown_key = 1 if before else n_days + 1
    unknown_row = spark.range(1).select(
        F.lit(unknown_key).cast("int").alias("DateKey"), F.lit(unknown).alias("InvoiceDate")
    )
    dates = unknown_row.unionByName(spine)
    dates = dates.withColumns(date_parts("InvoiceDate"))
    return dates.select(*DIM_DATE_COLUMNS)


def unknown_key(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                unknown: dt.date = UNKNOWN_DATE) -> int:
    """DateKey that :func:`dim_date` gives the unknown member."""
    return 1 if unknown < start else (end - start).days + 2


def first_seen_members(silver: DataFrame, natural_key: str, attributes: dict, order: str = "line_id") -> DataFrame:
    """One row per ``natural_key`` value (null is one member) with the
    ``attributes`` of its first-seen line and that line's ``order`` as ``first_seen``."""
    payload = F.struct(*[F.col(src).alias(dst) for dst, src in attributes.items()])
    grouped = silver.groupBy(natural_key).agg(
        F.min(order).alias("first_seen"), F.min_by(payload, F.col(order)).alias("_attrs")
    )
    return grouped.select(natural_key, "first_seen", "_attrs.*")


def dim_customer(silver: DataFrame, check: bool = True) -> DataFrame:
    """Customer dimension: one member per customer id (all anonymous lines
    share the null member), first-seen country, first-seen key order."""
    members = first_seen_members(silver, "customer_id", {"Country": "country"})
    keyed = dense_keys(members, ["first_seen"], "CustomerKey")
    dim = keyed.select(
        "CustomerKey", F.col("customer_id").alias("CustomerID"),
        F.lit(None).cast("string").alias("CustomerName"), "Country",
    )
    if check:
        check_unique(dim, "Dim_Customer", ["CustomerKey", "CustomerID"])
    return dim


def dim_product(silver: DataFrame, check: bool = True) -> DataFrame:
    """Product dimension: one member per stock code with the description and
    price of its first-seen line, first-seen key order."""
    members = first_seen_members(silver, "stock_code", {"Description": "description", "Price": "price"})
    keyed = dense_keys(members, ["first_seen"], "ProductKey")
    dim = keyed.select("ProductKey", F.col("stock_code").alias("ProductID"), "Description",
                       F.col("Price").cast("double"))
    if check:
        check_unique(dim, "Dim_Product", ["ProductKey", "ProductID"])
    return dim


def surrogate_key_first_seen(df: DataFrame, natural_key: str, key_name: str, order: str = "line_id") -> DataFrame:
    """Distinct ``natural_key`` values numbered 1..N by first appearance."""
    members = df.groupBy(natural_key).agg(F.min(order).alias(f"first_{order}"))
    return dense_keys(members, [f"first_{order}"], key_name)


def surrogate_key_sorted(df: DataFrame, natural_key: str, key_name: str) -> DataFrame:
    """Distinct ``natural_key`` values numbered 1..N in ascending order (text
    by UTF-8 bytes, null first)."""
    members = df.select(natural_key).distinct()
    return dense_keys(members, [natural_key], key_name)
