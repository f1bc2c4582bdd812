"""Joining sales to the customer version that was valid at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import line_total
from starmart.operators.analytics import time_block
from starmart.operators.sequence import dense_keys, neighbour_values

UNKNOWN_VERSION = 0


def keyed_versions(history: DataFrame) -> DataFrame:
    """The customer history with a ``CustomerVersionKey``, 1..N by customer and version, and the
    unknown version under key 0."""
    keyed = dense_keys(history, ["customer_id", "version"], "CustomerVersionKey").select("CustomerVersionKey", *history.columns)
    unknown = history.sparkSession.range(1).select(*[
        F.lit(UNKNOWN_VERSION if f.name == "CustomerVersionKey" else None).cast(f.dataType).alias(f.name) for f in keyed.schema])
    return unknown.unionByName(keyed)


def fact_with_versions(silver: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per silver line with the key and country of its customer's version at the sale time.

    The latest version that began at or before the sale is the valid one, and of several that began at once the
    last. Sales and versions are put in one order of time per customer, in hourly blocks, so no
    customer's sales are gathered in one task and no pairs are formed. Lines without a
    customer, or before its first version, get the unknown version."""
    values = ["CustomerVersionKey", "Country"]
    starts = versions.where(f"CustomerVersionKey != {UNKNOWN_VERSION}").select(
        "customer_id", F.col("valid_from").alias("invoice_date"), F.lit(0).alias("is_line"), F.col("version").cast("long").alias("line_id"),
        "CustomerVersionKey", F.col("country").alias("Country"))
    measures = {"Quantity": F.col("quantity"), "Price": F.col("price"), "LineTotal": line_total()}
    lines = silver.select("customer_id", "invoice_date", F.lit(1).alias("is_line"), "line_id", *[c.alias(name) for name, c in measures.items()])
    named = starts.unionByName(lines.where("customer_id is not null"), allowMissingColumns=True)
    order = ["invoice_date", "is_line", "line_id"]
    found = neighbour_values(named, ["customer_id"], order, values, time_block(), prefix="valid_", among=F.col("is_line") == 0)
    joined = found.where("is_line = 1").unionByName(lines.where("customer_id is null"), allowMissingColumns=True)
    key = F.coalesce("valid_CustomerVersionKey", F.lit(UNKNOWN_VERSION)).alias("CustomerVersionKey")
    return joined.select("line_id", key, F.col("valid_Country").alias("Country"), *measures)
