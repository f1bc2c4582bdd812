"""What each sale is still worth after returns, first in first out.

Per customer and product, sales and returns lie on a scale of units: each sale covers the
units from the running total before it to the one after it, and returns take units
from the start of that scale. A return takes no more than was sold before it. With S units sold
and R returned before, the units taken after each return are R plus the lowest S - R so far, if
that is below zero. Ranges of sales and returns that overlap are the allocations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.analytics import time_block
from starmart.operators.sequence import running_minimum, running_sums
from starmart.session import scratch_path

GROUP, ORDER = ["customer_id", "stock_code"], ["invoice_date", "line_id"]
#: Units of the scale that one group of the overlap join covers.
SPAN = 1000


@dataclass(frozen=True)
class Allocation:
    """``taken``: ``sale_line_id, return_line_id, units`` of each allocation. ``returns``: each
    return's ``line_id``, ``units`` and ``unallocated`` units that no earlier sale could give."""

    taken: DataFrame
    returns: DataFrame


def is_return() -> Column:
    """Lines of credit notes with a price and a negative quantity."""
    return F.col("invoice").startswith("C") & (F.col("quantity") < 0) & (F.col("price") > 0)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to ``path`` and read back, so that later steps are planned on their own."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _spans(rows: DataFrame, line: str, last: str, units: str) -> DataFrame:
    """The range of units of each row, once for every stretch of the scale it touches."""
    start = F.greatest(F.col(last) - F.col(units), F.lit(0.0))
    rows = rows.where(F.col(units) > 0).select(*GROUP, F.col("line_id").alias(line), start.alias(f"{line}_from"), F.col(last).alias(f"{line}_to"))
    first, end = (F.floor(F.col(f"{line}_{side}") / SPAN) for side in ("from", "to"))
    return rows.withColumn("_span", F.explode(F.sequence(first, end)))


def allocated_returns(typed: DataFrame, path: str | None = None) -> Allocation:
    """Allocate the units of returns to the earlier sales of the same customer and product.

    ``typed`` holds deduplicated lines with numbers and ``ok_measures``. Lines without a customer or
    code take no part. Both results are stored below ``path``."""
    path = path or scratch_path(typed.sparkSession, "returns")
    lines = typed.where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & (F.col("ok_measures") | is_return()))
    sold = F.when(F.col("ok_measures"), F.col("quantity")).otherwise(0.0)
    events = lines.select("line_id", *GROUP, "invoice_date", sold.alias("sold"), F.when(F.col("ok_measures"), 0.0).otherwise(-F.col("quantity")).alias("returned"))
    events = stored(events, f"{path}/events")
    # No return reaches the sales of other customers and products, which are nearly all.
    events = events.join(events.where("returned > 0").select(*GROUP).distinct(), GROUP, "left_semi")
    totals = stored(running_sums(events, GROUP, ORDER, ["sold", "returned"], time_block()), f"{path}/totals")
    balance = totals.where("returned > 0").withColumn("balance", F.col("sold_running") - F.col("returned_running"))
    lowest = running_minimum(balance, GROUP, ORDER, "balance", time_block(), inclusive=False)
    before = F.col("returned_running") - F.col("returned") + F.least(F.lit(0.0), F.coalesce("balance_minimum", F.lit(0.0)))
    after = F.least(F.col("_before") + F.col("returned"), F.col("sold_running"))
    returns = lowest.withColumn("_before", before).withColumn("upto", after).withColumn("took", F.col("upto") - F.col("_before"))
    returns = stored(returns.select("line_id", *GROUP, "returned", "upto", "took"), f"{path}/ranges")
    sales = _spans(totals.where("sold > 0"), "sale_line_id", "sold_running", "sold")
    takers = _spans(returns, "return_line_id", "upto", "took")
    start = F.greatest("sale_line_id_from", "return_line_id_from")
    units = F.least("sale_line_id_to", "return_line_id_to") - start
    taken = sales.join(takers, [*GROUP, "_span"]).where((units > 0) & (F.floor(start / SPAN) == F.col("_span"))).select("sale_line_id", "return_line_id", units.alias("units"))
    left = returns.select("line_id", F.col("returned").alias("units"), (F.col("returned") - F.col("took")).alias("unallocated"))
    return Allocation(stored(taken, f"{path}/taken"), stored(left, f"{path}/unallocated"))


def net_sales(silver: DataFrame, taken: DataFrame) -> DataFrame:
    """Each silver line's returned units, and what is left of its quantity and value."""
    back = taken.groupBy(F.col("sale_line_id").alias("line_id")).agg(F.sum("units").alias("_back"))
    returned = F.coalesce("_back", F.lit(0.0))
    rows = silver.select("line_id", "quantity", "price").join(back, "line_id", "left").withColumn("returned_units", returned)
    net = F.col("quantity") - F.col("returned_units")
    return rows.select("line_id", "returned_units", net.alias("net_units"), (net * F.col("price")).alias("net_value"))
