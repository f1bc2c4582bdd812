"""Numbers of different customers at any level, from small summaries that merge.

A summary is a HyperLogLog sketch: exact in effect for few customers, and of bounded size
for many. Summaries of parts merge into that of the whole, so lines are read once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import month_start

LEVELS = ("month", "country", "stock_code")
#: Sketches have 2^14 registers, which gives a standard error of 0.8 %.
PRECISION = 14


def customer_summaries(silver: DataFrame) -> DataFrame:
    """One summary of the named customers per month, country and product, as ``customers``."""
    named = silver.where(F.col("customer_id").isNotNull())
    return named.groupBy(month_start("invoice_date").alias("month"), "country", "stock_code").agg(
        F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers"))


def merged_summaries(summaries: DataFrame, levels) -> DataFrame:
    """The summaries merged to fewer ``levels``."""
    return summaries.groupBy(*levels).agg(F.hll_union_agg("customers").alias("customers"))


def customers_by_level(summaries: DataFrame) -> DataFrame:
    """Estimated customers for every combination of levels, from all to none."""
    found = None
    for size in range(len(LEVELS), -1, -1):
        for levels in combinations(LEVELS, size):
            groups = summaries if levels == LEVELS else merged_summaries(summaries, levels)
            values = [(F.col(c) if c in levels else F.lit(None).cast(summaries.schema[c].dataType)).alias(c) for c in LEVELS]
            rows = groups.where("customers is not null").select(
                F.lit(",".join(levels)).alias("grouped_by"), *values, F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"))
            found = rows if found is None else found.unionByName(rows)
    return found
