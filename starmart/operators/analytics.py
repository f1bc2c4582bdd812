"""Customer, product and revenue analytics over silver lines.

Per-customer orderings (previous line, version runs) use the block-split
windows of :mod:`starmart.operators.sequence`, so a wholesale customer with a
large share of all lines never lands in a single task. Aggregations combine
map-side; windows run only over per-day or per-group summaries.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.measures import amount, line_total, line_value, month_start, total, unit_value, units
from starmart.operators.reports import top_k_per_group
from starmart.operators.sequence import neighbour_values, running_sums

FIRST_DAY = dt.date(2000, 1, 1)
LAST_DAY = dt.date(2025, 1, 1)
LINE_BLOCK = 1 << 20
HOUR_MICROS = 3_600_000_000


def named_in_range(silver: DataFrame, first: dt.date = FIRST_DAY, last: dt.date = LAST_DAY) -> DataFrame:
    """Silver lines with a customer whose sale date lies in ``first..last``."""
    day = F.to_date("invoice_date")
    return silver.where(F.col("customer_id").isNotNull() & day.between(F.lit(first), F.lit(last)))


def line_block(order: str = "line_id", width: int = LINE_BLOCK) -> Column:
    """Block of consecutive line ids, bounding the rows one window task sees."""
    return F.floor(F.col(order) / F.lit(width))


def time_block(ts: str = "invoice_date") -> Column:
    """Hour of a sale time, as a block for time-ordered windows."""
    return F.floor(F.unix_micros(F.to_timestamp(ts)) / F.lit(HOUR_MICROS))


def customer_rfm(silver: DataFrame, as_of: dt.date = dt.date(2011, 12, 10)) -> DataFrame:
    """Recency, frequency and monetary value per named customer, from lines
    dated from 2000-01-01 up to but excluding ``as_of``. Lines are first
    reduced per (customer, invoice), which splits a hot customer by invoice
    and makes the distinct invoice count a plain count."""
    day = F.to_date("invoice_date")
    lines = silver.where(F.col("customer_id").isNotNull() & (day >= F.lit(FIRST_DAY)) & (day < F.lit(as_of)))
    per_invoice = lines.groupBy("customer_id", "invoice").agg(
        F.max("invoice_date").alias("last_purchase"), total(line_value()).alias("_value"),
    )
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        amount(total("_value")).alias("monetary"),
    )
    return per_customer.select(
        "customer_id", "last_purchase",
        F.datediff(F.lit(as_of), F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def _active_months(silver: DataFrame) -> DataFrame:
    return named_in_range(silver).select("customer_id", month_start("invoice_date").alias("month")).distinct()


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Per first-purchase month and later month offset, the distinct cohort
    customers active in that month."""
    active = _active_months(silver)
    cohorts = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_id")
    offset = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month"))
    return joined.groupBy("cohort_month", offset.cast("int").alias("month_offset")).agg(
        F.count(F.lit(1)).alias("customers")
    )


def new_customers_by_month(silver: DataFrame) -> DataFrame:
    """Per month: distinct active named customers and those first seen then."""
    active = _active_months(silver)
    first = active.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    joined = active.join(first, "customer_id")
    return joined.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        F.count(F.lit(1)).alias("active_customers"),
    ).select("month", "new_customers", "active_customers")


def approx_distinct_customers_by_month(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct named customers per month."""
    lines = named_in_range(silver)
    return lines.groupBy(month_start("invoice_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_line_total_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per country: exact line count and approximate median and 90th
    percentile line value (rank error at most lines / accuracy)."""
    lines = silver.where(F.col("country").isNotNull()).withColumn("value", line_total())
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return lines.groupBy("country").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "country", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def daily_revenue_running_total(silver: DataFrame) -> DataFrame:
    """Per sale day: revenue, year-to-date revenue and seven-day average.
    The windows run over one row per day, bounded by the calendar range."""
    day = F.to_date("invoice_date")
    lines = silver.where(day.between(F.lit(FIRST_DAY), F.lit(LAST_DAY)))
    daily = lines.groupBy(day.alias("day")).agg(total(line_value()).alias("_rev"))
    ordinal = F.datediff(F.col("day"), F.lit(FIRST_DAY))
    ytd = Window.partitionBy(F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    week = Window.orderBy(ordinal).rangeBetween(-6, 0)
    return daily.select(
        "day", amount("_rev").alias("revenue"),
        amount(total("_rev", ytd)).alias("ytd_revenue"),
        (amount(total("_rev", week)) / 7).alias("avg_7d"),
    )


def top_products_per_country(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` stock codes with most units in each country (line's own text)."""
    per_code = silver.where(F.col("country").isNotNull()).groupBy("country", "stock_code").agg(
        units().alias("units")
    )
    ranked = top_k_per_group(per_code, ["country"], "units", k, ["stock_code"])
    return ranked.select("country", "rank", "stock_code", "units")


def returns_by_product(typed: DataFrame) -> DataFrame:
    """Units sold (silver lines) against units returned on cancellation
    invoices, per stock code, from lines taken through cleaning up to the
    measure conversion (``typed`` carries ``ok_measures``)."""
    is_return = (F.col("invoice").startswith("C") & (F.col("quantity") < 0) & (F.col("price") > 0))
    per_code = typed.groupBy("stock_code").agg(
        F.count_if("ok_measures").alias("_sold_lines"),
        F.count_if(is_return).alias("_return_lines"),
        total(F.when(F.col("ok_measures"), unit_value())).alias("_sold"),
        total(F.when(is_return, unit_value(F.abs("quantity")))).alias("_returned"),
    ).where((F.col("_sold_lines") > 0) | (F.col("_return_lines") > 0))
    sold = F.coalesce(amount("_sold"), F.lit(0.0))
    returned = F.coalesce(amount("_returned"), F.lit(0.0))
    return per_code.select(
        "stock_code", sold.alias("sold_units"), returned.alias("returned_units"),
        F.when(sold != 0, returned / sold).alias("return_rate"),
    )


def product_attribute_drift(silver: DataFrame) -> DataFrame:
    """Distinct descriptions and prices per stock code, and its first and last
    non-null description by line id."""
    with_text = F.when(F.col("description").isNotNull(), F.col("line_id"))
    return silver.groupBy("stock_code").agg(
        F.count_distinct("description").alias("descriptions"),
        F.count_distinct("price").alias("prices"),
        F.min_by("description", with_text).alias("first_description"),
        F.max_by("description", with_text).alias("last_description"),
    )


def customer_country_changes(silver: DataFrame) -> DataFrame:
    """Lines whose country differs from the same customer's previous line."""
    named = silver.where(F.col("customer_id").isNotNull()).select("customer_id", "line_id", "country")
    with_prev = neighbour_values(named, ["customer_id"], ["line_id"], ["country"], line_block())
    changed = F.col("previous_exists") & ~F.col("country").eqNullSafe(F.col("previous_country"))
    return with_prev.where(changed).select("customer_id", "line_id", "previous_country", "country")


def customer_history_scd2(silver: DataFrame) -> DataFrame:
    """Type 2 history of each customer's country: one version per maximal run
    of lines with the same country, with validity ranges."""
    named = named_in_range(silver).select("customer_id", "invoice_date", "line_id", "country")
    order = ["invoice_date", "line_id"]
    with_prev = neighbour_values(named, ["customer_id"], order, ["country"], time_block())
    starts = with_prev.where(
        ~F.col("previous_exists") | ~F.col("country").eqNullSafe(F.col("previous_country"))
    ).select("customer_id", "invoice_date", "line_id", "country", F.lit(1).alias("one"))
    numbered = running_sums(starts, ["customer_id"], order, ["one"], time_block())
    with_next = neighbour_values(numbered, ["customer_id"], order, ["invoice_date"], time_block(),
                                 direction="next", prefix="next_")
    return with_next.select(
        "customer_id", F.col("one_running").cast("int").alias("version"), "country",
        F.col("invoice_date").alias("valid_from"), F.col("next_invoice_date").alias("valid_to"),
        (~F.col("next_exists")).alias("is_current"),
    )


def baskets(silver: DataFrame) -> DataFrame:
    """Distinct (invoice, stock_code) pairs: each invoice's set of products."""
    return silver.select("invoice", "stock_code").distinct()


def basket_pair_counts(silver: DataFrame, min_support: float = 0.01, broadcast_limit: int = 200_000) -> DataFrame:
    """Product pairs found together on at least ``min_support`` of invoices.

    A pair can only be that frequent if both its products are, so pairs are
    formed only between frequent products (at most the average basket size
    divided by ``min_support`` of them). Their count is checked before they
    are broadcast to filter the baskets. The distinct (invoice, product)
    pairs are persisted because the basket count, the item counts and the
    pairs all read them.
    """
    items = baskets(silver).persist()
    n = items.select("invoice").distinct().count()
    if n == 0:
        return silver.sparkSession.createDataFrame(
            [], "product_a string, product_b string, invoices bigint, support double")
    frequent = items.groupBy("stock_code").agg(F.count(F.lit(1)).alias("c")).where(
        F.col("c") / F.lit(n) >= F.lit(min_support)).select("stock_code")
    frequent_count = frequent.count()
    chosen = F.broadcast(frequent) if frequent_count <= broadcast_limit else frequent
    kept = items.join(chosen, "stock_code", "left_semi")
    a = kept.select("invoice", F.col("stock_code").alias("product_a"))
    b = kept.select("invoice", F.col("stock_code").alias("product_b"))
    pairs = a.join(b, "invoice").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("invoices"))
    return counted.withColumn("support", F.col("invoices") / F.lit(float(n))).where(
        F.col("support") >= F.lit(min_support))


def frequent_itemsets(silver: DataFrame, min_support: float = 0.02) -> DataFrame:
    """Every product set on at least ``min_support`` of invoices, mined with
    Spark's parallel FP-growth."""
    from pyspark.ml.fpm import FPGrowth

    per_invoice = baskets(silver).groupBy("invoice").agg(F.collect_set("stock_code").alias("items")).persist()
    n = per_invoice.count()
    if n == 0:
        return silver.sparkSession.createDataFrame([], "items array<string>, size int, invoices bigint, support double")
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=1.0).fit(per_invoice)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("invoices"))
    return sets.select(
        "items", F.size("items").alias("size"), "invoices", (F.col("invoices") / F.lit(float(n))).alias("support")
    ).where(F.col("support") >= F.lit(min_support))


_SUMMARY = T.StructType([
    T.StructField("stock_code", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("rows", T.LongType()),
])


def _misra_gries(counters: int):
    def summarise(batches):
        parts = [b["stock_code"] for b in batches]
        codes = pd.concat(parts) if parts else pd.Series([], dtype=object)
        counts = codes.fillna("\0null").value_counts()
        cut = int(counts.iloc[counters]) if len(counts) > counters else 0
        top = counts.iloc[:counters] - cut
        top = top[top > 0]
        out = pd.DataFrame({"stock_code": top.index.astype(object), "count": top.values.astype("int64")})
        out["stock_code"] = out["stock_code"].where(out["stock_code"] != "\0null", None)
        out["rows"] = 0
        yield pd.concat([out, pd.DataFrame({"stock_code": [None], "count": [0], "rows": [len(codes)]})])
    return summarise


def approx_top_products(silver: DataFrame, share: float = 0.01, counters: int = 399) -> DataFrame:
    """Stock codes on at least ``share`` of lines, found with mergeable
    Misra-Gries summaries: each partition keeps only ``counters`` counters
    (at most that many rows per partition are shuffled), and the merged
    counts underestimate the truth by at most rows / (counters + 1).

    Codes are reported when their estimate reaches ``share`` minus that error
    bound, with the estimate moved to the middle of its error interval. The
    merged summaries (at most ``counters`` rows per partition) are persisted
    because the total, the cut and the result all read them.
    """
    summaries = silver.select("stock_code").mapInPandas(_misra_gries(counters), _SUMMARY)
    merged = summaries.groupBy("stock_code", F.col("rows") > 0).agg(
        F.sum("count").alias("count"), F.sum("rows").alias("rows")).persist()
    total = merged.agg(F.sum("rows")).first()[0] or 0
    estimates = merged.where(F.col("rows") == 0).select("stock_code", "count")
    w = Window.orderBy(F.col("count").desc())
    ranked = estimates.withColumn("_r", F.row_number().over(w))
    cut_row = ranked.where(F.col("_r") == counters + 1).select("count").first()
    cut = cut_row[0] if cut_row else 0
    error = total / (counters + 1)
    threshold = share * total - error
    kept = estimates.select("stock_code", (F.col("count") - F.lit(cut)).alias("est")).where(F.col("est") > 0)
    return kept.where(F.col("est") >= F.lit(threshold)).select(
        "stock_code", F.round(F.col("est") + F.lit(error / 2)).cast("long").alias("approx_lines")
    )
