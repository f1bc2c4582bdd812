"""Jobs over raw landed invoice lines: parsing, keys, duplicates and batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.measures import date_parts as parts
from starmart.functions.parsing import parse_by_layouts, with_numbers, with_parsed_timestamp
from starmart.functions.text import SOURCE_COLUMNS, null_if_na
from starmart.operators import cleaning, dimensions, quality, repair
from starmart.session import scratch_path
from starmart.sources import layers
from starmart.sources.tables import invoice_lines

LINE_COLUMNS = ("line_id", "load_date", *SOURCE_COLUMNS)
#: Day-first layouts before month-first ones, for European deliveries.
DAY_FIRST_LAYOUTS = ("d/M/yyyy H:mm", "d/M/yyyy H:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy H:mm:ss", "yyyy-MM-dd HH:mm:ss")


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's sale-time text and its parsed timestamp."""
    lines = invoice_lines(spark, folder)
    return with_parsed_timestamp(lines.select("line_id", "invoice_date"), "invoice_date", "parsed")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's quantity and price as doubles."""
    lines = invoice_lines(spark, folder)
    return with_numbers(lines.select("line_id", "quantity", "price"), ["quantity", "price"])


def drop_bad_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose sale time parses, with the parsed time."""
    lines = cleaning.parse_dates(invoice_lines(spark, folder))
    return cleaning.drop_bad_timestamps(lines).select("line_id", "load_date", "invoice", "stock_code", "invoice_date")


def drop_missing_key(spark: SparkSession, folder: str, keep_missing: bool = False) -> DataFrame:
    """Lines that carry an invoice number (all lines with ``keep_missing``)."""
    lines = invoice_lines(spark, folder).select("line_id", null_if_na(F.col("invoice")).alias("invoice"))
    return cleaning.drop_missing_key(lines, "invoice", keep_missing)


def duplicate_key_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines whose invoice number occurs on more than one line."""
    lines = invoice_lines(spark, folder).select(null_if_na(F.col("invoice")).alias("invoice"))
    return quality.duplicate_key_count(lines, "invoice")


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines with an identical twin in their eight delivered fields."""
    return quality.duplicate_row_count(invoice_lines(spark, folder), SOURCE_COLUMNS)


def dedup_exact(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen copy of every distinct eight-field line."""
    lines = invoice_lines(spark, folder).select(*LINE_COLUMNS)
    return cleaning.keep_first(lines, SOURCE_COLUMNS)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen line of every invoice number."""
    lines = invoice_lines(spark, folder).select(*LINE_COLUMNS)
    return cleaning.keep_first(lines, ["invoice"])


def filter_positive_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose quantity and price are valid positive numbers."""
    lines = cleaning.coerce_measures(invoice_lines(spark, folder).select("line_id", "quantity", "price"))
    return cleaning.filter_positive_measures(lines)


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Source columns under the warehouse's natural-key names."""
    renames = {"customer_id": "CustomerID", "country": "Country", "stock_code": "ProductID",
               "description": "Description", "price": "Price"}
    lines = invoice_lines(spark, folder).select("line_id", *renames)
    return lines.withColumnsRenamed(renames)


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Year, month and day of each line's parsed sale time."""
    lines = invoice_lines(spark, folder)
    parsed = with_parsed_timestamp(lines.select("line_id", "invoice_date"), "invoice_date", "parsed")
    return parsed.select("line_id", *[c.alias(n) for n, c in parts("parsed").items()])


def surrogate_key_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for stock codes in byte order."""
    keyed = dimensions.surrogate_key_sorted(invoice_lines(spark, folder), "stock_code", "code_key")
    return keyed.select("stock_code", "code_key")


def surrogate_key_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for customer ids in order of first appearance."""
    keyed = dimensions.surrogate_key_first_seen(invoice_lines(spark, folder), "customer_id", "customer_key")
    return keyed.select("customer_id", "first_line_id", "customer_key")


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per batch: lines, late lines, lines dated after their batch, largest lag."""
    lines = with_parsed_timestamp(invoice_lines(spark, folder).select("load_date", "invoice_date"), "invoice_date")
    lag = F.datediff(F.col("load_date"), F.to_date("invoice_date"))
    return lines.withColumn("lag", lag).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lag") > 1).alias("late_lines"),
        F.count_if(F.col("lag") < 0).alias("future_lines"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def load_date_scan(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Every line of one load date (the latest by default)."""
    lines = invoice_lines(spark, folder).select(*LINE_COLUMNS)
    day = day or layers.latest_load_date(lines)
    return layers.load_date_scan(lines, day)


def rejected_rows_log(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Quarantine every line cleaning drops, with its first failed rule; the
    log is written by load date with the full source fields."""
    path = path or scratch_path(spark, "rejected_lines")
    lines = invoice_lines(spark, folder)
    layers.write_by_load_date(quality.rejected_lines(lines), path, layers.load_dates(lines))
    return layers.read_layer(spark, path).select("line_id", "load_date", "reason")


def parse_dates_by_layout(spark: SparkSession, folder: str, layouts=DAY_FIRST_LAYOUTS) -> DataFrame:
    """Each line's sale time, read with the first of the chosen layouts that fits."""
    read = invoice_lines(spark, folder).select("line_id", parse_by_layouts("invoice_date", layouts).alias("_read"))
    return read.select("line_id", "_read.layout", "_read.parsed")


def repair_invoice_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with an unreadable or mistyped time, and the time of their invoice's other lines."""
    return repair.repaired_dates(invoice_lines(spark, folder))


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension over all years in which something was sold, so that every sale finds
    its day; the usual calendar if nothing was."""
    silver = cleaning.silver_invoices(invoice_lines(spark, folder), columns=["invoice_date"])
    first, last = silver.agg(F.min(F.year("invoice_date")), F.max(F.year("invoice_date"))).first()
    if first is None:
        return dimensions.dim_date(spark)
    start = dt.date(first, 1, 1)
    return dimensions.dim_date(spark, start, dt.date(last, 12, 31), start - dt.timedelta(days=1))
