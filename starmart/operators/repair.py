"""Sale times that are unreadable or mistyped, recovered from the other lines of the invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.parsing import parse_invoice_timestamp
from starmart.functions.text import null_if_na

INVOICE = ["load_date", "invoice"]


def invoice_times(lines: DataFrame) -> DataFrame:
    """The time that more than half of an invoice's readable lines share, per load date and
    invoice. Invoices without such a time, and lines without an invoice, have no row."""
    named = lines.where(F.trim(null_if_na(F.col("invoice"))) != "")
    counts = named.select(*INVOICE, parse_invoice_timestamp("invoice_date").alias("time")).where("time is not null").groupBy(*INVOICE, "time").count()
    most = counts.groupBy(*INVOICE).agg(F.sum("count").alias("_all"), F.max(F.struct("count", "time")).alias("_most"))
    return most.where(2 * F.col("_most.count") > F.col("_all")).select(*INVOICE, F.col("_most.time").alias("repaired"))


def repaired_dates(lines: DataFrame) -> DataFrame:
    """Lines whose time differs from their invoice's: ``line_id``, ``parsed`` and ``repaired``."""
    parsed = lines.select("line_id", *INVOICE, parse_invoice_timestamp("invoice_date").alias("parsed"))
    both = parsed.join(invoice_times(lines), INVOICE)
    return both.where(~F.col("parsed").eqNullSafe(F.col("repaired"))).select("line_id", "parsed", "repaired")


def with_repaired_dates(lines: DataFrame) -> DataFrame:
    """The same raw lines with repaired times as text, ready for cleaning."""
    repaired = lines.join(invoice_times(lines), INVOICE, "left")
    differs = F.col("repaired").isNotNull() & ~parse_invoice_timestamp("invoice_date").eqNullSafe(F.col("repaired"))
    text = F.when(differs, F.col("repaired").cast("string")).otherwise(F.col("invoice_date"))
    return repaired.withColumn("invoice_date", text).select(*lines.columns)
