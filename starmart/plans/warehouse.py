"""Warehouse jobs over landed invoice lines: silver, dimensions, fact and the
reports read from them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import EmptyBatchError
from starmart.functions.text import SOURCE_COLUMNS
from starmart.operators import cleaning, dimensions, facts, quality, reports
from starmart.session import scratch_path
from starmart.sources import layers
from starmart.sources.tables import invoice_lines

#: Source fields of reports that need no customer or product.
DATED_SALES = ("invoice_date", "quantity", "price")


class Warehouse:
    """Silver lines and the star schema built from them, over all load dates
    of a folder's ``invoice_lines`` (or a given silver frame).

    The frames are built lazily and once per instance, so a job that needs the
    fact and its dimensions plans the dimensions a single time. Silver is
    persisted because the dimension builds, the key checks and the fact all
    read it; a lost block is recomputed from its deterministic lineage. The
    dimensions (one row per member) are persisted for the same reason.
    """

    def __init__(self, silver: DataFrame, date_match: str = "date",
                 start: dt.date = dimensions.CALENDAR_START, end: dt.date = dimensions.CALENDAR_END,
                 unknown: dt.date = dimensions.UNKNOWN_DATE, reuse: bool = True):
        self.spark = silver.sparkSession
        self.silver = silver.persist() if reuse else silver
        self.date_match = date_match
        self.start, self.end, self.unknown = start, end, unknown
        self._dims = {}
        self._checked = False

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, columns=SOURCE_COLUMNS, **kwargs) -> "Warehouse":
        """``columns`` are the source fields that the job needs of silver."""
        return cls(cleaning.silver_invoices(invoice_lines(spark, folder), columns=columns), **kwargs)

    @property
    def dim_date(self) -> DataFrame:
        if "date" not in self._dims:
            self._dims["date"] = dimensions.dim_date(self.spark, self.start, self.end, self.unknown)
        return self._dims["date"]

    @property
    def dim_customer(self) -> DataFrame:
        if "customer" not in self._dims:
            self._dims["customer"] = dimensions.dim_customer(self.silver, check=False).persist()
        return self._dims["customer"]

    @property
    def dim_product(self) -> DataFrame:
        if "product" not in self._dims:
            self._dims["product"] = dimensions.dim_product(self.silver, check=False).persist()
        return self._dims["product"]

    def check(self) -> None:
        """Run every load check in one job: surrogate and natural keys of each
        dimension are unique (so every lookup is many-to-one), and every
        customer and product of silver has a dimension member."""
        if self._checked:
            return
        repeated = (
            quality.repeated_values(self.dim_date, "Dim_Date", ["DateKey", "InvoiceDate"])
            .unionByName(quality.repeated_values(self.dim_customer, "Dim_Customer", ["CustomerKey", "CustomerID"]))
            .unionByName(quality.repeated_values(self.dim_product, "Dim_Product", ["ProductKey", "ProductID"]))
            .where(F.col("repeated_values") > 0)
            .select(F.concat_ws(".", "table_name", "column_name").alias("problem"),
                    F.col("repeated_values").cast("string").alias("value"))
        )
        orphans = facts.orphan_keys(self.silver, self.dim_customer, self.dim_product).select(
            F.concat(F.lit("unresolved "), F.col("missing_key")).alias("problem"), "value")
        quality.enforce(repeated.unionByName(orphans), "warehouse load check failed")
        self._checked = True

    @property
    def fact(self) -> DataFrame:
        if "fact" not in self._dims:
            self._dims["fact"] = self.fact_with()
        return self._dims["fact"]

    @property
    def dated_sales(self) -> DataFrame:
        """The fact's ``line_id``, ``DateKey``, ``Quantity`` and ``Price``, for reports that need no
        customer or product: one pass over silver without a shuffle for keys."""
        lines = facts.date_key_lookup(self.silver, self.dim_date, date_match=self.date_match)
        lines = facts.unknown_member_fill(
            lines, self.dim_date, self.unknown, dimensions.unknown_key(self.start, self.end, self.unknown))
        return lines.select("line_id", "DateKey", F.col("quantity").alias("Quantity"), F.col("price").alias("Price"))

    def fact_with(self, carry=()) -> DataFrame:
        """The fact, keeping the named silver columns after its own; the load
        checks run first."""
        self.check()
        return facts.fact_invoice(
            self.silver, self.dim_date, self.dim_customer, self.dim_product,
            date_match=self.date_match, unknown=self.unknown, check=False,
            unknown_key=dimensions.unknown_key(self.start, self.end, self.unknown), carry=carry,
        )

    def tables(self) -> dict[str, DataFrame]:
        """The four gold tables by stored name; building them runs every
        uniqueness and integrity check."""
        self.check()
        return {"Dim_Date": self.dim_date, "Dim_Customer": self.dim_customer,
                "Dim_Product": self.dim_product, "Fact_Invoice": self.fact}


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed silver lines of every load date."""
    return cleaning.silver_invoices(invoice_lines(spark, folder))


def silver_invoices(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Clean every load date, store the silver lines by load date (replacing the dates
    that are cleaned again and no other) and return them as stored; fails when
    there is no line to clean."""
    days = layers.load_dates(invoice_lines(spark, folder))
    if not days:
        raise EmptyBatchError("no landed line to clean")
    path = path or scratch_path(spark, "silver")
    silver = cleaned_lines(spark, folder)
    layers.write_by_load_date(silver, path, days)
    return layers.read_layer(spark, path, silver.schema).select(*silver.columns)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The default calendar dimension."""
    return dimensions.dim_date(spark)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension over all load dates; fails if a key repeats."""
    return dimensions.dim_customer(cleaned_lines(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension over all load dates; fails if a key repeats."""
    return dimensions.dim_product(cleaned_lines(spark, folder))


def fact_invoice(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice fact over all load dates."""
    return Warehouse.from_folder(spark, folder).fact


def best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products with the most units sold."""
    wh = Warehouse.from_folder(spark, folder)
    return reports.best_sellers(wh.fact, wh.dim_product, k=10)


def top_revenue_months(spark: SparkSession, folder: str) -> DataFrame:
    """Three calendar months with the highest revenue."""
    wh = Warehouse.from_folder(spark, folder, DATED_SALES, reuse=False)
    return reports.top_revenue_months(wh.dated_sales, wh.dim_date, k=3)


def month_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of December 2009."""
    wh = Warehouse.from_folder(spark, folder, DATED_SALES, reuse=False)
    return reports.month_revenue(wh.dated_sales, wh.dim_date, 2009, 12)


def filter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines of December 2010."""
    wh = Warehouse.from_folder(spark, folder, DATED_SALES, reuse=False)
    return reports.filter_period(wh.dated_sales, wh.dim_date, 2010, 12)


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and lines per calendar month."""
    wh = Warehouse.from_folder(spark, folder, DATED_SALES, reuse=False)
    return reports.grouped_sum(wh.dated_sales, wh.dim_date)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue rows in chronological order with their position."""
    monthly = grouped_sum(spark, folder).select("Year", "Month", "revenue")
    return reports.sort_rows(monthly, ["Year", "Month"])


def top_k(spark: SparkSession, folder: str) -> DataFrame:
    """Five named customers with the highest revenue."""
    wh = Warehouse.from_folder(spark, folder)
    return reports.top_customers(wh.fact, wh.dim_customer, k=5)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fact lines joined to the product dimension."""
    wh = Warehouse.from_folder(spark, folder)
    return reports.star_join(wh.fact, wh.dim_product)


def revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the customer's country."""
    wh = Warehouse.from_folder(spark, folder)
    return reports.revenue_by_country_month(wh.fact, wh.dim_customer, wh.dim_date)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month with yearly subtotals and a grand total."""
    wh = Warehouse.from_folder(spark, folder, DATED_SALES, reuse=False)
    return reports.revenue_rollup(wh.dated_sales, wh.dim_date)


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-invoice customer, time, lines, units and value."""
    return reports.invoice_totals(cleaned_lines(spark, folder))


def line_total(spark: SparkSession, folder: str) -> DataFrame:
    """Value of each silver line."""
    from starmart.functions.measures import line_total as value
    return cleaned_lines(spark, folder).select("line_id", value().alias("LineTotal"))


def quality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch data-quality counts of cleaning."""
    return quality.quality_counts(invoice_lines(spark, folder))
