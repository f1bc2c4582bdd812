"""Adding delivered days to a stored warehouse without rebuilding it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions, facts, quality
from starmart.operators.cleaning import silver_invoices
from starmart.operators.sequence import dense_keys
from starmart.plans.warehouse import Warehouse
from starmart.session import scratch_path
from starmart.sources import commits, csv_files, gold, layers
from starmart.sources.tables import csv_lines, invoice_lines

#: Each dimension's surrogate and natural key, the lines' column for it, and its attributes from the lines.
MEMBERS = {
    "Dim_Customer": ("CustomerKey", "CustomerID", "customer_id", {"Country": "country"}),
    "Dim_Product": ("ProductKey", "ProductID", "stock_code", {"Description": "description", "Price": "price"}),
}


def store_first_load(spark: SparkSession, lines: DataFrame, base: str) -> commits.Commit:
    """Build the four tables from landed lines and commit them, unless ``base`` already holds a warehouse."""
    state = commits.latest(spark, base)
    if state.number:
        return state
    warehouse = Warehouse(silver_invoices(lines))
    tables = warehouse.tables() | {"Fact_Invoice": warehouse.fact_with(carry=["load_date"])}
    added = {name: commits.stage(df, base, name) for name, df in tables.items()}
    return commits.commit(spark, base, state, added, map(str, layers.load_dates(lines)))


def new_members(silver: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """The members of ``silver`` that the stored dimension lacks, under the next keys in
    the order they were first seen."""
    key, natural, column, attributes = MEMBERS[name]
    seen = dimensions.first_seen_members(silver, column, attributes)
    unknown = seen.join(stored, seen[column].eqNullSafe(stored[natural]), "left_anti")
    top = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    keyed = dense_keys(unknown.withColumnRenamed(column, natural), ["first_seen"], "_key")
    return keyed.withColumn(key, (F.col("_key") + F.lit(top)).cast("int")).select(
        *[(F.col(f.name) if f.name in (key, natural, *attributes) else F.lit(None)).cast(f.dataType).alias(f.name) for f in gold.GOLD_SCHEMAS[name]])


def load_deliveries(spark: SparkSession, lines: DataFrame, base: str, dates_per_commit: int = 31) -> commits.Commit:
    """Load every delivered date that the warehouse below ``base`` lacks, in ascending order.

    ``dates_per_commit`` dates go through bronze and silver and become visible in the four tables by
    one commit. Stored members and fact lines never change. As line ids grow with load
    dates, the keys don't depend on how many dates share a commit. A load that stopped anywhere
    is resumed by calling this again; loaded dates are skipped."""
    state = commits.latest(spark, base)
    pending = [day for day in layers.load_dates(lines) if str(day) not in state.loaded]
    for start in range(0, len(pending), dates_per_commit):
        days = pending[start:start + dates_per_commit]
        batch = F.col("load_date").isin(days)
        layers.write_by_load_date(csv_files.csv_records(lines.where(batch)), f"{base}/bronze", days)
        bronze = layers.read_layer(spark, f"{base}/bronze").where(batch)
        layers.write_by_load_date(silver_invoices(bronze), f"{base}/silver", days)
        silver = layers.read_layer(spark, f"{base}/silver").where(batch)
        added = {}
        if not silver.isEmpty():
            whole = {}
            for name, (key, natural, *_) in MEMBERS.items():
                stored = commits.read(spark, state, name)
                added[name] = commits.stage(new_members(silver, stored, name), base, name)
                whole[name] = stored.unionByName(spark.read.parquet(added[name]))
                quality.check_unique(whole[name], name, [key, natural])
            fact = facts.fact_invoice(silver, commits.read(spark, state, "Dim_Date"), whole["Dim_Customer"], whole["Dim_Product"], carry=["load_date"])
            added["Fact_Invoice"] = commits.stage(fact, base, "Fact_Invoice")
        state = commits.commit(spark, base, state, added, map(str, days))
    return state


def incremental_warehouse_load(spark: SparkSession, folder: str, base: str | None = None, dates_per_commit: int = 31) -> DataFrame:
    """Store the warehouse of the landed lines, add every day of CSV files to it, and return the
    fact lines of those days as stored."""
    base = base or scratch_path(spark, "warehouse")
    store_first_load(spark, invoice_lines(spark, folder), base)
    deliveries = csv_lines(spark, folder)
    state = load_deliveries(spark, deliveries, base, dates_per_commit)
    fact = commits.read(spark, state, "Fact_Invoice").where(F.col("load_date").isin(layers.load_dates(deliveries)))
    return fact.select("line_id", "load_date", "DateKey", "CustomerKey", "ProductKey", "Quantity", "Price", "LineTotal")
