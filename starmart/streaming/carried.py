"""Streams whose results depend on lines of several batches: buying sessions, and returns
without matching purchases.

Each batch holds whole load dates, in ascending order. Its lines join those that earlier
batches left open, and what no later line can change is finished. Which sale times can
still arrive follows from the load date, not from the latest sale time seen,
so a mistyped year neither ends a session early nor makes other lines late.

Open lines are stored beside the results in two alternating places: a batch reads the place that
the batch before it wrote, so a batch that runs again starts from the same lines.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.measures import amount, line_value, total, units
from starmart.operators.cleaning import dedup_groups, silver_invoices, staged_lines, typed_groups
from starmart.operators.returns import is_return
from starmart.streaming.jobs import for_each_batch, run_to_end, write_batch

SESSION_GAP = dt.timedelta(days=7)
RETURN_WINDOW = dt.timedelta(days=30)
MAX_LATENESS_DAYS = 2


@dataclass(frozen=True)
class CarriedJob:
    """``lines`` takes from a batch what is kept of it. ``merged`` joins it with the open lines, and
    adds ``ended``, given the earliest sale time that can still arrive. ``result`` makes the final rows of
    the lines that have ended, or of the open ones."""

    lines: Callable[[DataFrame], DataFrame]
    merged: Callable[[DataFrame, Column], DataFrame]
    result: Callable[[DataFrame, bool], DataFrame]


def on_time(lines: DataFrame) -> DataFrame:
    """Lines that were delivered at most two days after their sale day."""
    return lines.where(F.datediff("load_date", F.to_date("invoice_date")) <= MAX_LATENESS_DAYS)


def _place(out: str, batch_id: int) -> str:
    return f"{out}/open/{batch_id % 2}"


def run_carried(job: CarriedJob, stream: DataFrame, out: str, checkpoint: str) -> None:
    """Run ``job`` over everything available now; a later call resumes."""
    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A job may read them more than once.
        new = cleaned = job.lines(batch).persist()
        through = batch.agg(F.max("load_date").alias("through"))
        if batch_id:
            new = new.unionByName(spark.read.parquet(_place(out, batch_id - 1)).where("not ended").select(*new.columns))
            through = through.unionByName(spark.read.parquet(f"{out}/progress").where(F.col("batch_id") < batch_id).select("through"))
        latest = through.agg(F.max("through")).first()[0]
        horizon = F.date_sub(F.lit(latest).cast("date"), MAX_LATENESS_DAYS).cast("timestamp_ntz")
        job.merged(new, horizon).write.mode("overwrite").parquet(_place(out, batch_id))
        write_batch(job.result(spark.read.parquet(_place(out, batch_id)), True), batch_id, f"{out}/finished")
        cleaned.unpersist()
        write_batch(spark.range(1).select(F.lit(latest).cast("date").alias("through")), batch_id, f"{out}/progress")

    run_to_end(for_each_batch(stream, store), checkpoint)


def read_carried(job: CarriedJob, spark: SparkSession, out: str) -> DataFrame:
    """The finished rows of all batches, and those that are still open as they stand."""
    last = spark.read.parquet(f"{out}/progress").agg(F.max("batch_id")).first()[0]
    still_open = job.result(spark.read.parquet(_place(out, last)), False)
    return spark.read.schema(still_open.schema).parquet(f"{out}/finished").select(*still_open.columns).unionByName(still_open)


def purchases(batch: DataFrame) -> DataFrame:
    """Lines and their value per customer, time and invoice."""
    named = on_time(silver_invoices(batch, columns=["customer_id", "invoice", "invoice_date", "quantity", "price"])).where(F.col("customer_id").isNotNull())
    return named.groupBy("customer_id", "invoice_date", "invoice").agg(
        F.count(F.lit(1)).alias("lines"), total(line_value()).alias("value"))


def in_sessions(rows: DataFrame, horizon: Column) -> DataFrame:
    """Add each purchase's ``session_start``, and whether its session has ``ended``.

    Sessions are found over the different times of a customer. These are whole minutes or
    seconds, so even a customer with very many lines has few."""
    customer = Window.partitionBy("customer_id")
    in_order = customer.orderBy("invoice_date")
    begins = F.lag("invoice_date").over(in_order).isNull() | (F.col("invoice_date") - F.lag("invoice_date").over(in_order) > F.lit(SESSION_GAP))
    times = rows.select("customer_id", "invoice_date").distinct().withColumn("_begins", F.when(begins, F.col("invoice_date")))
    times = times.withColumn("session_start", F.max("_begins").over(in_order))
    end = F.max("invoice_date").over(Window.partitionBy("customer_id", "session_start"))
    times = times.withColumn("ended", end + F.lit(SESSION_GAP) < horizon).drop("_begins")
    return rows.join(times, ["customer_id", "invoice_date"])


def sessions(rows: DataFrame, ended: bool) -> DataFrame:
    """One row per session."""
    per_invoice = rows.where(F.col("ended") == ended).groupBy("customer_id", "session_start", "invoice").agg(
        F.max("invoice_date").alias("last"), F.sum("lines").alias("lines"), total("value").alias("value"))
    return per_invoice.groupBy("customer_id", "session_start").agg(
        F.max("last").alias("session_end"), F.count(F.lit(1)).alias("invoices"),
        F.sum("lines").alias("lines"), amount(total("value")).alias("revenue"))


def sales_and_returns(batch: DataFrame) -> DataFrame:
    """Lines of named customers that were sold or returned, with their units."""
    typed = on_time(typed_groups(dedup_groups(staged_lines(batch)))).where(F.col("customer_id").isNotNull())
    return typed.where(F.col("ok_measures") | is_return()).select(
        "line_id", "customer_id", "stock_code", "invoice_date", F.abs("quantity").alias("units"), (~F.col("ok_measures")).alias("returned"))


def still_needed(rows: DataFrame, horizon: Column) -> DataFrame:
    """A return has ended once all sales before it have arrived, a sale once no later return can reach it."""
    reach = F.when(F.col("returned"), F.col("invoice_date")).otherwise(F.col("invoice_date") + F.lit(RETURN_WINDOW))
    return rows.withColumn("ended", reach < horizon)


def explained_returns(rows: DataFrame, ended: bool) -> DataFrame:
    """Each return with the units that its customer bought of the product in the 30 days before it.

    Both sides meet in stretches of 30 days, so a return is compared with two of them at most."""
    stretch = F.floor(F.datediff(F.to_date("invoice_date"), F.lit("1970-01-01")) / 30)
    returns = rows.where(F.col("returned") & (F.col("ended") == ended))
    wanted = returns.select("line_id", "customer_id", "stock_code", F.col("invoice_date").alias("_upto"), F.explode(F.array(stretch, stretch - 1)).alias("_stretch"))
    sales = rows.where(~F.col("returned")).select("customer_id", "stock_code", "invoice_date", "units", stretch.alias("_stretch"))
    within = (F.col("invoice_date") <= F.col("_upto")) & (F.col("invoice_date") + F.lit(RETURN_WINDOW) >= F.col("_upto"))
    sold = wanted.join(sales, ["customer_id", "stock_code", "_stretch"]).where(within).groupBy("line_id").agg(units("units").alias("sold"))
    sold_units = F.coalesce("sold", F.lit(0.0))
    return returns.join(sold, "line_id", "left").select(
        "line_id", F.col("units").alias("returned_units"), sold_units.alias("sold_units"), (sold_units >= F.col("units")).alias("explained"))


CUSTOMER_SESSIONS = CarriedJob(purchases, in_sessions, sessions)
UNEXPLAINED_RETURNS = CarriedJob(sales_and_returns, still_needed, explained_returns)
