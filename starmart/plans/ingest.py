"""Jobs that take the daily CSV files through bronze and silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starmart.errors import EmptyBatchError, MissingInputError
from starmart.operators.cleaning import silver_invoices
from starmart.plans.gold_jobs import store_gold
from starmart.plans.warehouse import Warehouse
from starmart.session import scratch_path
from starmart.sources import csv_files, layers
from starmart.sources.tables import csv_lines, schema_spec

LEDGER_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("bronze_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()), T.StructField("completed_at", T.TimestampNTZType()),
])


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Text records of every accepted daily CSV file."""
    return csv_files.csv_records(csv_lines(spark, folder))


def rejected_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files rejected whole, with the reason."""
    return csv_files.rejected_files(csv_lines(spark, folder))


def csv_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file record shapes, so bad files are caught before landing."""
    return csv_files.shape_report(csv_lines(spark, folder))


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Header-only files; each would abort its day's run."""
    return csv_files.empty_files(csv_lines(spark, folder))


def land_bronze(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Land all accepted records as bronze by load date; rows stored per date."""
    path = path or scratch_path(spark, "bronze")
    return layers.land_bronze(csv_ingest(spark, folder), path, layers.load_dates(csv_lines(spark, folder)))


def land_csv_files(spark: SparkSession, source: str, path: str) -> DataFrame:
    """Land the CSV files below ``source`` as bronze by load date; rows stored per date."""
    return layers.land_bronze(csv_files.read_folder(spark, source), path)


def csv_folder_ingest(spark: SparkSession, source: str, base: str | None = None, charset: str = "latin1") -> DataFrame:
    """Land a folder of CSV files as bronze below ``base``, with the list of rejected files beside it;
    the stored records, numbered from 1 in each file."""
    base = base or scratch_path(spark, "csv_folder")
    csv_files.rejections(csv_files.folder_records(spark, source, charset)).write.mode("overwrite").parquet(f"{base}/rejected_files")
    layers.write_by_load_date(csv_files.read_folder(spark, source, charset), f"{base}/bronze")
    stored = layers.read_layer(spark, f"{base}/bronze")
    first = stored.groupBy("file_name").agg(F.min("line_id").alias("_first"))
    return stored.join(first, "file_name").select("file_name", (F.col("line_id") - F.col("_first") + 1).alias("record_no"), *csv_files.SOURCE_COLUMNS)


def latest_day_with_records(lines: DataFrame) -> dt.date:
    """The latest load date whose files hold at least one data record: a line after the
    header that isn't empty."""
    day = lines.where("line_no > 1 and length(raw) > 0").agg(F.max("load_date")).first()[0]
    if day is None:
        raise EmptyBatchError("no file holds a data record")
    return day


def refresh_day(spark: SparkSession, lines: DataFrame, spec: DataFrame, base: str,
                day: dt.date | None = None) -> DataFrame:
    """One day's files through bronze and silver to a full rebuild of the four
    gold tables from that day's silver alone; row count per gold table."""
    day = day or latest_day_with_records(lines)
    records = csv_files.csv_records(lines.where(F.col("load_date") == F.lit(day)))
    if not layers.write_by_load_date(records, f"{base}/bronze", [day]):
        raise EmptyBatchError(f"load date {day} has no records to load")
    bronze = layers.read_layer(spark, f"{base}/bronze").where(F.col("load_date") == F.lit(day))
    layers.write_by_load_date(silver_invoices(bronze), f"{base}/silver", [day])
    silver = layers.load_date_scan(layers.read_layer(spark, f"{base}/silver"), day)
    return store_gold(Warehouse(silver), spec, f"{base}/gold")


def warehouse_refresh(spark: SparkSession, folder: str, base: str | None = None,
                      day: dt.date | None = None) -> DataFrame:
    """Full refresh of the warehouse from the latest day of CSV files."""
    base = base or scratch_path(spark, "warehouse")
    return refresh_day(spark, csv_lines(spark, folder), schema_spec(spark, folder), base, day)


def completed_dates(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger of completed load dates (empty when nothing ran yet)."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def load_pending_batches(spark: SparkSession, lines: DataFrame, base: str,
                         dates_per_run: int = 1, stop_after: int | None = None) -> DataFrame:
    """Load every pending load date, in ascending order, through bronze and
    silver, and record each completed date durably in a ledger.

    A date counts as done only once its bronze and silver partitions are
    written and its ledger row is stored, so a run stopped at any point is
    resumed by running again: completed dates are skipped and an interrupted
    date is rewritten (its partitions replaced, never appended to).
    ``dates_per_run`` dates share one write of each layer; ``stop_after``
    stops after that many runs, to simulate an interruption.
    """
    bronze, silver, ledger = f"{base}/bronze", f"{base}/silver", f"{base}/_ledger"
    done = {r["load_date"] for r in completed_dates(spark, ledger).select("load_date").distinct().collect()}
    all_dates = sorted(r["load_date"] for r in lines.select("load_date").distinct().collect())
    pending = [d for d in all_dates if d not in done]
    runs = [pending[i:i + dates_per_run] for i in range(0, len(pending), dates_per_run)]
    for n, chunk in enumerate(runs):
        if stop_after is not None and n >= stop_after:
            break
        in_chunk = F.col("load_date").isin(chunk)
        records = csv_files.csv_records(lines.where(in_chunk))
        layers.write_by_load_date(records, bronze, chunk)
        landed, kept = {}, {}
        stored = _existing_layer(spark, bronze)
        if stored is not None:
            landed = _rows_per_date(stored.where(in_chunk))
            layers.write_by_load_date(silver_invoices(stored.where(in_chunk)), silver, chunk)
            cleaned = _existing_layer(spark, silver)
            kept = _rows_per_date(cleaned.where(in_chunk)) if cleaned is not None else {}
        stamp = dt.datetime.now().replace(microsecond=0)
        rows = [(d, landed.get(d, 0), kept.get(d, 0), stamp) for d in chunk]
        spark.createDataFrame(rows, LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    return completed_dates(spark, ledger).groupBy("load_date").agg(
        F.max_by("bronze_rows", "completed_at").alias("bronze_rows"),
        F.max_by("silver_rows", "completed_at").alias("silver_rows"),
    )


def _existing_layer(spark: SparkSession, path: str) -> DataFrame | None:
    """A layer that may not exist yet (no date has landed a row)."""
    try:
        return layers.read_layer(spark, path)
    except MissingInputError:
        return None


def _rows_per_date(df: DataFrame) -> dict:
    return {r["load_date"]: r["n"] for r in df.groupBy("load_date").agg(F.count(F.lit(1)).alias("n")).collect()}


def daily_batch_resume(spark: SparkSession, folder: str, base: str | None = None,
                       dates_per_run: int = 10) -> DataFrame:
    """Load all pending daily CSV batches, ``dates_per_run`` consecutive dates
    per write (a backfill); bronze and silver rows per date."""
    base = base or scratch_path(spark, "daily")
    return load_pending_batches(spark, csv_lines(spark, folder), base, dates_per_run=dates_per_run)
