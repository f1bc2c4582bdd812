import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.errors import EmptyBatchError
from starmart.operators import dimensions
from starmart.operators.cleaning import silver_invoices
from starmart.plans import gold_jobs, ingest, lines, warehouse
from starmart.sources import csv_files
from starmart.sources.tables import csv_lines, invoice_lines, schema_spec
from tests.compare import data_dir


def _rows(df, order="line_id"):
    return [tuple(r) for r in df.orderBy(order).collect()]


def test_refresh_of_an_empty_day_fails(spark, workdir):
    src = csv_lines(spark, data_dir("sf0.001"))
    empty = csv_files.empty_files(src).first()
    if empty is None:
        pytest.skip("no header-only file at this scale")
    only_empty = src.join(csv_files.empty_files(src).select("file_name"), "file_name", "left_semi")
    with pytest.raises(EmptyBatchError):
        ingest.refresh_day(spark, only_empty, schema_spec(spark, data_dir("sf0.001")), workdir, empty["load_date"])


def test_dimension_upsert_keeps_keys_and_matches_full_build(spark, workdir):
    folder = data_dir("sf0.001")
    merged = gold_jobs.dimension_upsert(spark, folder, workdir, dates_per_merge=5)
    full = dimensions.dim_customer(silver_invoices(invoice_lines(spark, folder)))
    assert _rows(merged, "CustomerKey") == _rows(full, "CustomerKey")
    silver = silver_invoices(invoice_lines(spark, folder))
    # A later snapshot whose write broke off: some rows, no success marker.
    broken = f"{workdir}/{gold_jobs.INCREMENTAL_CUSTOMERS}/version={2**62}"
    full.limit(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(broken)
    assert gold_jobs.merge_customers(spark, workdir, silver.where(F.col("load_date") >= dt.date(2011, 1, 1))) == 0
    last_days = sorted(r["load_date"] for r in silver.select("load_date").distinct().collect())[-8:]
    daily = gold_jobs.dimension_upsert(spark, folder, f"{workdir}/daily", split=last_days[0], dates_per_merge=1)
    assert _rows(daily, "CustomerKey") == _rows(full, "CustomerKey")


def test_pii_split_keeps_a_random_secret(spark, workdir):
    folder = data_dir("odd")
    tokens = [sorted(map(tuple, gold_jobs.pii_split(spark, folder, f"{workdir}/{base}").collect())) for base in "aab"]
    assert tokens[0] == tokens[1] != tokens[2]


def test_a_date_that_ends_up_empty_leaves_every_layer(spark, workdir):
    """Made-up lines: on a second delivery, the only line of one date is no longer valid."""
    columns = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")
    schema = "line_id long, load_date date, " + ", ".join(f"{c} string" for c in columns)
    row = lambda line_id, day, quantity: (line_id, dt.date(2011, 1, day), "1", "A", "LAMP", quantity, "1/2/2011 9:30", "2.5", "7", "Spain")
    for number, quantity in enumerate(("1", "0", "0")):
        rows = [row(1, 3, quantity), row(2, 4, "5")]
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{number}/invoice_lines.parquet")
        silver = warehouse.silver_invoices(spark, f"{workdir}/{number}", f"{workdir}/silver")
        dropped = lines.rejected_rows_log(spark, f"{workdir}/{number}", f"{workdir}/dropped")
        gold_jobs.pii_split(spark, f"{workdir}/{number}", f"{workdir}/pii")
        public = spark.read.parquet(f"{workdir}/pii/silver_public")
        valid = [1, 2] if quantity == "1" else [2]
        assert [r["line_id"] for r in silver.orderBy("line_id").collect()] == valid
        assert [r["line_id"] for r in public.orderBy("line_id").collect()] == valid
        assert [r["line_id"] for r in dropped.collect()] == [i for i in (1, 2) if i not in valid]
