import pytest
from pyspark.sql import functions as F

from starmart.operators.quality import quality_counts
from starmart.operators.cleaning import keep_first, silver_invoices
from starmart.sources import csv_files
from starmart.sources.tables import SHUFFLE_SETTING, SPLIT_SETTING, csv_lines, invoice_lines
from starmart.streaming import jobs
from tests.compare import data_dir


def _stage(df, target, dates):
    df.where(F.col("load_date").isin(dates)).coalesce(1).write.mode("append").parquet(target)


def _days(df):
    return sorted(r["load_date"] for r in df.select("load_date").distinct().collect())


@pytest.fixture()
def lines(spark):
    return invoice_lines(spark, data_dir("sf0.001"))


def test_quality_stream_survives_restart(spark, workdir, lines):
    days = _days(lines)
    half = len(days) // 2
    arrivals, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    _stage(lines, arrivals, days[:half // 2])
    _stage(lines, arrivals, days[half // 2:half])
    jobs.stream_quality_counts(jobs.arriving_files(spark, arrivals, jobs.INVOICE_LINES_SCHEMA), out, ckpt)
    _stage(lines, arrivals, days[half:])
    jobs.stream_quality_counts(jobs.arriving_files(spark, arrivals, jobs.INVOICE_LINES_SCHEMA), out, ckpt)
    got = jobs.read_quality_counts(spark, out).select(*quality_counts(lines).columns)
    expected = quality_counts(lines)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_dedup_stream_equals_batch_dedup(spark, workdir, lines):
    days = _days(lines)
    arrivals, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    for i in range(0, len(days), 40):
        _stage(lines, arrivals, days[i:i + 40])
    jobs.stream_dedup(jobs.arriving_files(spark, arrivals, jobs.INVOICE_LINES_SCHEMA), out, ckpt)
    got = jobs.read_stream_dedup(spark, out)
    cols = ["line_id", "load_date", *jobs.SOURCE_COLUMNS]
    expected = keep_first(lines.select(*cols), jobs.SOURCE_COLUMNS).select("line_id", "load_date")
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_daily_revenue_stream_drops_late_lines(spark, workdir, lines):
    days = _days(lines)
    arrivals, out, ckpt = f"{workdir}/in", f"{workdir}/out", f"{workdir}/ckpt"
    for i in range(0, len(days), 60):
        _stage(lines, arrivals, days[i:i + 60])
    jobs.stream_daily_revenue(jobs.arriving_files(spark, arrivals, jobs.INVOICE_LINES_SCHEMA), out, ckpt)
    silver = silver_invoices(lines)
    lag = F.datediff("load_date", F.to_date("invoice_date"))
    expected = {r["day"]: r["n"] for r in silver.where(lag <= 2).groupBy(
        F.to_date("invoice_date").alias("day")).agg(F.count("*").alias("n")).collect()}
    got = {r["day"]: r["lines"] for r in jobs.read_daily_revenue(spark, out).collect()}
    assert got == expected
    late = sum(r["lines"] for r in jobs.read_late_lines(spark, out).collect())
    assert late == silver.where(lag > 2).count()


def test_bronze_stream_lands_each_file_once(spark, workdir):
    src = csv_lines(spark, data_dir("sf0.001"))
    days = _days(src)
    arrivals, bronze, ckpt = f"{workdir}/in", f"{workdir}/bronze", f"{workdir}/ckpt"
    _stage(src, arrivals, days[: len(days) // 2])
    jobs.stream_bronze_ingest(jobs.arriving_files(spark, arrivals, jobs.CSV_LINES_SCHEMA), bronze, ckpt)
    _stage(src, arrivals, days[len(days) // 2:])
    jobs.stream_bronze_ingest(jobs.arriving_files(spark, arrivals, jobs.CSV_LINES_SCHEMA), bronze, ckpt)
    got = jobs.read_stream_bronze(spark, bronze).select("line_id", "file_name", "load_date", *jobs.SOURCE_COLUMNS)
    expected = csv_files.csv_records(src)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_all_files_of_a_delivery_are_one_batch(spark, workdir, lines):
    lines.repartition(5, "line_id").write.parquet(f"{workdir}/in")
    stream = jobs.arriving_files(spark, f"{workdir}/in", jobs.INVOICE_LINES_SCHEMA, files_per_trigger=None)
    jobs.stream_quality_counts(stream, f"{workdir}/out", f"{workdir}/ckpt")
    assert spark.read.parquet(f"{workdir}/out").select("batch_id").distinct().count() == 1
    assert jobs.read_quality_counts(spark, f"{workdir}/out").exceptAll(quality_counts(lines)).count() == 0


def test_shuffles_of_a_batch_get_partitions_by_its_size(spark, workdir):
    found = []

    def store(batch, batch_id):
        found.append((batch.rdd.getNumPartitions(), int(batch.sparkSession.conf.get(SHUFFLE_SETTING))))

    before = spark.conf.get(SPLIT_SETTING)
    try:
        spark.conf.set(SPLIT_SETTING, "4k")
        spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet").write.parquet(f"{workdir}/arrivals")
        stream = jobs.arriving_files(spark, f"{workdir}/arrivals", jobs.INVOICE_LINES_SCHEMA, files_per_trigger=None)
        jobs.run_to_end(jobs.for_each_batch(stream, store), f"{workdir}/checkpoint")
    finally:
        spark.conf.set(SPLIT_SETTING, before)
    assert found and all(partitions >= 2 * parts > 16 for parts, partitions in found)


def test_daily_revenue_stream_cleans_only_the_columns_it_uses(spark, workdir, lines, monkeypatch):
    cleaned = []

    def noted(*args, **kwargs):
        cleaned.append(silver_invoices(*args, **kwargs))
        return cleaned[-1]

    monkeypatch.setattr(jobs, "silver_invoices", noted)
    _stage(lines, f"{workdir}/in", _days(lines)[:9])
    jobs.stream_daily_revenue(jobs.arriving_files(spark, f"{workdir}/in", jobs.INVOICE_LINES_SCHEMA), f"{workdir}/out", f"{workdir}/ckpt")
    assert [set(c.columns) for c in cleaned] == [{"line_id", "load_date", "invoice_date", "quantity", "price"}]
