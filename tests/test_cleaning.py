import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starmart.operators.cleaning import silver_invoices
from starmart.operators.quality import quality_counts, rejected_lines
from starmart.plans import lines, lines_sql, warehouse, warehouse_sql
from starmart.sources.tables import DEFAULT_SPLIT, SHUFFLE_SETTING, SPLIT_BYTES, SPLIT_SETTING, invoice_lines
from tests.compare import assert_same_rows, data_dir

D = dt.date(2010, 2, 3)
COLS = "line_id long, load_date date, invoice string, stock_code string, description string, " \
       "quantity string, invoice_date string, price string, customer_id string, country string"

# Made-up invoice lines covering each cleaning rule (one batch).
EDGE_LINES = [
    (1, D, "1001", "MUG", "Café mug", "6", "12/1/2009 7:45", "2.50", "cust1", "France"),
    (2, D, "1001", "FRAME", '7" frame, oak', "2", "12/1/2009 7:45", "10.00", "cust1", "France"),
    (3, D, "1001", "MUG", "Café mug", "6", "2009-12-01 07:45:00", "2.50", "cust1", "France"),
    (4, D, "1001", "MUG", "Café mug", "6", "12/1/2009 7:45", "2.5", "cust1", "France"),
    (5, D, "1002", "MUG", "Mug (new)", "1", "1/5/2010 0:00", "3.00", "cust1", "Spain"),
    (6, D, "1003", "FRAME", "Frame", "4", "13/01/2010 9:00", "10.00", None, "Italy"),
    (7, D, "1004", "LAMP", "Lamp", "1", "2/1/2010 10:00", "20.00", "NA", "Norway"),
    (8, D, None, "LAMP", "Lamp", "3", "2/1/2010 10:00", "20.00", "cust2", "Malta"),
    (9, D, "1005", "MUG", "Café mug", "-2", "2/2/2010 11:00", "2.50", "cust2", "Malta"),
    (10, D, "1006", "MUG", "Café mug", "1", "2/2/2010 11:00", "0", "cust2", "Malta"),
    (11, D, "1007", "MUG", "Café mug", "two", "2/2/2010 11:00", "2.50", "cust2", "Malta"),
    (12, D, "1008", "MUG", "Café mug", "1", "2/30/2010 11:00", "2.50", "cust2", "Malta"),
    (13, D, "1009", "LAMP", "Lamp", "1", "7/28/2025 0:00", "5.00", "cust3", "Malta"),
    (14, D, " ", "LAMP", "Lamp", "1", "7/28/2025 0:00", "5.00", "cust3", "Malta"),
    (15, D, "", "LAMP", "Lamp", "1", "7/28/2025 0:00", "5.00", "cust3", "Malta"),
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_LINES, COLS)


def test_silver_keeps_expected_lines(edge):
    silver = silver_invoices(edge)
    assert sorted(r["line_id"] for r in silver.collect()) == [1, 2, 4, 5, 6, 7, 13, 14]
    row = silver.where("line_id = 7").first()
    assert row["customer_id"] is None and row["invoice"] == "1004"
    assert silver.where("line_id = 14").first()["invoice"] == " "
    assert dict(silver.dtypes)["invoice_date"] == "timestamp_ntz"


def test_silver_keeps_missing_keys_when_asked(edge):
    silver = silver_invoices(edge, drop_missing_key=False)
    assert 8 in {r["line_id"] for r in silver.collect()}


def test_quality_counts_of_edge_batch(edge):
    row = quality_counts(edge).first().asDict()
    assert row == {
        "load_date": D, "rows_in": 15, "bad_dates": 1, "missing_keys": 2, "dup_key_rows": 4,
        "dup_rows": 2, "rows_after_dedup": 11, "invalid_measures": 3, "rows_out": 8,
    }


def test_rejected_reasons_of_edge_batch(edge):
    got = {r["line_id"]: r["reason"] for r in rejected_lines(edge).collect()}
    assert got == {3: "duplicate", 8: "missing_key", 9: "invalid_measure", 10: "invalid_measure",
                   11: "invalid_measure", 12: "bad_date", 15: "missing_key"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_silver_and_counts_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(warehouse.silver_invoices(spark, folder), warehouse_sql.SILVER_INVOICES_SQL, folder)
    assert_same_rows(warehouse.quality_counts(spark, folder), warehouse_sql.QUALITY_COUNTS_SQL, folder)
    assert_same_rows(lines.rejected_rows_log(spark, folder), lines_sql.REJECTED_ROWS_LOG_SQL, folder)


def test_cleaning_laws(spark):
    raw = invoice_lines(spark, data_dir("sf0.01"))
    counts = quality_counts(raw).collect()
    for r in counts:
        assert r["rows_in"] - r["bad_dates"] - r["missing_keys"] >= r["rows_after_dedup"]
        assert r["rows_out"] == r["rows_after_dedup"] - r["invalid_measures"]
    silver_ids = silver_invoices(raw).select("line_id")
    rejected = rejected_lines(raw)
    assert silver_ids.join(rejected, "line_id").count() == 0
    assert silver_ids.count() + rejected.count() == raw.count()
    by_reason = {(r["load_date"], r["reason"]): r["n"] for r in
                 rejected.groupBy("load_date", "reason").agg(F.count("*").alias("n")).collect()}
    for r in counts:
        gap = r["rows_in"] - r["bad_dates"] - r["missing_keys"] - r["rows_after_dedup"]
        assert by_reason.get((r["load_date"], "bad_date"), 0) == r["bad_dates"]
        assert by_reason.get((r["load_date"], "missing_key"), 0) == r["missing_keys"]
        assert by_reason.get((r["load_date"], "duplicate"), 0) == gap
        assert by_reason.get((r["load_date"], "invalid_measure"), 0) == r["invalid_measures"]


@pytest.mark.parametrize("name", [
    "drop_bad_timestamps", "drop_missing_key", "duplicate_key_count", "duplicate_row_count", "dedup_exact",
    "dedup_by_key", "filter_positive_measures", "project_rename", "surrogate_key_sorted",
    "surrogate_key_first_seen", "late_arrival_report", "load_date_scan",
])
def test_line_jobs_match_sql(spark, name):
    folder = data_dir("odd")
    sql = getattr(lines_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(lines, name)(spark, folder), sql, folder)


def test_keep_missing_keys_keeps_every_line(spark):
    folder = data_dir("sf0.001")
    assert lines.drop_missing_key(spark, folder, keep_missing=True).count() == invoice_lines(spark, folder).count()


def test_tasks_read_small_parts_of_the_lines_unless_set_otherwise(spark):
    before = spark.conf.get(SPLIT_SETTING)
    try:
        for given, kept in ((DEFAULT_SPLIT, str(SPLIT_BYTES)), ("32m", "32m")):
            spark.conf.set(SPLIT_SETTING, given)
            invoice_lines(spark, data_dir("sf0.001"))
            assert spark.conf.get(SPLIT_SETTING) == kept
    finally:
        spark.conf.set(SPLIT_SETTING, before)


def test_shuffles_get_more_partitions_for_a_larger_table(spark):
    before = spark.conf.get(SPLIT_SETTING)
    try:
        spark.conf.set(SPLIT_SETTING, "4k")
        parts = invoice_lines(spark, data_dir("sf0.001")).rdd.getNumPartitions()
        assert parts > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert int(spark.conf.get(SHUFFLE_SETTING)) >= 2 * parts
    finally:
        spark.conf.set(SPLIT_SETTING, before)
        spark.conf.unset(SHUFFLE_SETTING)


@pytest.mark.parametrize("columns", [["invoice_date"], ["invoice", "quantity"], ["price", "customer_id", "country"]])
def test_fewer_columns_give_the_same_lines(edge, columns):
    whole = silver_invoices(edge).select("line_id", "load_date", *columns)
    assert sorted(map(str, silver_invoices(edge, columns=columns).select(*whole.columns).collect())) == sorted(map(str, whole.collect()))


def test_texts_that_are_only_compared_are_not_shuffled(edge):
    plan = silver_invoices(edge, columns=["invoice_date"])._jdf.queryExecution().optimizedPlan().toString()
    grouped = plan.split("Aggregate [", 1)[1].split("]", 1)[0]
    assert "_compared" in grouped and not re.search("description|country|customer_id", grouped)


def test_moved_and_missing_texts_stay_different(spark):
    # Made-up lines that differ only in where a text ends, or in which field is missing.
    texts = [("ab", "c"), ("a", "bc"), ("ab", None), (None, "ab"), ("-", "c"), (None, "c"), ("1:a", "c")]
    rows = [(i, D, "1001", code, text, "6", "12/1/2009 7:45", "2.50", "cust1", "France") for i, (code, text) in enumerate(texts)]
    assert silver_invoices(spark.createDataFrame(rows, COLS), columns=["invoice"]).count() == len(texts)
