import datetime as dt

import pytest

from starmart.functions.parsing import coerce_number, parse_invoice_timestamp
from starmart.plans import lines
from starmart.plans import lines_sql
from tests.compare import assert_same_rows, data_dir

TIMESTAMPS = [
    ("12/1/2009 7:45", dt.datetime(2009, 12, 1, 7, 45)),
    (" 13/1/2010 9:00 ", dt.datetime(2010, 1, 13, 9, 0)),
    ("1/13/2010 9:00", dt.datetime(2010, 1, 13, 9, 0)),
    ("12/01/2009 07:45:30", dt.datetime(2009, 12, 1, 7, 45, 30)),
    ("2009-12-01 07:45:00", dt.datetime(2009, 12, 1, 7, 45)),
    ("1/5/2110 7:45", dt.datetime(2110, 1, 5, 7, 45)),
    ("3/4/1909 0:00", dt.datetime(1909, 3, 4, 0, 0)),
    ("2/30/2010 11:00", None),
    ("4/32/2010 11:00", None),
    ("13/13/2010 1:00", None),
    ("00/00/0000 00:00", None),
    ("12/1/2009 7:45:60", None),
    ("12/1/2009 24:00", None),
    ("2010-1-5 07:45:00", None),
    ("2009-12-01 07:45", None),
    ("12/1/09 7:45", None),
    ("TBD", None),
    ("#VALUE!", None),
    ("", None),
    (None, None),
]

NUMBERS = [
    ("6.0", 6.0), ("1e2", 100.0), ("-3", -3.0), ("2.50", 2.5), ("2.5", 2.5), (" 7 ", 7.0),
    (".5", 0.5), ("+4", 4.0), ("1E-1", 0.1), ("2,55", None), ("NaN", None), ("nan", None),
    ("inf", None), ("Infinity", None), ("-inf", None), ("1O", None), ("-", None), ("--12", None),
    ("two", None), ("1e999", None), ("1d", None), ("", None), (None, None),
]


def test_timestamps_parse_as_specified(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMESTAMPS], "t string")
    got = [r[0] for r in df.select(parse_invoice_timestamp("t")).collect()]
    assert got == [e for _, e in TIMESTAMPS]


def test_other_layouts_can_be_chosen(spark):
    df = spark.createDataFrame([("1.2.2010 7:45",), ("12/1/2009 7:45",)], "t string")
    dotted = (r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}:\d{2})\z", "$3-$2-$1 $4")
    got = [r[0] for r in df.select(parse_invoice_timestamp("t", layouts=[dotted])).collect()]
    assert got == [dt.datetime(2010, 2, 1, 7, 45), None]


def test_timestamps_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("3/14/2010 2:30",), ("3/28/2010 1:30",)], "t string")
    before = df.select(parse_invoice_timestamp("t")).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(parse_invoice_timestamp("t")).collect() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_numbers_coerce_as_specified(spark):
    df = spark.createDataFrame([(t,) for t, _ in NUMBERS], "t string")
    got = [r[0] for r in df.select(coerce_number("t")).collect()]
    assert got == [e for _, e in NUMBERS]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table_parsing_matches_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(lines.parse_timestamp(spark, folder), lines_sql.PARSE_TIMESTAMP_QUERY_SQL, folder)
    assert_same_rows(lines.coerce_numeric(spark, folder), lines_sql.COERCE_NUMERIC_SQL, folder)
    assert_same_rows(lines.date_parts(spark, folder), lines_sql.DATE_PARTS_SQL, folder)
