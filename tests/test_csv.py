import csv
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starmart.errors import MissingInputError
from starmart.sources import csv_files
from starmart.sources.tables import csv_lines
from tests.compare import data_dir
from tests.csv_oracle import parse_files, parse_rows

HEADER = b"Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
D1, D2 = dt.date(2011, 9, 1), dt.date(2011, 9, 2)


def _file(name, day, lines, first_id):
    return [dict(line_id=first_id + i, file_name=name, line_no=i + 1, load_date=day, raw=raw)
            for i, raw in enumerate(lines)]


# Made-up daily files: quoting, a quoted newline, a short record, NA tokens,
# a UTF-8 accent read as Latin-1, an empty line, a header-only file and a file
# with one record too long.
ROWS = (
    _file("a.csv", D1, [
        HEADER,
        b'1,MUG,"7"" x 5"", BOXED",6,12/1/2009 7:45,2.50,c1,France',
        b'2,MUG,"two',
        b'lines",1,12/1/2009 7:45,NA,,United Kingdom',
        b"",
        b"3,LAMP,Caf\xc3\xa9,1,12/1/2009 7:45,1",
        b"4,LAMP,Caf\xe9,1,12/1/2009 7:45,1,c2,EIRE",
    ], 100)
    + _file("b.csv", D1, [HEADER], 200)
    + _file("c.csv", D2, [HEADER, b"5,X,Y,1,1/1/2010 1:00,1,c3,Spain", b"6,X,Y,1,1/1/2010 1:00,1,c3,Spain,x"], 300)
)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(ROWS, "line_id long, file_name string, line_no int, load_date date, raw binary")


def test_records_of_made_up_files(lines):
    got = {r["line_id"]: r.asDict() for r in csv_files.csv_records(lines).collect()}
    assert sorted(got) == [101, 102, 105, 106]
    assert got[101]["description"] == '7" x 5", BOXED'
    assert got[102]["description"] == "two\nlines" and got[102]["price"] is None and got[102]["customer_id"] is None
    assert got[105]["description"] == "CafÃ©" and got[105]["customer_id"] is None and got[105]["country"] is None
    assert got[106]["description"] == "Café"


def test_shapes_and_rejections(lines):
    shapes = {r["file_name"]: r.asDict() for r in csv_files.shape_report(lines).collect()}
    assert shapes["a.csv"]["records"] == 4 and shapes["a.csv"]["short_records"] == 1
    assert shapes["b.csv"]["records"] == 0 and not shapes["b.csv"]["rejected"]
    assert shapes["c.csv"]["long_records"] == 1 and shapes["c.csv"]["rejected"]
    assert [r["file_name"] for r in csv_files.empty_files(lines).collect()] == ["b.csv"]
    assert [r["file_name"] for r in csv_files.rejected_files(lines).collect()] == ["c.csv"]


def test_made_up_files_match_python_csv(lines):
    records, shapes = parse_rows(ROWS)
    got = {r["line_id"]: r.asDict() for r in csv_files.csv_records(lines).collect()}
    assert {k: {c: got[k][c] for c in v} for k, v in records.items()} == records and set(got) == set(records)
    shape_got = {r["file_name"]: r.asDict() for r in csv_files.shape_report(lines).collect()}
    assert {k: {c: shape_got[k][c] for c in v} for k, v in shapes.items()} == shapes


def test_only_a_quote_that_begins_a_field_opens_quoting(spark, lines):
    """Made-up lines with stray quotes, in random order, also across small blocks."""
    tall = _file("d.csv", D1, [HEADER, b'1,LAMP,LAMP 7" TALL,1,1/1/2010 1:00,1,c,Spain', b"2,A,B,1,1/1/2010 1:00,1,c,Spain", b"3,A,B"], 400)
    rng, parts = random.Random(4), [b"", b"1,A", b'1,7" LAMP,2', b'2,"two', b'end",3', b'"a ""b"" c",d', b'x"', b'"', b'""', b',"', b'a,"b"c,"""', b'5,"x,y",z"']
    stray = [r for k in range(30) for r in _file(f"r{k}.csv", D2, [HEADER, *rng.choices(parts, k=25), b'"'], 1000 * (k + 1))]
    rows = spark.createDataFrame(tall + stray, lines.schema)
    assert [r["description"] for r in csv_files.csv_records(rows.where("file_name = 'd.csv'")).orderBy("line_id").collect()] == ['LAMP 7" TALL', "B", "B"]
    starts = {}
    for name in {r["file_name"] for r in tall + stray}:
        own = [r for r in tall + stray if r["file_name"] == name]
        reader, upto = csv.reader([r["raw"].decode("latin-1") + "\n" for r in own]), 0
        for fields in reader:
            if upto and fields:
                starts.setdefault(name, set()).add(upto + 1)
            upto = reader.line_num
    for size in (4, 1 << 16):
        found = csv_files.record_lines(rows, block_lines=size).groupBy("file_name").agg(F.collect_set("record").alias("records"))
        assert {r["file_name"]: set(r["records"]) for r in found.collect()} == starts


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_files_match_python_csv(spark, scale):
    folder = data_dir(scale)
    records, shapes = parse_files(f"{folder}/csv_lines.parquet")
    src = csv_lines(spark, folder)
    got = {r["line_id"]: r.asDict() for r in csv_files.csv_records(src).collect()}
    assert set(got) == set(records)
    assert all({c: got[k][c] for c in v} == v for k, v in records.items())
    shape_got = {r["file_name"]: r.asDict() for r in csv_files.shape_report(src).collect()}
    assert set(shape_got) == set(shapes)
    assert all({c: shape_got[k][c] for c in v} == v for k, v in shapes.items())


@pytest.mark.parametrize("scale", ["made up", "sf0.01"])
def test_folder_of_files_gives_the_same_records(spark, workdir, scale):
    lines = spark.createDataFrame(ROWS, csv_lines(spark, data_dir("sf0.01")).schema) if scale == "made up" else csv_lines(spark, data_dir(scale))
    names = {}
    for row in lines.orderBy("file_name", "line_no").collect():
        names.setdefault((row["file_name"], row["load_date"]), []).append(bytes(row["raw"]))
    for (name, day), raw in names.items():
        with open(f"{workdir}/{day:%Y%m%d}-{name}", "wb") as out:
            out.write(b"\n".join(raw))
    columns = ["load_date", *csv_files.SOURCE_COLUMNS]
    got, expected = (sorted(map(repr, df.select(*columns).collect())) for df in (csv_files.read_folder(spark, workdir), csv_files.csv_records(lines)))
    assert got == expected and got


def test_undecodable_bytes_and_missing_folders_fail(spark, workdir):
    with open(f"{workdir}/day-20110901.csv", "wb") as out:
        out.write(HEADER + b"\n1,LAMP,Caf\xe9,1,12/1/2009 7:45,1,c2,EIRE\n")
    assert csv_files.read_folder(spark, workdir, "latin1").first()["description"] == "Café"
    with pytest.raises(Exception, match="not utf8"):
        csv_files.read_folder(spark, workdir, "utf8").collect()
    with pytest.raises(MissingInputError):
        csv_files.read_folder(spark, f"{workdir}/none")


def test_missing_source_fails(spark, workdir):
    with pytest.raises(MissingInputError):
        csv_lines(spark, workdir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shape_and_empty_files_match_sql(spark, scale):
    from starmart.plans import ingest, ingest_sql
    from tests.compare import assert_same_rows
    folder = data_dir(scale)
    assert_same_rows(ingest.csv_shape_check(spark, folder), ingest_sql.CSV_SHAPE_CHECK_SQL, folder)
    assert_same_rows(ingest.check_not_empty(spark, folder), ingest_sql.CHECK_NOT_EMPTY_SQL, folder)
