"""Sale times by chosen layouts, repaired times, and calendars for any range."""

import datetime as dt
import re

import pytest

from starmart.errors import CheckFailedError
from starmart.functions.parsing import layout_pattern
from starmart.operators import dimensions
from starmart.operators.cleaning import silver_invoices
from starmart.operators.repair import repaired_dates, with_repaired_dates
from starmart.plans import lines, lines_sql
from starmart.sources.tables import invoice_lines
from tests.compare import assert_same_rows, data_dir

PLAIN = {  # the patterns of the usual day-first list, written out with the names of their parts
    "d/M/yyyy H:mm": r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4}) (?P<hour>\d\d?):(?P<minute>\d\d)",
    "d/M/yyyy H:mm:ss": r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4}) (?P<hour>\d\d?):(?P<minute>\d\d):(?P<second>\d\d)",
    "M/d/yyyy H:mm": r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4}) (?P<hour>\d\d?):(?P<minute>\d\d)",
    "M/d/yyyy H:mm:ss": r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4}) (?P<hour>\d\d?):(?P<minute>\d\d):(?P<second>\d\d)",
    "yyyy-MM-dd HH:mm:ss": r"(?P<year>\d{4})-(?P<month>\d\d)-(?P<day>\d\d) (?P<hour>\d\d):(?P<minute>\d\d):(?P<second>\d\d)",
}


def plain(text):
    for layout, pattern in PLAIN.items():
        match = re.fullmatch(pattern, (text or "").strip(" "), re.ASCII)
        try:
            if match:
                return layout, dt.datetime(**{k: int(v) for k, v in match.groupdict().items()})
        except ValueError:
            pass
    return None, None


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_chosen_layouts_equal_a_plain_reading(spark, scale):
    texts = {r["line_id"]: r["invoice_date"] for r in invoice_lines(spark, data_dir(scale)).collect()}
    found = {r["line_id"]: (r["layout"], r["parsed"]) for r in lines.parse_dates_by_layout(spark, data_dir(scale)).collect()}
    assert found == {i: plain(text) for i, text in texts.items()}


def test_cleaning_uses_the_chosen_layouts(spark):
    row = (1, dt.date(2010, 5, 1), "7", "A", None, "1", "5/4/2010 9:30", "2", None, None)
    raw = spark.createDataFrame([row], "line_id long, load_date date, invoice string, stock_code string, description string, quantity string, invoice_date string, price string, customer_id string, country string")
    assert silver_invoices(raw).first()["invoice_date"] == dt.datetime(2010, 5, 4, 9, 30)
    assert silver_invoices(raw, layouts=lines.DAY_FIRST_LAYOUTS).first()["invoice_date"] == dt.datetime(2010, 4, 5, 9, 30)
    with pytest.raises(ValueError):
        layout_pattern("d/M/yyyy")


@pytest.mark.parametrize("name", ["repair_invoice_dates", "date_spine"])
@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_dates_match_sql(spark, scale, name):
    assert_same_rows(getattr(lines, name)(spark, data_dir(scale)), getattr(lines_sql, f"{name.upper()}_SQL"), data_dir(scale))


def test_repairing_again_changes_nothing(spark):
    raw = invoice_lines(spark, data_dir("sf0.001"))
    repaired = with_repaired_dates(raw)
    assert repaired.count() == raw.count() and repaired_dates(raw).count() > 0 and repaired_dates(repaired).count() == 0


def test_calendars_reject_wrong_ranges(spark):
    day = dt.date(2012, 2, 28)
    assert dimensions.dim_date(spark, day, day + dt.timedelta(2), day - dt.timedelta(9)).count() == 4
    for start, end, unknown in ((day, day - dt.timedelta(1), dt.date(1999, 1, 1)), (day, day, day)):
        with pytest.raises(CheckFailedError):
            dimensions.dim_date(spark, start, end, unknown)
