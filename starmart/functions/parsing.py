"""Vectorised parsers for the text fields of invoice lines.

Both parsers are single built-in Spark expressions (regular expressions and
``try_cast``), so they stay inside whole-stage code generation, never depend
on the session time zone or today's date, and stay small when the optimizer
copies them into pushed-down filters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted sale-time layouts. Slash dates have one- or two-digit month, day
# and hour, a four-digit year, two-digit minutes and optional seconds; they
# are month-first when the first field is 1..12 and day-first otherwise. ISO
# dates are year-month-day with two-digit fields and seconds.
MONTH_FIRST = r"^(0?[1-9]|1[0-2])/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?\z"
DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?\z"
ISO = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# Each pattern with its rewriting to year-month-day order; the first match counts.
LAYOUTS = ((MONTH_FIRST, "$3-$1-$2 $4:$5$6"), (DAY_FIRST, "$3-$2-$1 $4:$5$6"), (ISO, "$0"))

# A number: optional sign, digits with an optional point and fraction (or a
# point and fraction alone), then an optional exponent.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_invoice_timestamp(c, layouts=LAYOUTS) -> Column:
    """Sale-time text to ``timestamp_ntz``. The text is rewritten to year-month-day order
    by the first of ``layouts`` that it matches, and cast; the cast rejects impossible
    calendar values (February 30, hour 24, second 60), and any other text gives null."""
    t = F.trim(_as_column(c))
    iso_text = F.coalesce(*[F.when(t.rlike(pattern), F.regexp_replace(t, pattern, order)) for pattern, order in layouts])
    return iso_text.try_cast("timestamp_ntz")


def layout_pattern(layout: str) -> tuple[str, str]:
    """The pattern of a layout such as ``d/M/yyyy H:mm``, with its rewriting to year-month-day order.
    A single ``d``, ``M`` or ``H`` stands for one or two digits, a repeated letter for as many."""
    parts = re.findall(r"([dMyHms])(\1*)|([^dMyHms]+)", layout)
    groups = [letter for letter, _, _ in parts if letter]
    if sorted(groups) not in (sorted("dMyHm"), sorted("dMyHms")):
        raise ValueError(f"layout {layout!r} does not name day, month, year, hour and minute once each")
    digits = lambda more: rf"(\d{{{len(more) + 1}}})" if more else r"(\d{1,2})"
    pattern = "".join(digits(more) if letter else re.escape(text) for letter, more, text in parts)
    at = lambda letter: f"${groups.index(letter) + 1}"
    seconds = f":{at('s')}" if "s" in groups else ""
    return rf"^{pattern}\z", f"{at('y')}-{at('M')}-{at('d')} {at('H')}:{at('m')}{seconds}"


def parse_by_layouts(c, layouts) -> Column:
    """``layout`` and ``parsed`` of the first of ``layouts`` that fits the whole text, apart from
    surrounding spaces, and gives a time that exists; null if none does."""
    found = lambda layout: (F.lit(layout).alias("layout"), parse_invoice_timestamp(c, [layout_pattern(layout)]).alias("parsed"))
    return F.coalesce(*[F.when(found(layout)[1].isNotNull(), F.struct(*found(layout))) for layout in layouts])


def coerce_number(c) -> Column:
    """Measure text to double; unparsable, missing, NaN and infinite give null
    (``NaN`` compares above every number, so one bound check drops both)."""
    t = F.trim(_as_column(c))
    value = F.when(t.rlike(NUMBER), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def with_parsed_timestamp(df: DataFrame, source: str = "invoice_date", target: str | None = None) -> DataFrame:
    """Add (or replace) ``target`` with ``source`` parsed to a timestamp."""
    return df.withColumn(target or source, parse_invoice_timestamp(source))


def with_numbers(df: DataFrame, columns) -> DataFrame:
    """Replace each text column by its value as a finite double, else null."""
    return df.withColumns({c: coerce_number(c) for c in columns})
