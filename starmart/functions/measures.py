"""Money arithmetic and calendar parts.

Money is stored as double but summed as decimal products, so totals are exact
and do not depend on how rows are partitioned or merged. Values that a decimal
cannot hold (very large, or with more than four decimal places) are summed as
doubles beside them, so every value counts in full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

MONEY = "decimal(14,4)"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity="quantity", price="price") -> Column:
    """Value of one line, quantity times unit price, as double."""
    return _as_column(quantity) * _as_column(price)


def _parts(*factors: Column) -> Column:
    """The product of one or two doubles as ``exact`` if every factor is a decimal,
    else as ``loose``."""
    decimals = [f.try_cast(MONEY) for f in factors]
    fits = reduce(Column.__and__, [F.coalesce(d.cast("double") == f, F.lit(False)) for d, f in zip(decimals, factors)])
    return F.struct(
        F.when(fits, reduce(Column.__mul__, decimals)).alias("exact"),
        F.when(~fits, reduce(Column.__mul__, factors)).alias("loose"))


def line_value(quantity="quantity", price="price") -> Column:
    """Quantity times price, for ``total``."""
    return _parts(_as_column(quantity), _as_column(price))


def unit_value(quantity="quantity") -> Column:
    """A quantity, for ``total``."""
    return _parts(_as_column(quantity))


def total(value, window: WindowSpec | None = None) -> Column:
    """The sum of values or of earlier totals, over a group or a window."""
    sums = [F.sum(_as_column(value)[part]) for part in ("exact", "loose")]
    exact, loose = [s.over(window) for s in sums] if window else sums
    return F.struct(exact.alias("exact"), loose.alias("loose"))


def amount(value) -> Column:
    """A total as double; null if it has no value."""
    exact, loose = _as_column(value)["exact"].cast("double"), _as_column(value)["loose"]
    return F.when(exact.isNotNull() & loose.isNotNull(), exact + loose).otherwise(F.coalesce(exact, loose))


def revenue(quantity="quantity", price="price") -> Column:
    """Revenue of a group: the sum of quantity times price."""
    return amount(total(line_value(quantity, price)))


def units(quantity="quantity") -> Column:
    """Sum of quantities of a group."""
    return amount(total(unit_value(quantity)))


def date_parts(ts) -> dict[str, Column]:
    """Year, Month and Day of a date or timestamp, typed as the warehouse declares."""
    t = _as_column(ts)
    return {
        "Year": F.year(t).cast("smallint"),
        "Month": F.month(t).cast("tinyint"),
        "Day": F.dayofmonth(t).cast("tinyint"),
    }


def month_start(ts) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_as_column(ts)), "month")
