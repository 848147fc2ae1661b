"""Arithmetic helpers: rounding on whole cents, lengths and date numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def unit_price(price, units) -> Column:
    """``price / units`` rounded to whole cents with exact halves to the even
    cent.  The ratio is formed on cents so 1/8 rounds from 12.5 cents
    exactly; a zero or null divisor gives null."""
    u = _c(units).cast("double")
    whole_cents = F.bround(_c(price).cast("double") * F.lit(100.0), 0)
    cents = F.try_divide(whole_cents, F.when(u != 0, u))
    return F.bround(cents, 0) / F.lit(100.0)


def text_length(col, if_null=None) -> Column:
    """Characters in the text; null stays null unless ``if_null`` is given."""
    n = F.length(_c(col))
    return n if if_null is None else F.coalesce(n, F.lit(if_null))


def epoch_days(col) -> Column:
    """Days from 1970-01-01 of a date, as a double."""
    return F.unix_date(_c(col)).cast("double")


def year_month(col) -> Column:
    """A date as ``yyyy-MM``."""
    return F.date_format(_c(col), "yyyy-MM")


def months_since(col, anchor_year: int = 2023, anchor_month: int = 4) -> Column:
    """Whole calendar months from the date's month to the anchor month, by
    integer arithmetic: 12 * (year gap) + (month gap)."""
    c = _c(col)
    return (F.lit(12) * (F.lit(anchor_year) - F.year(c)) + (F.lit(anchor_month) - F.month(c))).cast("int")
