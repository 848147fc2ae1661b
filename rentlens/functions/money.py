"""Parsing of money and rate text such as ``$1,129.00`` or ``-$5.00``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_number(col) -> Column:
    """Text to double; malformed text (including '') becomes null."""
    return _try_double(strip_space(col))


def _try_double(col: Column) -> Column:
    # A plain decimal number, optionally signed; anything else is null.
    text = col
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), text.try_cast("double"))


def clean_currency(col) -> Column:
    """Delete every ``$`` and ``,`` then read a plain decimal number."""
    return _try_double(strip_space(F.regexp_replace(_c(col), r"[$,]", "")))


def clean_cents(col) -> Column:
    """Keep only the digits and divide by 100: ``$250.00`` is 250, ``$250``
    is 2.5 and ``-$5.00`` is 5.  Null when no digit remains."""
    digits = F.regexp_replace(_c(col), r"[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("double") / F.lit(100.0))


def extract_number(col) -> Column:
    """The first number in the text, grouping commas ignored:
    ``$1,129.00`` is 1129 and ``$85.00 per night`` is 85."""
    found = F.regexp_extract(_c(col), r"([0-9][0-9,]*(\.[0-9]+)?)", 1)
    return F.when(found != "", F.regexp_replace(found, ",", "").try_cast("double"))


def strip_space(col) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")
