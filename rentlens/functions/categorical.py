"""Conditional expressions and the level-bucketing rules of the recipes.

Spark's ``when(cond, a).otherwise(b)`` takes the else branch when ``cond``
is null; the recipes need a null result there, so two branches are used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def if_else(cond: Column, yes, no) -> Column:
    """``yes`` when true, ``no`` when false, null when the condition is null."""
    return F.when(cond, yes).when(~cond, no)


def cap_upper(col, limit) -> Column:
    """Values above ``limit`` become ``limit``; null stays null."""
    c = _c(col)
    return F.when(c > F.lit(limit), F.lit(limit)).otherwise(c)


def positive_flag(col) -> Column:
    """``YES`` above 0, ``NO`` otherwise, null for null."""
    return if_else(_c(col) > 0, F.lit("YES"), F.lit("NO"))


def rate_bucket(col) -> Column:
    """Host rate text: null is ``MISSING``, exactly ``100%`` is ``ALL``,
    any other text ``SOME``."""
    c = _c(col)
    return F.when(c.isNull(), "MISSING").when(c == "100%", "ALL").otherwise("SOME")


# Response times that count as quick replies.
QUICK_RESPONSES = ("within an hour", "within a few hours", "within a day")


def response_bucket(col) -> Column:
    """Null is ``MISSING``; the three quick replies are ``Quick``; else ``Late``."""
    c = _c(col)
    return F.when(c.isNull(), "MISSING").when(c.isin(*QUICK_RESPONSES), "Quick").otherwise("Late")


def merge_levels(col, mapping: Mapping[str, str]) -> Column:
    """Rename the mapped levels; every other value (null included) passes."""
    c = _c(col)
    out = None
    for new in dict.fromkeys(mapping.values()):
        olds = [k for k, v in mapping.items() if v == new]
        out = (F.when(c.isin(*olds), F.lit(new)) if out is None else out.when(c.isin(*olds), F.lit(new)))
    return c if out is None else out.otherwise(c)


# Cancellation policies folded together by every recipe.
POLICY_MERGE = {"super_strict_30": "strict"}

# Property types grouped into broad categories; all others are "other".
PROPERTY_GROUPS: dict[str, Sequence[str]] = {
    "apartment": ("Apartment", "Serviced apartment", "Loft"),
    "hotel": ("Bed & Breakfast", "Boutique hotel", "Hostel"),
    "condo": ("Townhouse", "Condominium"),
    "house": ("Bungalow", "House"),
}


def group_levels(col, groups: Mapping[str, Sequence[str]], default: str) -> Column:
    """Map each listed value to its group; the rest and null to ``default``."""
    c = _c(col)
    out = None
    for group, members in groups.items():
        out = F.when(c.isin(*members), F.lit(group)) if out is None else out.when(c.isin(*members), F.lit(group))
    return out.otherwise(F.lit(default))


def property_group(col) -> Column:
    return group_levels(col, PROPERTY_GROUPS, "other")


def wage_comparison(wage, price) -> Column:
    """``High`` when the hourly wage exceeds the price, ``Low`` when not,
    ``Missing`` when either is null."""
    w, p = _c(wage), _c(price)
    return F.coalesce(if_else(w > p, F.lit("High"), F.lit("Low")), F.lit("Missing"))
