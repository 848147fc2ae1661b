"""Filters, join keys and checked dimension sides used by the recipes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension sides above this many rows are joined without a broadcast hint.
BROADCAST_ROW_LIMIT = 2_000_000


def exclude_matching(df: DataFrame, col: str, patterns: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` contains any pattern (case-sensitive
    substring).  Rows with a null value are kept."""
    hit = None
    for p in patterns:
        cond = F.col(col).contains(p)
        hit = cond if hit is None else hit | cond
    return df.filter(~F.coalesce(hit, F.lit(False)))


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast only after counting the side: a small dimension is
    shipped to every executor, a large one is left to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df


def fold_key(col) -> Column:
    """Join key of a city name: outer white space removed, then lower case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def require_unique(df: DataFrame, key: str, what: str) -> None:
    """Fail when ``key`` repeats: a repeated dimension key would multiply
    the rows of every join against it."""
    dup = df.groupBy(key).count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        shown = ", ".join(repr(r[key]) for r in dup)
        raise ValueError(f"{what}: key {key} repeats for {shown}")
