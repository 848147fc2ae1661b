"""Fitted fills and scaling.

Fitting is one aggregation pass that yields a handful of numbers; applying
them is a projection with literals, so a fitted step can be reused on any
table (the scoring listings, a stream) without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_statistics(df: DataFrame, specs: Sequence[tuple[str, str, Column]]) -> dict[tuple[str, str], float | None]:
    """Evaluate ``(column_name, statistic, aggregate)`` triples in one pass."""
    if not specs:
        return {}
    row = df.agg(*[agg.alias(f"s{i}") for i, (_, _, agg) in enumerate(specs)]).first()
    return {(c, s): (None if row[f"s{i}"] is None else float(row[f"s{i}"])) for i, (c, s, _) in enumerate(specs)}


def median_of(col) -> Column:
    """Interpolated median of the non-null values (1, 2, 3, 4 give 2.5)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), 0.5)


def mean_of(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.avg(c.cast("double"))


def sd_of(col) -> Column:
    """Sample standard deviation of the non-null values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.stddev_samp(c.cast("double"))


def fill(col, value) -> Column:
    """Replace nulls by a fitted value (left null when the value is)."""
    c = F.col(col) if isinstance(col, str) else col
    return c if value is None else F.coalesce(c.cast("double"), F.lit(float(value)))


def standardize(col, mean: float | None, sd: float | None, fill_after=None) -> Column:
    """``(x - mean) / sd``; null when the spread is zero or undefined.
    ``fill_after`` replaces nulls after scaling."""
    c = F.col(col) if isinstance(col, str) else col
    if mean is None or sd is None or sd == 0:
        z = F.lit(None).cast("double")
    else:
        z = (c.cast("double") - F.lit(mean)) / F.lit(sd)
    return z if fill_after is None else F.coalesce(z, F.lit(float(fill_after)))


def center(col, mean: float | None) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") - F.lit(mean) if mean is not None else F.lit(None).cast("double")
