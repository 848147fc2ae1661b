"""Profiling and audit aggregates.  Each is one aggregation pass whose
output is at most one row per column or level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARTILES = [0.25, 0.5, 0.75]


def _as_level(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "true").when(~c, "false")
    return c.cast("string")


def profile_numeric(df: DataFrame, cols: Sequence[str], approx_accuracy: int | None = None) -> DataFrame:
    """Minimum, quartiles, mean, maximum and null count of each column.

    Quartiles are exact and interpolated (position ``1 + p (n - 1)``) by
    default.  With ``approx_accuracy`` they come from a bounded-memory
    sketch whose rank error is at most ``1 / approx_accuracy`` of the rows.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.percentile(x, QUARTILES) if approx_accuracy is None else F.percentile_approx(x, QUARTILES, approx_accuracy)
        aggs += [
            F.min(x).alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.avg(x).alias(f"{c}__mean"),
            F.max(x).alias(f"{c}__max"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__min").alias("min_value"),
                F.col(f"{c}__q")[0].cast("double").alias("q1"),
                F.col(f"{c}__q")[1].cast("double").alias("median"),
                F.col(f"{c}__mean").alias("mean_value"),
                F.col(f"{c}__q")[2].cast("double").alias("q3"),
                F.col(f"{c}__max").alias("max_value"),
                F.col(f"{c}__nulls").cast("long").alias("null_count"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def unpivot_levels(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Long form ``(keep..., column_name, level)`` with each value rendered
    as text (booleans as ``true``/``false``); nulls stay null."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), _as_level(df, c).alias("level")) for c in cols])
    return df.select(*keep, F.inline(pairs))


def profile_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per level of each column; null is its own level."""
    return unpivot_levels(df, cols).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("rows"))


def null_audit(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Null count per column and whether any value is missing."""
    names = list(df.columns) if cols is None else list(cols)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_count")) for c in names])
    return wide.select(F.inline(rows)).withColumn("has_null", F.col("null_count") > 0)


def null_rows(df: DataFrame, cols: Sequence[str], key: str = "id") -> DataFrame:
    """``(key, column_name)`` for every null among ``cols``; no shuffle."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return df.select(key, F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per non-null label value."""
    return df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row that tells nulls from values."""
    mask = F.concat_ws("", *[F.when(F.col(c).isNull(), "1").otherwise("0") for c in df.columns])
    return F.xxhash64(mask, *[F.col(c) for c in df.columns])


def snapshot_counts(raw: DataFrame, key: str = "id", order: str = "last_scraped") -> DataFrame:
    """Rows, distinct keys, exact repeats and superseded snapshots of a raw
    snapshot table, as one row.  Each level groups the previous one, and
    map-side combining collapses copies before every shuffle."""
    rows = raw.select(key, order, row_fingerprint(raw).alias("_h"))
    whole = rows.groupBy(key, order, "_h").agg(F.count(F.lit(1)).alias("_n"))
    snaps = whole.groupBy(key, order).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    ids = snaps.groupBy(key).agg(F.sum("_n").alias("_n"), F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_snaps"))
    out = ids.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_ids"),
        F.sum("_rows").cast("long").alias("_distinct_rows"),
        F.sum("_snaps").cast("long").alias("_distinct_snaps"),
    )
    return out.select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_ids",
        F.coalesce(F.col("rows") - F.col("_distinct_rows"), F.lit(0)).cast("long").alias("exact_repeats"),
        F.coalesce(F.col("_distinct_snaps") - F.col("distinct_ids"), F.lit(0)).cast("long").alias("superseded"),
    )


def table_shape(df: DataFrame, name: str, key: str | None = None) -> DataFrame:
    """One row: object name, row count (distinct keys when ``key`` is
    given) and column count."""
    n = df.select(key).distinct() if key else df
    return n.agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
        F.lit(name).alias("object_name"), "n_rows", F.lit(len(df.columns)).cast("long").alias("n_columns")
    )
