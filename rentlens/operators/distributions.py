"""How far two sets of rows differ, column by column.

All columns are turned into counts per value first, so a frequent value costs one
row. The counts are then ranked over many tasks: each task sums its own range of
values and starts from what the ranges before it add up to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.operators.profile import unpivot_levels
from rentlens.session import checkpointed


def running_totals(df: DataFrame, group: str, order: str, values: Sequence[str]) -> DataFrame:
    """Add ``<value>_to`` for each of ``values``: its sum over the rows of the same
    ``group`` up to and including this one in ``order``, which has no ties."""
    placed = checkpointed(df.repartitionByRange(group, order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "_range").agg(*[F.sum(v).alias(v) for v in values])
    starts = ranges.select(group, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values])
    within = Window.partitionBy(group, "_range").orderBy(order)
    return placed.join(starts, [group, "_range"]).select(*df.columns, *[(F.sum(v).over(within) + F.col(f"_{v}")).alias(f"{v}_to") for v in values])


def compare_sides(df: DataFrame, first: Column, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Compare the rows where ``first`` is true with the others.

    Returns a row per column: ``column_name``, ``kind``, the rows of both sides
    (``first_rows``, ``second_rows``) and those with a value (``first_values``,
    ``second_values``), ``distance`` and ``unseen_rows``. For numbers ``distance`` is
    the greatest difference between the shares of values up to x, over all x; for
    categories half the sum of the differences in share. It is null if a side has no
    value. ``unseen_rows`` are those of the second side with a level that the first
    doesn't have, or a number outside the first's range."""
    side = df.withColumn("_first", first)
    numbers = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in numeric])
    counts = [F.count_if("_first").alias("a"), F.count_if(~F.col("_first")).alias("b")]
    values = lambda long, value: checkpointed(long.groupBy("column_name", value).agg(*counts))
    ranked = values(side.select("_first", F.inline(numbers)), "value")
    levels = values(unpivot_levels(side, categorical, ["_first"]), "level")

    known = lambda value, n: F.coalesce(F.sum(F.when(F.col(value).isNotNull(), F.col(n))), F.lit(0))
    totals = lambda df, value, kind: df.groupBy("column_name").agg(
        F.lit(kind).alias("kind"), F.sum("a").alias("first_rows"), F.sum("b").alias("second_rows"),
        known(value, "a").alias("first_values"), known(value, "b").alias("second_values"))
    gap = lambda a, b: F.abs(F.try_divide(a, "first_values") - F.try_divide(b, "second_values"))

    sizes = totals(ranked, "value", "numeric")
    steps = running_totals(ranked.where("value is not null"), "column_name", "value", ["a", "b"]).join(F.broadcast(sizes), "column_name")
    outside = (F.col("a_to") == 0) | (F.col("a_to") == F.col("first_values")) & (F.col("a") == 0)
    numeric_gaps = steps.groupBy("column_name").agg(F.max(gap("a_to", "b_to")).alias("distance"), F.sum(F.when(outside, F.col("b"))).alias("unseen_rows"))

    shares = totals(levels, "level", "categorical")
    each = levels.where("level is not null").join(F.broadcast(shares), "column_name")
    level_gaps = each.groupBy("column_name").agg((F.sum(gap("a", "b")) / 2).alias("distance"), F.sum(F.when(F.col("a") == 0, F.col("b"))).alias("unseen_rows"))
    found = sizes.join(numeric_gaps, "column_name", "left").unionByName(shares.join(level_gaps, "column_name", "left"))
    return found.withColumn("unseen_rows", F.coalesce("unseen_rows", F.lit(0)))
