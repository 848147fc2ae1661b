"""Seeded shuffles, exact holdout splits and equal-width folds.

A uniform random order is given by a 64-bit hash of ``(seed, key)``; it does
not depend on row order or partitioning.  Positions 1..n in that order are
needed only where a label changes (the 70% cut, a fold edge), so rows are
grouped into hash buckets by the top bits of the hash and bucket sizes are
counted, which gives a bucket table of at most ``2 ** bucket_bits`` rows.
That table is the only thing ranked without a partition key, and it is
broadcast back (its size bound is fixed by ``bucket_bits``).  Only rows of
buckets that straddle a boundary are ranked, in a window partitioned by
bucket; every other row takes its label from its bucket's position range.
"""

from __future__ import annotations

from fractions import Fraction
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Hash buckets for positions: 65,536 keeps each bucket small at any scale
# and the broadcast bucket table under a few megabytes.
DEFAULT_BUCKET_BITS = 16

LabelRule = Callable[[Column, Column], Column]


def shuffle_hash(key: str, seed: int) -> Column:
    """The sort key of the seeded random order (ties broken by key)."""
    return F.xxhash64(F.lit(int(seed)), F.col(key))


def _buckets(df: DataFrame, key: str, seed: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """``df`` with ``_h`` and ``_b`` added, and the bucket table
    ``(_b, _size, _before, _n)``: rows in the bucket, rows in earlier
    buckets and rows in all."""
    staged = df.withColumn("_h", shuffle_hash(key, seed)).withColumn(
        "_b", F.shiftrightunsigned(F.col("_h"), 64 - bits).cast("int"))
    sizes = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_size"))
    ordered = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    table = sizes.select(
        "_b", "_size",
        F.coalesce(F.sum("_size").over(ordered), F.lit(0)).alias("_before"),
        F.sum("_size").over(everything).alias("_n"),
    )
    return staged, table


def assign_by_position(df: DataFrame, key: str, seed: int, rule: LabelRule, out: str,
                       bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Add ``out = rule(position, n)``, position 1..n in the seeded random
    order.  ``rule`` must be monotone in the position, so a bucket whose
    first and last positions agree has one label for all its rows."""
    staged, table = _buckets(df, key, seed, bits)
    first = F.col("_before") + 1
    last = F.col("_before") + F.col("_size")
    table = table.withColumn("_mixed", ~rule(first, F.col("_n")).eqNullSafe(rule(last, F.col("_n"))))
    joined = staged.join(F.broadcast(table), "_b")
    settled = joined.filter(~F.col("_mixed")).withColumn(out, rule(first, F.col("_n")))
    w = Window.partitionBy("_b").orderBy("_h", key)
    ranked = joined.filter(F.col("_mixed")).withColumn(
        out, rule(F.col("_before") + F.row_number().over(w), F.col("_n")))
    helper = ["_h", "_b", "_size", "_before", "_n", "_mixed"]
    return settled.unionByName(ranked).drop(*helper)


def shuffle_positions(df: DataFrame, key: str = "id", seed: int = 1, out: str = "position",
                      bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Every row's 1-based position in the seeded random order: rank within
    the hash bucket plus the rows of earlier buckets."""
    staged, table = _buckets(df, key, seed, bits)
    w = Window.partitionBy("_b").orderBy("_h", key)
    joined = staged.join(F.broadcast(table), "_b")
    return joined.withColumn(out, (F.col("_before") + F.row_number().over(w)).cast("long")).drop(
        "_h", "_b", "_size", "_before", "_n")


def holdout_rule(fraction: float) -> LabelRule:
    """``train`` for positions up to ``floor(fraction * n)``, else
    ``validation``; the fraction counts as the decimal it is written as."""
    share = Fraction(str(fraction))

    def rule(p: Column, n: Column) -> Column:
        return F.when(p <= F.floor(n * F.lit(share.numerator) / F.lit(share.denominator)), F.lit("train")).otherwise(F.lit("validation"))
    return rule


def fold_rule(k: int) -> LabelRule:
    """Fold ``max(1, ceil(k (p - 1) / (n - 1)))``; 1 when n is 1."""
    def rule(p: Column, n: Column) -> Column:
        cut = F.ceil(F.lit(int(k)) * (p - 1) / F.greatest(n - 1, F.lit(1)))
        return F.greatest(F.lit(1), cut).cast("int")
    return rule


def holdout_split(df: DataFrame, key: str = "id", fraction: float = 0.7, seed: int = 1, out: str = "split") -> DataFrame:
    """Exactly ``floor(fraction * n)`` rows labelled ``train`` and the rest
    ``validation``, chosen uniformly at random for the seed."""
    return assign_by_position(df, key, seed, holdout_rule(fraction), out)


def assign_folds(df: DataFrame, key: str = "id", k: int = 10, seed: int = 1, out: str = "fold") -> DataFrame:
    """Shuffle for the seed and cut positions into ``k`` equal-width folds."""
    return assign_by_position(df, key, seed, fold_rule(k), out)
