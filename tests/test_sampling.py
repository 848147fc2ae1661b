"""Seeded splits and folds on small tables built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from rentlens.operators import sampling as S


def _ids(spark, n):
    return spark.range(1, n + 1).withColumnRenamed("id", "id")


def test_holdout_sizes_are_exact(spark):
    for n, expected in ((1, 0), (2, 1), (10, 7), (90, 63), (99, 69), (1000, 700)):
        split = S.holdout_split(_ids(spark, n), "id", 0.7, 1)
        train = split.filter(F.col("split") == "train").count()
        assert train == expected
        assert split.count() == n


def test_split_ignores_row_order_and_partitioning(spark):
    df = _ids(spark, 500)
    a = {r["id"]: r["split"] for r in S.holdout_split(df, "id", 0.7, 1).collect()}
    b = {r["id"]: r["split"] for r in S.holdout_split(df.repartition(7).orderBy(F.rand(3)), "id", 0.7, 1).collect()}
    assert a == b


def test_another_seed_gives_another_split(spark):
    df = _ids(spark, 500)
    a = {r["id"]: r["split"] for r in S.holdout_split(df, "id", 0.7, 1).collect()}
    b = {r["id"]: r["split"] for r in S.holdout_split(df, "id", 0.7, 2).collect()}
    assert a != b


def test_fold_widths_follow_the_formula(spark):
    folds = sorted(r["fold"] for r in S.assign_folds(_ids(spark, 10), "id", 3, 1).collect())
    assert folds == [1, 1, 1, 1, 2, 2, 2, 3, 3, 3]


def test_positions_are_a_permutation(spark):
    pos = S.shuffle_positions(_ids(spark, 777), "id", 5)
    r = pos.agg(F.min("position"), F.max("position"), F.countDistinct("position")).first()
    assert tuple(r) == (1, 777, 777)


def test_fold_rule_matches_positions(spark):
    n = 300
    df = _ids(spark, n)
    folds = {r["id"]: r["fold"] for r in S.assign_folds(df, "id", 10, 1).collect()}
    positions = {r["id"]: r["position"] for r in S.shuffle_positions(df, "id", 1).collect()}
    for i, p in positions.items():
        assert folds[i] == max(1, math.ceil(10 * (p - 1) / (n - 1)))
