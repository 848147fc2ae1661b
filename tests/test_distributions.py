"""Distances between groups of rows, cutoffs and lasso optimality on small
made-up rows, against plain searches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rentlens.operators import models as M
from rentlens.operators.distributions import compare_sides
from rentlens.operators.encoding import DesignEncoder
from rentlens.operators.metrics import cutoff_table


def rows(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(rng.random() < 0.4, rng.choice([None, 0.0, -1.5, 2.0, 7.0, rng.gauss(0, 3)]), None, rng.choice(["a", "b", "c", None, str(i % 9)])) for i in range(n)]


@pytest.mark.parametrize("n", [0, 1, 3, 400])
def test_distances_equal_a_plain_search(spark, n):
    data = rows(n, n)
    df = spark.createDataFrame(data, "mine boolean, x double, empty double, level string")
    found = {r["column_name"]: r for r in compare_sides(df, F.col("mine"), ["x", "empty"], ["level"]).collect()}
    if not n:
        assert not found
        return
    a, b = ([r for r in data if r[0] == side] for side in (True, False))
    values = lambda side, i: [r[i] for r in side if r[i] is not None]
    for name, i in (("x", 1), ("empty", 2), ("level", 3)):
        left, right, row = values(a, i), values(b, i), found[name]
        assert (row["first_rows"], row["second_rows"], row["first_values"], row["second_values"]) == (len(a), len(b), len(left), len(right))
        if i == 3:
            unseen = sum(v not in left for v in right)
            share = lambda side, v: side.count(v) / len(side)
            expected = sum(abs(share(left, v) - share(right, v)) for v in {*left, *right}) / 2 if left and right else None
        else:
            unseen = sum(not left or v < min(left) or v > max(left) for v in right)
            share = lambda side, v: sum(x <= v for x in side) / len(side)
            expected = max(abs(share(left, v) - share(right, v)) for v in {*left, *right}) if left and right else None
        assert row["unseen_rows"] == unseen
        assert row["distance"] == (expected if expected is None else pytest.approx(expected))


def test_cutoffs_equal_a_count_for_each(spark):
    rng, steps = random.Random(1), 20
    data = [("m", p, rng.random() < p) for p in [0.0, 1.0, *(i / steps for i in range(1, 20)), *(rng.random() for _ in range(200))]] + [("n", 0.5, True), ("n", None, True)]
    found = {(r["model"], r["step"]): r for r in cutoff_table(spark.createDataFrame(data, "model string, probability double, yes boolean"), steps).collect()}
    assert len(found) == 2 * (steps + 1)
    for (model, step), r in found.items():
        mine = [(p > step / steps, yes) for m, p, yes in data if m == model and p is not None]
        assert (r["tp"], r["tn"], r["fp"], r["fn"]) == tuple(mine.count(c) for c in ((True, True), (False, False), (True, False), (False, True)))
        assert r["cutoff"] == step / steps
    for model in "mn":
        mine = [found[model, s] for s in range(steps + 1)]
        best = max(r["accuracy"] for r in mine)
        assert [r["step"] for r in mine if r["is_best"]] == [next(r["step"] for r in mine if r["accuracy"] == best)]
    assert found["n", 3]["fpr"] is None


def test_lasso_fits_cut_short_are_found(spark):
    rng = random.Random(2)
    data = [(float(rng.random() < 1 / (1 + 2.7 ** (-x - y))), x, y, 1.0, rng.choice("abc")) for x, y in ((rng.gauss(0, 1), rng.gauss(0, 9)) for _ in range(400))]
    df = spark.createDataFrame(data, "label double, x double, y double, same double, f string")
    encoder = DesignEncoder.fit(df, ["x", "y", "same", "f"], ["f"])
    vectors = M.training_vectors(df, encoder)
    fit = lambda penalty, steps: M.linear_score(M.logistic(penalty, 1.0, max_iter=steps).fit(vectors), encoder)
    rows, missed = M.lasso_violations(vectors, [fit(0.05, 100), fit(0.05, 1), fit(0.9, 100)], [0.05, 0.05, 0.9])
    assert rows == 400
    assert missed[0] < 0.005 < missed[1] and missed[2] < 0.005


def test_scaling_leaves_indicators_alone(spark):
    df = spark.createDataFrame([(1.0, float(i), "ab"[i % 2], "train") for i in range(10)], "label double, x double, f string, split string")
    encoder = DesignEncoder.fit(df, ["f", "x"], ["f"])
    scaled = M.scaled_numbers(encoder.vectors(df, ["label", "split"]), encoder, F.col("split") == "train").collect()
    assert {r["features"][0] for r in scaled} == {0.0, 1.0}
    assert max(r["features"][1] for r in scaled) == pytest.approx(9 / 3.0276503540974917)
