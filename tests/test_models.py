"""Model trainers on small tables built here: logistic fits against a
NumPy Newton fit, the lasso's zero path start, naive Bayes by hand, forests
beating the base rate on a planted signal."""

from __future__ import annotations

import math
import threading
import time
import weakref

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.operators import models as M
from rentlens.operators import naive_bayes as NB
from rentlens.operators.encoding import DesignEncoder


def _planted(spark, n=400, seed=7):
    """Made-up rows: a number and a three-level factor drive the label."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    level = rng.choice(["a", "b", "c"], size=n)
    logit = -0.3 + 1.5 * x + np.where(level == "b", 1.0, 0.0) - np.where(level == "c", 0.7, 0.0)
    y = (rng.random(n) < 1 / (1 + np.exp(-logit))).astype(float)
    rows = [(int(i), float(x[i]), str(level[i]), float(y[i]), "YES" if y[i] else "NO") for i in range(n)]
    rows.append((n, None, "a", 1.0, "YES"))  # an incomplete row
    rows.append((n + 1, 0.5, "zzz", 0.0, "NO"))  # a level the fit never sees
    return spark.createDataFrame(rows, "id long, x double, level string, label double, perfect_rating_score string"), x, level, y


def _newton(X, y, iters=50):
    beta = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ beta))
        beta += np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
    return beta


def test_unpenalised_logistic_matches_newton(spark):
    df, x, level, y = _planted(spark)
    train = df.filter(F.col("level") != "zzz")
    encoder = DesignEncoder.fit(train, ["x", "level"], ["level"])
    assert encoder.names() == ["x", "levelb", "levelc"]
    score = M.fit_logistic(M.training_vectors(train, encoder), encoder)
    X = np.column_stack([np.ones(len(x)), x, level == "b", level == "c"]).astype(float)
    beta = _newton(X, y)
    got = np.array([score.intercept, *score.coefficients])
    assert np.allclose(got, beta, atol=1e-3)
    probs = {r["id"]: r["p"] for r in score.scored(df, "p").collect()}
    assert probs[len(x)] is None and probs[len(x) + 1] is None


def test_lasso_slopes_vanish_at_lambda_max(spark):
    df, _, _, y = _planted(spark)
    train = df.filter(F.col("x").isNotNull() & (F.col("level") != "zzz"))
    encoder = DesignEncoder.fit(train, ["x", "level"], ["level"])
    vectors = M.training_vectors(train, encoder)
    top = M.lambda_max(vectors)
    at_top = M.fit_logistic(vectors, encoder, top * 1.0001, 1.0)
    assert all(abs(c) < 1e-6 for c in at_top.coefficients)
    assert at_top.intercept == pytest.approx(math.log(y.mean() / (1 - y.mean())), abs=1e-3)
    below = M.fit_logistic(vectors, encoder, top * 0.5, 1.0)
    assert below.nonzero() > 0


def test_naive_bayes_by_hand(spark):
    rows = [("YES", 1.0, "a"), ("YES", 3.0, "a"), ("NO", 10.0, "b"), ("NO", 12.0, "a"), ("NO", None, None)]
    df = spark.createDataFrame(rows, "perfect_rating_score string, x double, f string")
    model = NB.fit_naive_bayes(df, "perfect_rating_score", ["x"], ["f"])
    assert model.priors["YES"] == pytest.approx(0.4)
    assert model.moments["x"]["YES"] == (pytest.approx(2.0), pytest.approx(math.sqrt(2.0)))
    assert model.shares("f", "NO").tolist() == pytest.approx([0.5, 0.5])
    assert model.shares("f", "YES", laplace=1.0).tolist() == pytest.approx([3 / 4, 1 / 4])
    test = spark.createDataFrame([(2.0, "a"), (11.0, "b"), (None, "new"), (None, None)], "x double, f string")
    assert [r[0] for r in NB.with_levels(model, test).select(NB.predict(model)).collect()] == ["YES", "NO", "NO", "NO"]


def test_naive_bayes_with_many_levels(spark):
    """25,000 made-up towns; every third is rated YES."""
    towns = spark.range(25_000).selectExpr("if(id % 3 = 0, 'YES', 'NO') as label", "concat('town ', id) as town", "cast(null as string) as none")
    model = NB.fit_naive_bayes(towns, "label", [], ["town", "none"])
    right = NB.with_levels(model, towns).where(NB.predict(model, laplace=0.01) == F.col("label")).count()
    assert right == 25_000


def test_forest_prefix_and_planted_signal(spark):
    df, _, _, y = _planted(spark, n=300)
    train = df.filter(F.col("x").isNotNull() & (F.col("level") != "zzz"))
    encoder = DesignEncoder.fit(train, ["x", "level"], ["level"])
    coded = encoder.ordered_codes(train, ["id", "label"])
    forest = M.random_forest(40, "all", seed=3, max_depth=6).fit(coded)
    scored = M.probability_of_yes(forest, coded)
    sizes = M.forest_prefix_scores(forest, [10, 40], coded)
    assert sizes.columns == [*coded.columns, "yes_10", "yes_40"]
    by_id = {r["id"]: r for r in sizes.collect()}
    assert {i: r["yes_40"] for i, r in by_id.items()} == pytest.approx({r["id"]: r["probability_yes"] for r in scored.collect()})
    assert any(r["yes_10"] != r["yes_40"] for r in by_id.values())
    acc = scored.select(F.avg(((F.col("probability_yes") > 0.5).cast("double") == F.col("label")).cast("double"))).first()[0]
    assert acc > max(y.mean(), 1 - y.mean())
    again = M.probability_of_yes(M.random_forest(40, "all", seed=3, max_depth=6).fit(coded), coded)
    assert sorted(scored.collect()) == sorted(again.collect())


def test_training_tables_use_more_than_a_few_cores(spark):
    assert M.sized(spark.range(400_000, numPartitions=16)).rdd.getNumPartitions() == 8


def test_training_tables_have_no_more_partitions_than_cores_until_these_get_large(spark, monkeypatch):
    rows = spark.range(2_000_000, numPartitions=40)
    assert M.sized(rows).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(M, "MOST_ROWS_PER_PARTITION", 100_000)
    assert M.sized(rows).rdd.getNumPartitions() == 20


def test_fits_run_side_by_side_in_order():
    both = threading.Barrier(2, timeout=30)
    assert M.side_by_side(lambda value: (both.wait(), value)[1], [3, 1], 2) == [3, 1]


def test_forests_are_grown_in_groves(spark, monkeypatch):
    """Made-up rows; no grove draws the same samples as another."""
    monkeypatch.setattr(M, "GROVE_TREES", 4)
    df, _, _, _ = _planted(spark, n=300)
    train = df.filter(F.col("x").isNotNull() & (F.col("level") != "zzz"))
    coded = M.forest_rows(DesignEncoder.fit(train, ["x", "level"], ["level"]).ordered_codes(train, ["id", "label"]))
    estimator = M.random_forest(10, "all", seed=3, max_depth=6)
    forest, again = M.fit_forest(estimator, coded), M.fit_forest(estimator, coded)
    assert forest.getNumTrees == 10 and len({t.toDebugString.split("\n", 1)[1] for t in forest.trees}) == 10
    assert forest.toDebugString.split("\n", 1)[1] == again.toDebugString.split("\n", 1)[1]
    assert estimator.getMaxMemoryInMB() <= 64


def test_groves_vote_and_are_let_go(spark, monkeypatch):
    """Made-up rows, one of them twice; the votes equal those of the whole forest."""
    monkeypatch.setattr(M, "GROVE_TREES", 4)
    df, _, _, _ = _planted(spark, n=300)
    train = df.filter(F.col("x").isNotNull() & (F.col("level") != "zzz"))
    coded = M.forest_rows(DesignEncoder.fit(train, ["x", "level"], ["level"]).ordered_codes(train, ["id", "label"]))
    estimator, twice = M.random_forest(10, "all", seed=3, max_depth=6), coded.union(coded.limit(1))
    expected = M.forest_prefix_scores(M.fit_forest(estimator, coded), [3, 8, 10], twice)
    alive, most, vote = weakref.WeakSet(), [], M.Ballot.vote

    def watched(ballot, begin, grove):
        alive.add(grove)
        most.append(len(alive))
        vote(ballot, begin, grove)

    monkeypatch.setattr(M.Ballot, "vote", watched)
    monkeypatch.setattr(M, "side_by_side", lambda fit, values, _: [fit(value) for value in values])
    found = M.forest_scores(estimator, coded, [3, 8, 10], twice)
    rows = lambda df: sorted(map(tuple, df.select("id", "yes_3", "yes_8", "yes_10").collect()))
    assert np.array(rows(found)) == pytest.approx(np.array(rows(expected)))
    assert len(most) == 3 and max(most) == 1


def test_trees_at_work_do_not_grow_with_the_rows(spark):
    class Recorder:
        """Notes the trees of each fit and how many fits run at a time."""

        numTrees, seed = "trees", "seed"
        sizes, seeds, running, most, lock = [], set(), 0, 0, threading.Lock()

        def getNumTrees(self):
            return 40

        def getSeed(self):
            return 1

        def fit(self, train, params):
            with self.lock:
                self.sizes.append(params["trees"])
                self.seeds.add(params["seed"])
                self.running += 1
                self.most = max(self.most, self.running)
            time.sleep(0.05)
            with self.lock:
                self.running -= 1

    rows, recorder = 200_000, Recorder()
    begins = M.grow_forest(recorder, spark.range(0, rows, 1, 1), lambda begin, _: begin)
    assert sum(recorder.sizes) == 40 and len(recorder.seeds) == len(recorder.sizes)
    assert begins == list(range(0, 40, max(recorder.sizes)))
    assert max(recorder.sizes) * rows <= M.GROVE_ROWS
    assert recorder.most * max(recorder.sizes) * rows <= M.ROWS_AT_ONCE
    assert M.grove_trees(8_000) == M.GROVE_TREES and M.grove_trees(10_000_000) == 1
