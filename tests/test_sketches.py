"""Bounded-memory sketches against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlens.operators.relational import fold_key
from rentlens.plans import text_jobs as T
from tests.conftest import data_dir


def test_frequent_terms_meet_their_bounds(spark):
    d = data_dir("sf0.01")
    approx = {r[0]: r[1] for r in T.approx_top_terms(spark, d).collect()}
    vocab = {r[0]: r[1] for r in T.description_vocabulary(spark, d).select("term", "term_count").collect()}
    n = sum(vocab.values())
    assert all(t in approx for t, c in vocab.items() if c > 0.001 * n)
    assert all(vocab.get(t, 0) >= 0.0005 * n for t in approx)
    assert all(abs(approx[t] - vocab.get(t, 0)) <= 0.0005 * n for t in approx)


def test_distinct_terms_per_city_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = {r["city_key"]: r["distinct_terms_estimate"] for r in T.approx_distinct_terms_by_city(spark, d).collect()}
    toks = T._tokens(spark, d, "description", extra=["city_name"]).withColumn("k", fold_key("city_name"))
    exact = {r[0]: r[1] for r in toks.select("k", F.explode("tokens").alias("t")).groupBy("k").agg(F.countDistinct("t")).collect()}
    close = [k for k in est if abs(est[k] - exact.get(k, 0)) <= 0.05 * max(exact.get(k, 0), 1)]
    assert len(close) >= 0.95 * len(est)
