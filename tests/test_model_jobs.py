"""Laws of the model jobs on small tables and small grids."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F
from rentlens.operators.encoding import DesignEncoder
from rentlens.plans import  features, modeling
from rentlens.sources.tables import labelled_listings
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


def complete_rows(spark, folder, recipe_features, factors_table) -> dict[str, int]:
    """Rows of each side of the split that have every feature."""
    split = modeling.holdout_split_job(spark, folder)
    return {r["split"]: r["count"] for r in factors_table.dropna(subset=recipe_features).join(split, "id").groupBy("split").count().collect()}


def test_levels_without_limit_and_unseen_ones(spark):
    many = spark.range(25_000).select("id", F.concat(F.lit("town "), "id").alias("city"), F.col("id").cast("double").alias("x"))
    encoder = DesignEncoder.fit(many, ["city", "x"], ["city"])
    assert len(encoder.factors["city"]) == 25_000
    new = spark.createDataFrame([(1, "town 24999", 1.0), (2, "elsewhere", 1.0), (3, None, 1.0)], "id long, city string, x double")
    codes = {r["id"]: r["_c_city"] for r in encoder.with_codes(new).collect()}
    assert codes == {1: encoder.factors["city"].index("town 24999"), 2: 25_000, 3: None}
    one_hot = {r["id"]: r["features"] for r in encoder.vectors(new).collect()}
    assert set(one_hot) == {1, 2}
    assert one_hot[1].numNonzeros() == 2 and one_hot[2].numNonzeros() == 1


def test_basic_report_and_calibration_agree(spark, folder):
    report = {r["split"]: r for r in modeling.basic_holdout_report(spark, folder).collect()}["validation"]
    deciles = sorted(modeling.calibration_by_decile(spark, folder).collect())
    sizes = [r["listings"] for r in deciles]
    assert sum(sizes) == report["rows"] - report["unscored"]
    assert sum(r["yes_rows"] for r in deciles) == report["tp"] + report["fn"]
    assert sizes == sorted(sizes, reverse=True) and sizes[0] - sizes[-1] <= 1
    assert [r["decile"] for r in deciles] == list(range(1, len(deciles) + 1))
    assert all(a["max_probability"] <= b["min_probability"] for a, b in zip(deciles, deciles[1:]))


def test_penalty_sweep_has_one_best_point(spark, folder, monkeypatch):
    monkeypatch.setattr(modeling, "LAMBDA_GRID", [0.1, 0.01])
    rows = modeling.lasso_lambda_sweep(spark, folder).collect()
    best = [r for r in rows if r["is_best"]]
    assert len(rows) == 2 and len(best) == 1
    assert best[0]["validation_accuracy"] == max(r["validation_accuracy"] for r in rows)
    assert rows[0]["nonzero_coefficients"] <= rows[1]["nonzero_coefficients"]


def test_feature_tables_hold_each_labelled_listing_once(spark, folder):
    labelled = labelled_listings(spark, folder, []).count()
    for job in (features.features_enriched, features.features_full):
        table = job(spark, folder).select("id")
        assert table.count() == table.distinct().count() == labelled
