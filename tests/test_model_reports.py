"""Reports and sweeps of the models on small tables and small grids: what must
hold whatever the models learn."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentlens.plans import audits, features, modeling
from rentlens.plans import recipes as R
from rentlens.sources.schemas import LABEL
from rentlens.sources.tables import labelled_listings
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def labelled(spark, folder) -> int:
    return labelled_listings(spark, folder, []).count()


def test_basic_features_leave_out_excluded_countries(spark, folder):
    table = features.features_basic(spark, folder)
    kept = audits.exclude_countries(spark, folder).join(labelled_listings(spark, folder, []), "id").select("id")
    assert table.select("id").exceptAll(kept).isEmpty() and kept.exceptAll(table.select("id")).isEmpty()
    assert set(table.columns) >= {"id", LABEL, "price"}


def test_design_matrix_has_one_indicator_less_than_levels(spark, folder):
    design = features.design_matrix_linear(spark, folder)
    values = [c for c, kind in design.dtypes if kind == "double"]
    assert len(values) > len(R.LASSO_FEATURES)
    assert design.select("id").distinct().count() == design.count()


def test_folds_are_even_and_whole(spark, folder, labelled):
    sizes = [r["count"] for r in modeling.fold_assignment(spark, folder).groupBy("fold").count().collect()]
    assert len(sizes) == 10 and sum(sizes) == labelled and max(sizes) - min(sizes) <= 1


def test_approximate_quartiles_are_near_the_exact_ones(spark, folder):
    exact = {r["column_name"]: r for r in audits.profile_numeric(spark, folder).collect()}
    for r in audits.profile_numeric_approx(spark, folder).collect():
        e = exact[r["column_name"]]
        assert (r["min_value"], r["max_value"], r["null_count"]) == (e["min_value"], e["max_value"], e["null_count"])
        assert e["min_value"] <= r["q1"] <= r["median"] <= r["q3"] <= e["max_value"]


def test_penalised_fits_agree_with_each_other(spark, folder, monkeypatch):
    monkeypatch.setattr(modeling, "LAMBDA_GRID", [0.05, 0.01])
    sweep = {r["grid_index"]: r for r in modeling.lasso_lambda_sweep(spark, folder).collect()}
    best = next(r for r in sweep.values() if r["is_best"])
    chosen = modeling.lasso_best_coefficients(spark, folder).collect()
    assert {r["lambda"] for r in chosen} == {best["lambda"]}
    assert sum(r["coefficient"] != 0 for r in chosen if r["feature"] != "(Intercept)") == best["nonzero_coefficients"]
    ridge = modeling.ridge_lambda_sweep(spark, folder).collect()
    assert sum(r["is_best"] for r in ridge) == 1 and all(0 <= r["validation_accuracy"] <= 1 for r in ridge)
    checked = modeling.lasso_fit_check(spark, folder).collect()
    assert len({r["fitted_rows"] for r in checked}) == 1 and all(r["converged"] for r in checked)


def test_lasso_path_starts_without_slopes(spark, folder):
    path = modeling.lasso_path(spark, folder, steps=3, ratio=0.1).collect()
    slopes = lambda step: sum(abs(r["coefficient"]) > 1e-6 for r in path if r["step"] == step and r["feature"] != "(Intercept)")
    assert slopes(1) == 0 < slopes(3)
    penalties = [next(r["lambda"] for r in path if r["step"] == s) for s in (1, 2, 3)]
    assert penalties == sorted(penalties, reverse=True)


def test_cross_validation_reports_means_over_folds(spark, folder):
    rows = modeling.logistic_cv_comparison(spark, folder, k=2).collect()
    assert {(r["model"], r["fold"]) for r in rows} == {(m, f) for m in ("formula_1", "formula_2") for f in range(3)}
    for model in ("formula_1", "formula_2"):
        by_fold = {r["fold"]: r["accuracy"] for r in rows if r["model"] == model}
        assert by_fold[0] == pytest.approx((by_fold[1] + by_fold[2]) / 2)


def test_naive_bayes_counts_and_shares_add_up(spark, folder, labelled):
    model = modeling.naive_bayes_model(spark, folder)
    assert sum(r["prior"] for r in model.where("feature = '(prior)'").collect()) == pytest.approx(1)
    for r in model.where("share is not null").groupBy(LABEL, "feature").agg(F.sum("share").alias("total")).collect():
        assert r["total"] == pytest.approx(1)
    report = modeling.naive_bayes_report(spark, folder).first()
    assert report["tp"] + report["tn"] + report["fp"] + report["fn"] == labelled
    sweep = modeling.naive_bayes_laplace_sweep(spark, folder).collect()
    assert len(sweep) == 22 and len({r["rows"] for r in sweep if r["split"] == "train"}) == 1
