"""Confusion statistics against a hand-worked example."""

from __future__ import annotations

import pytest

from rentlens.operators import metrics as MX


def test_full_statistics_worked_example():
    s = MX.full_statistics(tp=3, tn=4, fp=1, fn=2)
    assert s["accuracy"] == pytest.approx(0.7)
    assert s["kappa"] == pytest.approx(0.4)
    assert s["accuracy_lower"] == pytest.approx(0.3475, abs=1e-4)
    assert s["accuracy_upper"] == pytest.approx(0.9333, abs=1e-4)
    assert s["no_information_rate"] == pytest.approx(0.5)
    assert s["accuracy_p_value"] == pytest.approx(0.171875)
    assert s["mcnemar_p_value"] == pytest.approx(1.0)
    assert s["sensitivity"] == pytest.approx(0.6)
    assert s["precision"] == pytest.approx(0.75)
    assert s["f1"] == pytest.approx(2 / 3)


def test_classify_is_strict_and_keeps_nulls(spark):
    df = spark.createDataFrame([(0.5,), (0.5001,), (None,), (float("nan"),)], "s double")
    got = [r[0] for r in df.select(MX.classify("s", 0.5)).collect()]
    assert got == ["NO", "YES", None, None]


def test_rates_null_on_empty_denominator(spark):
    df = spark.createDataFrame([("YES", "YES"), ("YES", "YES")], "prediction string, perfect_rating_score string")
    r = MX.with_rates(MX.confusion_counts(df, "prediction", "perfect_rating_score")).first()
    assert r["tpr"] == 1.0 and r["fpr"] is None and r["accuracy"] == 1.0
