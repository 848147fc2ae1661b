"""Feature tables on listings altered for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rentlens.plans import features
from rentlens.sources.tables import read_table


def test_linear_deposit_mean_includes_excluded_countries(spark, sf_small, tmp_path):
    """Three of four deposits are unknown; the known ones, all in an excluded
    country, give the mean that fills the others."""
    abroad = F.col("id") % 4 == 0
    read_table(spark, sf_small, "listings").withColumns({
        "country_code": F.when(abroad, "UY").otherwise("US"), "security_deposit": F.when(abroad, "$300.00"),
    }).write.parquet(f"{tmp_path}/listings.parquet")
    found = features.features_linear(spark, str(tmp_path)).select("id", "security_deposit").collect()
    assert found and all(r["id"] % 4 for r in found)
    assert [r["security_deposit"] for r in found] == pytest.approx([300.0] * len(found))
