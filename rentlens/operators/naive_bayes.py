"""Naive Bayes over mixed features.

Numeric features get a normal density per class (mean and sample standard
deviation); categorical ones a table of level shares per class, with
optional Laplace smoothing.  Fitting is two distributed aggregations: class
moments, and counts per (class, feature, level) after unpivoting, so the
fitted model is as small as the number of levels.  Scoring is a column
expression: a sum of log terms per class, with each categorical value found by
hash among its levels, however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.encoding import DesignEncoder, level_text

# A density or share of exactly zero is replaced by this before the log.
ZERO_PROBABILITY = 0.001

CLASSES = ("NO", "YES")


@dataclass
class NaiveBayesModel:
    numeric: list[str]
    categorical: list[str]
    priors: dict[str, float] = field(default_factory=dict)
    moments: dict[str, dict[str, tuple[float | None, float | None]]] = field(default_factory=dict)
    counts: dict[str, dict[str, dict[str, int]]] = field(default_factory=dict)

    def levels(self, feature: str) -> list[str]:
        seen: set[str] = set()
        for label in CLASSES:
            seen.update(self.counts.get(feature, {}).get(label, {}))
        return sorted(seen)

    def shares(self, feature: str, label: str, laplace: float = 0.0) -> np.ndarray:
        """The share of each of ``levels(feature)`` among the label's rows."""
        by_level = self.counts.get(feature, {}).get(label, {})
        counts = np.array([by_level.get(level, 0) for level in self.levels(feature)], float) + laplace
        return counts / counts.sum() if counts.sum() else counts

    def usable_numeric(self) -> list[str]:
        """Numeric features whose deviation is positive in every class."""
        out = []
        for f in self.numeric:
            sds = [self.moments.get(f, {}).get(c, (None, None))[1] for c in CLASSES]
            if all(sd is not None and sd > 0 and not math.isnan(sd) for sd in sds):
                out.append(f)
        return out


def fit_naive_bayes(df: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str]) -> NaiveBayesModel:
    """Class priors, per-class moments and per-class level counts."""
    model = NaiveBayesModel(list(numeric), list(categorical))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(numeric):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    rows = df.groupBy(label).agg(*aggs).collect()
    total = sum(r["_n"] for r in rows)
    for r in rows:
        cls = r[label]
        model.priors[cls] = r["_n"] / total
        for i, f in enumerate(numeric):
            model.moments.setdefault(f, {})[cls] = (r[f"m{i}"], r[f"s{i}"])
    if categorical:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), level_text(df, f).alias("level")) for f in categorical])
        counts = (
            df.select(label, F.inline(pairs)).filter(F.col("level").isNotNull())
            .groupBy(label, "feature", "level").count().collect()
        )
        for r in counts:
            model.counts.setdefault(r["feature"], {}).setdefault(r[label], {})[r["level"]] = int(r["count"])
    return model


def _log_density(x: Column, mean: float, sd: float) -> Column:
    ld = F.lit(-0.5 * math.log(2 * math.pi) - math.log(sd)) - (x - F.lit(mean)) ** 2 / F.lit(2 * sd * sd)
    return F.when(F.exp(ld) == 0, F.lit(math.log(ZERO_PROBABILITY))).otherwise(ld)


def with_levels(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    """``df`` with the position of each categorical value among the model's levels,
    found by hash, for :func:`log_score` and :func:`predict`."""
    levels = {f: model.levels(f) for f in model.categorical if model.levels(f)}
    return DesignEncoder([], levels, list(levels)).with_codes(df)


def log_score(model: NaiveBayesModel, label: str, laplace: float = 0.0) -> Column:
    """Log prior plus the log density or share of every non-null feature, over
    :func:`with_levels`; levels never seen in training are skipped."""
    prior = model.priors.get(label, 0.0)
    total = F.lit(math.log(prior) if prior > 0 else math.log(ZERO_PROBABILITY))
    for f in model.usable_numeric():
        mean, sd = model.moments[f][label]
        x = F.col(f).cast("double")
        total = total + F.coalesce(_log_density(x, mean, sd), F.lit(0.0))
    for f in model.categorical:
        shares = model.shares(f, label, laplace)
        if len(shares):
            logs = F.lit(np.log(np.where(shares > 0, shares, ZERO_PROBABILITY)))
            total = total + F.coalesce(F.get(logs, F.col(f"_c_{f}").cast("int")), F.lit(0.0))
    return total


def predict(model: NaiveBayesModel, laplace: float = 0.0) -> Column:
    """``YES`` when its score is higher, else ``NO`` (ties go to NO), over
    :func:`with_levels`."""
    return F.when(log_score(model, "YES", laplace) > log_score(model, "NO", laplace), F.lit("YES")).otherwise(F.lit("NO"))


def model_table(spark: SparkSession, model: NaiveBayesModel, label_name: str) -> DataFrame:
    """One row per (label, feature, level): prior rows, numeric moments and
    unsmoothed level shares."""
    rows = []
    for cls, prior in model.priors.items():
        rows.append((cls, "(prior)", None, float(prior), None, None, None))
    for f in model.numeric:
        for cls, (mean, sd) in model.moments.get(f, {}).items():
            rows.append((cls, f, None, None, mean, sd, None))
    for f in model.categorical:
        for cls in model.counts.get(f, {}):
            shares = zip(model.levels(f), model.shares(f, cls).tolist())
            rows += [(cls, f, lv, None, None, None, share) for lv, share in shares if lv in model.counts[f][cls]]
    schema = f"{label_name} string, feature string, level string, prior double, mean double, sd double, share double"
    return spark.createDataFrame(rows, schema)
