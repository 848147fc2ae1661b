"""Classification metrics.

Confusion counts are one distributed aggregation (four conditional counts,
grouped by whatever the report needs, e.g. the split or the grid value);
everything else is arithmetic on those counts.  The exact binomial interval
and tail probabilities are sums of binomial terms and need the counts alone.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVE, NEGATIVE = "YES", "NO"


def classify(score, cutoff: float) -> Column:
    """``YES`` when the score is strictly above the cutoff, ``NO`` when not,
    null when the score is null or NaN."""
    s = F.col(score) if isinstance(score, str) else score
    s = F.when(~F.isnan(s), s)
    return F.when(s > F.lit(float(cutoff)), F.lit(POSITIVE)).when(s <= F.lit(float(cutoff)), F.lit(NEGATIVE))


def confusion_counts(df: DataFrame, pred: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """``rows``, ``unscored`` (null prediction) and tp, tn, fp, fn per group."""
    p, y = F.col(pred), F.col(label)
    aggs = [
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(p.isNull()).cast("long").alias("unscored"),
        F.count_if((p == POSITIVE) & (y == POSITIVE)).cast("long").alias("tp"),
        F.count_if((p == NEGATIVE) & (y == NEGATIVE)).cast("long").alias("tn"),
        F.count_if((p == POSITIVE) & (y == NEGATIVE)).cast("long").alias("fp"),
        F.count_if((p == NEGATIVE) & (y == POSITIVE)).cast("long").alias("fn"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def rate_columns() -> dict[str, Column]:
    """Accuracy over scored rows, TPR and FPR; a zero denominator gives null."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    return {
        "accuracy": F.try_divide(tp + tn, tp + tn + fp + fn),
        "tpr": F.try_divide(tp, tp + fn),
        "fpr": F.try_divide(fp, fp + tn),
    }


def with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(rate_columns())


def accuracy(df: DataFrame, pred: str, label: str) -> float | None:
    """Share of scored rows whose prediction equals the label."""
    r = with_rates(confusion_counts(df, pred, label)).first()
    return r["accuracy"]


# --------------------------------------------------- exact binomial helpers


def binomial_upper_tail(k: int, n: int, p: float) -> float:
    """P(X >= k) for X ~ Binomial(n, p): the sum of the probabilities of k, k + 1
    and so on, as far as they count. Below the mean, failures are counted."""
    if k <= 0 or k > n or p <= 0.0 or p >= 1.0:
        return float(k <= 0 or (k <= n and p >= 1.0))
    if k <= n * p:
        return 1.0 - binomial_upper_tail(n - k + 1, n, 1.0 - p)
    first = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    x = np.arange(k, min(n, k + 100 + int(40 * math.sqrt(n * p * (1.0 - p)))), dtype=float)
    later = np.cumsum(np.log((n - x) / (x + 1.0)) + math.log(p / (1.0 - p)))
    return math.exp(first) * (1.0 + float(np.exp(later).sum()))


def _share_with_tail(tail: float, k: int, n: int) -> float:
    """The success share at which k or more of n succeed with chance ``tail``."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2.0
        low, high = (middle, high) if binomial_upper_tail(k, n, middle) < tail else (low, middle)
    return (low + high) / 2.0


def exact_interval(k: int, n: int, level: float = 0.95) -> tuple[float | None, float | None]:
    """Clopper-Pearson two-sided interval for k successes in n trials."""
    if n == 0:
        return None, None
    half = (1.0 - level) / 2.0
    return (0.0 if k == 0 else _share_with_tail(half, k, n)), (1.0 if k == n else _share_with_tail(1.0 - half, k + 1, n))


def _div(a: float, b: float) -> float | None:
    return None if b == 0 else a / b


def full_statistics(tp: int, tn: int, fp: int, fn: int) -> dict[str, float | None]:
    """Accuracy, kappa, exact interval, no-information rate and its p-value,
    McNemar's continuity-corrected p-value and the by-class statistics,
    with ``YES`` as the positive class."""
    n = tp + tn + fp + fn
    correct = tp + tn
    acc = _div(correct, n)
    pos, neg = tp + fn, tn + fp
    pred_pos, pred_neg = tp + fp, tn + fn
    expected = _div(pos * pred_pos + neg * pred_neg, n * n) if n else None
    kappa = None if acc is None or expected is None or expected == 1 else (acc - expected) / (1 - expected)
    lower, upper = exact_interval(correct, n)
    nir = _div(max(pos, neg), n)
    p_acc = None if nir is None else binomial_upper_tail(correct, n, nir)
    discordant = fp + fn
    if discordant == 0:
        mcnemar = None
    else:
        stat = (abs(fp - fn) - 1.0) ** 2 / discordant
        mcnemar = math.erfc(math.sqrt(stat / 2.0))
    sens, spec = _div(tp, pos), _div(tn, neg)
    prec, npv = _div(tp, pred_pos), _div(tn, pred_neg)
    f1 = None if prec is None or sens is None or prec + sens == 0 else 2 * prec * sens / (prec + sens)
    return {
        "accuracy": acc, "kappa": kappa, "accuracy_lower": lower, "accuracy_upper": upper,
        "no_information_rate": nir, "accuracy_p_value": p_acc, "mcnemar_p_value": mcnemar,
        "sensitivity": sens, "specificity": spec, "precision": prec, "npv": npv, "f1": f1,
        "prevalence": _div(pos, n), "detection_rate": _div(tp, n), "detection_prevalence": _div(pred_pos, n),
        "balanced_accuracy": None if sens is None or spec is None else (sens + spec) / 2.0,
    }


def cutoff_table(scored: DataFrame, steps: int) -> DataFrame:
    """Counts and rates of ``scored (model, probability, yes)`` at the cutoffs 0,
    1 / ``steps``, ..., 1, where a probability above the cutoff is a YES.

    One pass counts the rows of each interval between two cutoffs; sums over these
    few counts then give every cutoff. Rows without probability are left out.
    ``is_best`` marks a model's highest accuracy, at the lowest cutoff on ties."""
    # How many cutoffs lie below a probability. The product may be rounded to either side.
    p, whole = F.col("probability"), F.floor(F.col("probability") * steps)
    below = whole + (whole / steps < p).cast("int") + ((whole + 1) / steps < p).cast("int")
    counts = scored.where("probability is not null").groupBy("model", below.alias("below")).agg(
        F.count_if("yes").alias("yes"), F.count_if(~F.col("yes")).alias("no"))
    cutoffs = scored.sparkSession.range(steps + 2).select(F.col("id").alias("below"))
    every = counts.select("model").distinct().join(F.broadcast(cutoffs)).join(counts, ["model", "below"], "left").fillna(0)
    up_to = Window.partitionBy("model").orderBy("below").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy("model")
    rows = every.select(
        "model", F.col("below").cast("int").alias("step"), (F.col("below") / steps).alias("cutoff"),
        (F.sum("yes").over(total) - F.sum("yes").over(up_to)).alias("tp"), F.sum("no").over(up_to).alias("tn"),
        (F.sum("no").over(total) - F.sum("no").over(up_to)).alias("fp"), F.sum("yes").over(up_to).alias("fn")).where(F.col("step") <= steps)
    rated = rows.select(
        "*", F.try_divide(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("accuracy"),
        F.try_divide("tp", F.col("tp") + F.col("fn")).alias("tpr"), F.try_divide("fp", F.col("fp") + F.col("tn")).alias("fpr"))
    best = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("accuracy"), "step")) == 1
    return rated.withColumn("is_best", best)
