"""Model jobs: holdout reports, cross-validation, penalty sweeps, naive
Bayes and batch scoring.

Every holdout job shares one split (``holdout_split`` of the labelled
listings, seed 1).  Recipes and factor levels are fitted on the training
rows and applied to both sides, so validation rows never inform the
cleaning.  Training tables are persisted once and reused by every fit of a
sweep; predictions for all grid points are counted in one aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import metrics as MX
from rentlens.operators import models as M
from rentlens.operators import naive_bayes as NB
from rentlens.operators.encoding import DesignEncoder
from rentlens.operators.sampling import assign_folds, holdout_split
from rentlens.plans import features as FE
from rentlens.plans import recipes as R
from rentlens.session import checkpointed, work_path
from rentlens.sources.schemas import LABEL, SCORING_COLUMNS
from rentlens.sources.tables import labelled_listings, listings, scoring_listings

SPLIT_SEED = 1
TRAIN_FRACTION = 0.7
FOLD_SEED = 1

# What the basic recipe reads: no long texts.
BASIC_INPUTS = [c for c in SCORING_COLUMNS if c not in ("description", "house_rules", "amenities")]

# Penalty grid of the lasso and ridge sweeps: 100 values from 0.1 to 0.0001.
LAMBDA_GRID = [10 ** (-1 - 3 * (i - 1) / 99) for i in range(1, 101)]


def split_listings(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Labelled listings with their holdout ``split``, persisted."""
    return M.persist(holdout_split(labelled_listings(spark, base_dir, columns), "id", TRAIN_FRACTION, SPLIT_SEED))


def holdout_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, split)``: exactly floor(0.7 n) training rows, seed 1."""
    return holdout_split(labelled_listings(spark, base_dir, []), "id", TRAIN_FRACTION, SPLIT_SEED).select("id", "split")


def fold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(id, fold)``: ten equal-width folds of a seeded shuffle."""
    return assign_folds(labelled_listings(spark, base_dir, []), "id", 10, FOLD_SEED).select("id", "fold")


def _report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = MX.confusion_counts(scored, "prediction", LABEL, by)
    return MX.with_rates(counts)


def _with_split(table: DataFrame, raw: DataFrame, col: str = "split") -> DataFrame:
    return table.join(raw.select("id", col), "id")


# ----------------------------------------------------------- basic logistic


def _basic_model(train_raw: DataFrame) -> tuple[FE.Recipe, DesignEncoder, M.LinearScore]:
    """Basic recipe, levels and unpenalised logistic fit on training rows
    outside the excluded countries."""
    fit_rows = FE.training_rows(train_raw, "basic")
    recipe = FE.prepare_basic(fit_rows)
    table = checkpointed(recipe.table(fit_rows))
    encoder = DesignEncoder.fit(table, recipe.features, recipe.factors)
    return recipe, encoder, M.fit_logistic(M.training_vectors(table, encoder), encoder)


def _basic_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides of the holdout split with the basic model's ``probability``."""
    raw = split_listings(spark, base_dir, BASIC_INPUTS)
    recipe, _, score = _basic_model(raw.filter(F.col("split") == "train"))
    return score.scored(_with_split(recipe.table(raw), raw))


def calibration_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basic logistic model's validation probabilities against the observed
    share of perfect ratings, in ten groups of equal size by probability.

    Rows are sorted over many tasks; the few row counts of the tasks turn places
    within a task into places overall."""
    scored = _basic_scores(spark, base_dir).where("split = 'validation' and probability is not null").select("id", "probability", LABEL)
    placed = checkpointed(scored.repartitionByRange("probability", "id").sortWithinPartitions("probability", "id").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("place")))
    before, total = [], 0
    for part, n in sorted(placed.groupBy("part").count().collect()):
        before.append((part, total))
        total += n
    size, larger = divmod(total, 10)
    cut = larger * (size + 1)
    starts = spark.createDataFrame(before, "part int, before long")
    at = F.col("place") + F.col("before")
    decile = F.when(at < cut, F.floor(at / (size + 1))).otherwise(larger + F.floor((at - cut) / max(size, 1)))
    return placed.join(F.broadcast(starts), "part").groupBy((decile + 1).cast("int").alias("decile")).agg(
        F.count("*").alias("listings"), F.min("probability").alias("min_probability"), F.avg("probability").alias("mean_probability"),
        F.max("probability").alias("max_probability"), F.count_if(F.col(LABEL) == "YES").alias("yes_rows"),
        F.avg((F.col(LABEL) == "YES").cast("double")).alias("yes_share"))


def basic_holdout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, TPR and FPR of the basic logistic model on both sides of
    the holdout split, at cutoff 0.5."""
    scored = _basic_scores(spark, base_dir).withColumn("prediction", MX.classify(F.col("probability"), 0.5))
    return _report(scored, ["split"]).select(
        "split", "rows", "unscored", "tp", "tn", "fp", "fn", "accuracy", "tpr", "fpr")


def logistic_model(spark: SparkSession, base_dir: str) -> tuple[FE.Recipe, DesignEncoder, M.LinearScore]:
    """The basic logistic model fitted on all labelled listings."""
    return _basic_model(labelled_listings(spark, base_dir, BASIC_INPUTS))


def logistic_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """P(YES) of every scoring listing under the basic logistic model fitted
    on all labelled listings; null with a null feature or an unseen level."""
    recipe, _, score = logistic_model(spark, base_dir)
    return score.scored(recipe.table(scoring_listings(spark, base_dir, BASIC_INPUTS))).select("id", "probability")


def write_predictions(df: DataFrame, path: str) -> DataFrame:
    """Write ``(id, prediction)`` as a headed CSV and read it back."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return df.sparkSession.read.schema("id long, prediction string").option("header", True).csv(path)


def score_logistic(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Classify every scoring listing at cutoff 0.5 with the basic logistic
    model and write the predictions with ids; the report beside them says how
    many listings got none."""
    probs = logistic_probabilities(spark, base_dir)
    preds = probs.select("id", MX.classify(F.col("probability"), 0.5).alias("prediction"))
    path = out_path or work_path(spark, "predictions", "logistic", unique=True)
    written = write_predictions(preds, path)
    written.agg(F.count("*").alias("listings"), F.count_if(F.col("prediction").isNull()).alias("without_prediction")).write.parquet(f"{path}-report")
    return written


# ---------------------------------------------------------- linear recipe


def _linear_tables(raw: DataFrame, train_filter: Column) -> tuple[DataFrame, DataFrame]:
    """Linear recipe fitted on the training rows; returns the cleaned
    training rows and the cleaned table of all rows, both checkpointed."""
    train_raw = raw.filter(train_filter)
    recipe = FE.prepare_linear(train_raw)
    return checkpointed(recipe.table(FE.training_rows(train_raw, "linear"))), checkpointed(recipe.table(raw))


def _lasso_design(spark: SparkSession, base_dir: str) -> tuple[DesignEncoder, DataFrame, DataFrame]:
    """Lasso encoder, training vectors and cleaned validation rows on the
    shared split."""
    raw = split_listings(spark, base_dir)
    train_table, table = _linear_tables(raw, F.col("split") == "train")
    encoder = DesignEncoder.fit(train_table, R.LASSO_FEATURES, FE.LINEAR_MODEL_FACTORS)
    valid = _with_split(table, raw).filter(F.col("split") == "validation")
    return encoder, M.training_vectors(train_table, encoder), valid


def _penalty_fits(spark: SparkSession, base_dir: str, elastic_net: float) -> tuple[list[M.LinearScore], DataFrame, DataFrame]:
    """A fit for each penalty of the grid, with the training vectors and the cleaned
    validation rows."""
    encoder, data, valid = _lasso_design(spark, base_dir)
    estimator = M.logistic(0.0, elastic_net)
    maps = [{estimator.regParam: lam, estimator.elasticNetParam: elastic_net} for lam in LAMBDA_GRID]
    return [M.linear_score(m, encoder) for m in M.fit_many(estimator, maps, data)], data, valid


def _validation_accuracy(scores: list[M.LinearScore], valid: DataFrame) -> tuple[list[float | None], int]:
    """Accuracy of each fit at cutoff 0.5, and the first best one's position. One
    pass over the validation rows counts the hits of all."""
    aggs = []
    for i, s in enumerate(scores):
        pred = MX.classify(s.probability(), 0.5)
        aggs += [F.count_if(pred == F.col(LABEL)).alias(f"h{i}"), F.count_if(pred.isNotNull()).alias(f"n{i}")]
    r = scores[0].encoder.with_codes(valid).agg(*aggs).first()
    found = [MX._div(r[f"h{i}"], r[f"n{i}"]) for i in range(len(scores))]
    return found, max(range(len(found)), key=lambda j: (found[j] if found[j] is not None else -1.0, -j))


def _penalty_sweep(spark: SparkSession, base_dir: str, elastic_net: float, with_nonzero: bool) -> DataFrame:
    scores, _, valid = _penalty_fits(spark, base_dir, elastic_net)
    accuracy, best = _validation_accuracy(scores, valid)
    out = [(i + 1, lam, math.log10(lam), accuracy[i], s.nonzero(), i == best) for i, (lam, s) in enumerate(zip(LAMBDA_GRID, scores))]
    found = spark.createDataFrame(out, "grid_index int, lambda double, log10_lambda double, validation_accuracy double, nonzero_coefficients int, is_best boolean")
    return found if with_nonzero else found.drop("nonzero_coefficients")


def lasso_lambda_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation accuracy of the lasso logistic model at each of 100
    penalties, with the number of nonzero slopes and the best point."""
    return _penalty_sweep(spark, base_dir, 1.0, True)


def ridge_lambda_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same grid with an L2 penalty."""
    return _penalty_sweep(spark, base_dir, 0.0, False)


def lasso_path(spark: SparkSession, base_dir: str, steps: int = 100, ratio: float = 1e-4) -> DataFrame:
    """Lasso coefficients along ``steps`` penalties log-spaced from the
    smallest penalty that zeroes every slope down to ``ratio`` of it."""
    encoder, data, _ = _lasso_design(spark, base_dir)
    top = M.lambda_max(data)
    grid = [top * ratio ** (i / (steps - 1)) for i in range(steps)]
    estimator = M.logistic(0.0, 1.0)
    maps = [{estimator.regParam: lam, estimator.elasticNetParam: 1.0} for lam in grid]
    rows = []
    for step, (lam, model) in enumerate(zip(grid, M.fit_many(estimator, maps, data)), start=1):
        rows += [(step, name, lam, coef) for name, coef in M.linear_score(model, encoder).named()]
    return spark.createDataFrame(rows, "step int, feature string, lambda double, coefficient double")


def lasso_best_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named coefficients of the lasso fit at the best swept penalty."""
    scores, _, valid = _penalty_fits(spark, base_dir, 1.0)
    best = _validation_accuracy(scores, valid)[1]
    return spark.createDataFrame([(n, LAMBDA_GRID[best], c) for n, c in scores[best].named()], "feature string, lambda double, coefficient double")


def lasso_fit_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each fit of the lasso sweep is from its optimum. A fit has converged
    if it misses its conditions by a tenth of the penalty at most."""
    scores, data, _ = _penalty_fits(spark, base_dir, 1.0)
    rows, violations = M.lasso_violations(data, scores, LAMBDA_GRID)
    found = [(i, lam, rows, v, v <= lam / 10) for i, (lam, v) in enumerate(zip(LAMBDA_GRID, violations), start=1)]
    return spark.createDataFrame(found, "grid_index int, lambda double, fitted_rows bigint, violation double, converged boolean")


FORMULAS = {"formula_1": R.FORMULA_1, "formula_2": R.FORMULA_2}


def logistic_cv_comparison(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """10-fold accuracy, sensitivity and specificity of the two logistic
    formulas on the same folds; fold 0 holds the unweighted means."""
    raw = M.persist(assign_folds(labelled_listings(spark, base_dir), "id", k, FOLD_SEED))

    def measured(fold: int) -> list[tuple]:
        train_table, table = _linear_tables(raw, F.col("fold") != fold)
        held = _with_split(table, raw, "fold").filter(F.col("fold") == fold)
        found = []
        for model_name, feats in FORMULAS.items():
            encoder = DesignEncoder.fit(train_table, feats, FE.LINEAR_MODEL_FACTORS)
            score = M.fit_logistic(M.training_vectors(train_table, encoder), encoder)
            scored = score.scored(held).withColumn("prediction", MX.classify(F.col("probability"), 0.5))
            c = MX.confusion_counts(scored, "prediction", LABEL).first()
            tp, tn, fp, fn = c["tp"], c["tn"], c["fp"], c["fn"]
            found.append((model_name, fold, MX._div(tp + tn, tp + tn + fp + fn), MX._div(tp, tp + fn), MX._div(tn, tn + fp)))
        return found

    rows = [row for found in M.side_by_side(measured, range(1, k + 1)) for row in found]
    for model_name in FORMULAS:
        mine = [r for r in rows if r[0] == model_name]
        means = []
        for j in (2, 3, 4):
            vals = [r[j] for r in mine if r[j] is not None]
            means.append(sum(vals) / len(vals) if vals else None)
        rows.append((model_name, 0, *means))
    return spark.createDataFrame(rows, "model string, fold int, accuracy double, sensitivity double, specificity double")


def formula_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both sides of the holdout split with formula 2's ``probability``."""
    raw = split_listings(spark, base_dir)
    train_table, table = _linear_tables(raw, F.col("split") == "train")
    encoder = DesignEncoder.fit(train_table, R.FORMULA_2, FE.LINEAR_MODEL_FACTORS)
    score = M.fit_logistic(M.training_vectors(train_table, encoder), encoder)
    return score.scored(_with_split(table, raw))


def logistic_holdout_report(spark: SparkSession, base_dir: str, cutoff: float = 0.433) -> DataFrame:
    """Formula 2's confusion matrix and full statistics on both sides of the
    holdout split at cutoff 0.433."""
    scored = formula_scores(spark, base_dir).withColumn("prediction", MX.classify(F.col("probability"), cutoff))
    counts = MX.confusion_counts(scored, "prediction", LABEL, ["split"]).collect()
    cols = ["accuracy", "kappa", "accuracy_lower", "accuracy_upper", "no_information_rate", "accuracy_p_value",
            "mcnemar_p_value", "sensitivity", "specificity", "precision", "npv", "f1", "prevalence", "detection_rate",
            "detection_prevalence", "balanced_accuracy"]
    rows = []
    for c in counts:
        stats = MX.full_statistics(c["tp"], c["tn"], c["fp"], c["fn"])
        rows.append((c["split"], c["tp"], c["tn"], c["fp"], c["fn"], *[stats[k] for k in cols]))
    schema = "split string, tp bigint, tn bigint, fp bigint, fn bigint, " + ", ".join(f"{k} double" for k in cols)
    return spark.createDataFrame(rows, schema)


# ------------------------------------------------------------- naive Bayes

NB_NUMERIC = ["availability_30", "cleaning_fee", "host_listings_count", "security_deposit", "amenities_n",
              "price_per_person", "first_review"]
NB_CATEGORICAL = ["bed_type", "cancellation_policy", "guests_included", "host_is_superhost", "host_response_time",
                  "instant_bookable", "is_location_exact", "require_guest_phone_verification",
                  "require_guest_profile_picture", "room_type", "charges_for_extra", "host_acceptance_rate", "city_key",
                  "property_type", "bathrooms", "bedrooms", "beds"]


def _nb_table(fit_rows: DataFrame, rows: DataFrame, cities: DataFrame, keep: Sequence[str]) -> DataFrame:
    fitted = R.fit_full(fit_rows, cities)
    return R.apply_full(rows, fitted, cities).select(*keep, *NB_NUMERIC, *NB_CATEGORICAL)


def _nb_all(spark: SparkSession, base_dir: str) -> tuple[NB.NaiveBayesModel, DataFrame]:
    """Naive Bayes fitted on all labelled listings, with the cleaning
    statistics of the cleaning jobs (all listings)."""
    cities = FE.cities_keyed(spark, base_dir)
    table = _nb_table(listings(spark, base_dir), labelled_listings(spark, base_dir), cities, ["id", LABEL])
    table = checkpointed(table)
    return NB.fit_naive_bayes(table, LABEL, NB_NUMERIC, NB_CATEGORICAL), table


def naive_bayes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Priors, Gaussian moments and level shares per label."""
    model, _ = _nb_all(spark, base_dir)
    return NB.model_table(spark, model, LABEL)


def naive_bayes_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts and rates of naive Bayes on the rows it was fitted on."""
    model, table = _nb_all(spark, base_dir)
    scored = NB.with_levels(model, table).withColumn("prediction", NB.predict(model))
    return _report(scored, []).select("tp", "tn", "fp", "fn", "accuracy", "tpr", "fpr")


LAPLACE_GRID = [round(0.1 * i, 1) for i in range(11)]


def _nb_holdout(spark: SparkSession, base_dir: str) -> tuple[NB.NaiveBayesModel, DataFrame]:
    raw = split_listings(spark, base_dir)
    train_raw = raw.filter(F.col("split") == "train")
    cities = FE.cities_keyed(spark, base_dir)
    table = checkpointed(_nb_table(train_raw, raw, cities, ["id", "split", LABEL]))
    model = NB.fit_naive_bayes(table.filter(F.col("split") == "train"), LABEL, NB_NUMERIC, NB_CATEGORICAL)
    return model, table.dropna(subset=[*NB_NUMERIC, *NB_CATEGORICAL])


def grid_report(scored: DataFrame, preds: dict, value_name: str, value_type: str, by: str = "split") -> DataFrame:
    """Confusion counts of many prediction columns in one pass, as rows
    ``(value, split, rows, accuracy, tpr, fpr)``."""
    y = F.col(LABEL)
    aggs = []
    for i, p in enumerate(preds.values()):
        aggs += [
            F.count_if(p.isNotNull()).alias(f"n{i}"),
            F.count_if((p == "YES") & (y == "YES")).alias(f"tp{i}"),
            F.count_if((p == "NO") & (y == "NO")).alias(f"tn{i}"),
            F.count_if((p == "YES") & (y == "NO")).alias(f"fp{i}"),
            F.count_if((p == "NO") & (y == "YES")).alias(f"fn{i}"),
        ]
    rows = []
    for r in scored.groupBy(by).agg(*aggs).collect():
        for i, value in enumerate(preds):
            tp, tn, fp, fn = r[f"tp{i}"], r[f"tn{i}"], r[f"fp{i}"], r[f"fn{i}"]
            rows.append((value, r[by], r[f"n{i}"], MX._div(tp + tn, tp + tn + fp + fn), MX._div(tp, tp + fn), MX._div(fp, fp + tn)))
    schema = f"{value_name} {value_type}, split string, rows bigint, accuracy double, tpr double, fpr double"
    return scored.sparkSession.createDataFrame(rows, schema)


def naive_bayes_laplace_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive Bayes fitted once on training rows, scored with each Laplace
    smoothing value; accuracy, TPR and FPR on both sides."""
    model, table = _nb_holdout(spark, base_dir)
    preds = {lap: NB.predict(model, lap) for lap in LAPLACE_GRID}
    return grid_report(NB.with_levels(model, table), preds, "laplace", "double")
