"""Model training and scoring on Spark.

Trainers take a table with a ``label`` column (1.0 for YES, 0.0 for NO) and
named numeric design columns, assemble the rows that have every feature,
and fit ``pyspark.ml`` estimators, whose optimisers aggregate gradients
across partitions.  Linear models score as a plain column expression of
their coefficients, so scoring is a projection that needs no vector
conversion and leaves a row with a null feature unscored.  Sweeps over a
parameter fit on one persisted training table and evaluate every grid
point in a single aggregation pass where the model allows it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkContext, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import checkpointed, work_path
from rentlens.operators.encoding import DesignEncoder

# Concurrent fits of a sweep; each fit is itself distributed.
DEFAULT_PARALLELISM = 4


def persist(df: DataFrame) -> DataFrame:
    """Keep a reused training table in memory, spilling to disk."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def side_by_side(fit: Callable, values: Iterable, parallelism: int = DEFAULT_PARALLELISM) -> list:
    """``fit`` of each value, in order, a few at a time: fits that differ in their
    rows or layers share the cluster, and one plans while others run."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fit, values))


def fit_many(estimator: Estimator, param_maps: list[dict], data: DataFrame, parallelism: int = DEFAULT_PARALLELISM) -> list[Model]:
    """Fit one model per parameter map, a few at a time, in grid order."""
    if not param_maps:
        return []
    fits = estimator.fitMultiple(data, param_maps)
    models: list[Model | None] = [None] * len(param_maps)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for index, model in pool.map(lambda _: next(fits), range(len(param_maps))):
            models[index] = model
    return [m for m in models if m is not None]


# ------------------------------------------------------------------ linear


@dataclass
class LinearScore:
    """Intercept and coefficients of a linear model fitted on an encoder's
    vectors; scores any table with the encoder's input columns."""

    encoder: DesignEncoder
    coefficients: list[float]
    intercept: float

    def probability(self) -> Column:
        """Logistic probability of YES over the encoder's ``with_codes``; null
        when a feature is null or a level unseen."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.encoder.margin(self.coefficients, self.intercept)))

    def scored(self, df: DataFrame, out: str = "probability") -> DataFrame:
        """``df`` with the probability of YES as ``out``."""
        coded = self.encoder.with_codes(df)
        return coded.withColumn(out, self.probability()).select(*df.columns, out)

    def nonzero(self) -> int:
        return sum(1 for c in self.coefficients if c != 0.0)

    def named(self) -> list[tuple[str, float]]:
        return [("(Intercept)", self.intercept), *zip(self.encoder.names(), self.coefficients)]


# Rows per partition of a training table: iterative optimisers run one job
# per iteration, so tiny partitions cost more in scheduling than in work. Once every
# core has one, partitions grow up to the larger number.
ROWS_PER_PARTITION = 50_000
MOST_ROWS_PER_PARTITION = 500_000


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` checkpointed and spread over ``ceil(rows / rows_per_partition)``
    partitions, but no more than there are cores unless they would get too large
    (never more than it has)."""
    done = checkpointed(df)
    rows, cores = done.count(), df.sparkSession.sparkContext.defaultParallelism
    wanted = max(min(math.ceil(rows / rows_per_partition), cores), math.ceil(rows / MOST_ROWS_PER_PARTITION))
    parts = max(1, min(done.rdd.getNumPartitions(), wanted))
    return done.coalesce(parts) if parts < done.rdd.getNumPartitions() else done


def training_vectors(table: DataFrame, encoder: DesignEncoder, keep: Sequence[str] = ("label",)) -> DataFrame:
    """Complete rows as vectors over a checkpointed index table: iterative
    fits read a short, materialised lineage that also survives the loss of
    executors."""
    return sized(encoder.vectors(table, keep))


def logistic(reg: float = 0.0, elastic_net: float = 0.0, max_iter: int = 100, standardize: bool = True) -> LogisticRegression:
    """Binomial logistic regression with intercept; ``reg`` 0 is unpenalised,
    ``elastic_net`` 1 is the lasso and 0 the ridge (on standardised features)."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", family="binomial", regParam=float(reg),
        elasticNetParam=float(elastic_net), maxIter=max_iter, standardization=standardize, tol=1e-6,
    )


def fit_logistic(vectors: DataFrame, encoder: DesignEncoder, reg: float = 0.0, elastic_net: float = 0.0) -> LinearScore:
    fit = logistic(reg, elastic_net).fit(vectors)
    return LinearScore(encoder, [float(x) for x in fit.coefficients.toArray()], float(fit.intercept))


def linear_score(model, encoder: DesignEncoder) -> LinearScore:
    return LinearScore(encoder, [float(x) for x in model.coefficients.toArray()], float(model.intercept))


def lambda_max(vectors: DataFrame) -> float:
    """The smallest L1 penalty at which every slope of the standardised
    logistic fit is zero: ``max_j |sum (y - mean y)(x_j - mean x_j)| /
    (n sd_j)``.  The sum equals ``n_yes (mean_yes_j - mean_j)``, so two
    vector summaries (all rows, YES rows) give it."""
    every = vectors.select(Summarizer.metrics("mean", "variance", "count").summary(F.col("features")).alias("s")).first()["s"]
    yes = vectors.filter(F.col("label") == 1.0).select(
        Summarizer.metrics("mean", "count").summary(F.col("features")).alias("s")).first()["s"]
    n, n_yes = float(every["count"]), float(yes["count"])
    best = 0.0
    for m, v, m_yes in zip(every["mean"].toArray(), every["variance"].toArray(), yes["mean"].toArray()):
        if v > 0:
            best = max(best, float(n_yes * abs(m_yes - m) / (n * math.sqrt(v))))
    return best


def lasso_violations(vectors: DataFrame, scores: Sequence[LinearScore], penalties: Sequence[float]) -> tuple[int, list[float]]:
    """The number of rows in ``vectors``, and how far each lasso fit on them is from
    its optimum.

    There the gradient of the mean loss by a standardised feature is minus the
    penalty where the slope is positive, the penalty where it is negative and between
    them where it is zero, and by the intercept it is zero. The greatest distance from
    that is returned. One pass over the rows serves all fits: each task sums the
    gradients of its rows, and only sums per feature and fit leave it."""
    slopes, intercepts = np.array([s.coefficients for s in scores]).T, np.array([s.intercept for s in scores])
    width, fits = slopes.shape

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width + 1, fits))
        for frame in frames:
            for at in range(0, len(frame), 1000):
                x, y = np.stack(frame["x"].iloc[at : at + 1000]), frame["label"].to_numpy()[at : at + 1000]
                error = 1 / (1 + np.exp(-(x @ slopes + intercepts))) - y[:, None]
                total += np.vstack([x.T @ error, error.sum(0)])
        slot, fit = np.indices(total.shape)
        yield pd.DataFrame({"slot": slot.ravel(), "fit": fit.ravel(), "total": total.ravel()})

    parts = vectors.select("label", vector_to_array("features").alias("x")).mapInPandas(sums, "slot int, fit int, total double")
    moments = vectors.select(Summarizer.metrics("mean", "std", "count").summary(F.col("features")).alias("s")).first()["s"]
    gradient = np.zeros((width + 1, fits))
    for slot, fit, total in parts.groupBy("slot", "fit").agg(F.sum("total")).collect():
        gradient[slot, fit] = total / moments["count"]
    mean, deviation = moments["mean"].toArray()[:, None], moments["std"].toArray()[:, None]
    by_slope = np.divide(gradient[:-1] - mean * gradient[-1], deviation, out=np.zeros((width, fits)), where=deviation > 0)
    missed = np.where(slopes == 0, np.maximum(0, np.abs(by_slope) - penalties), np.abs(by_slope + np.sign(slopes) * penalties))
    missed[deviation[:, 0] == 0] = 0
    return int(moments["count"]), np.vstack([missed, np.abs(gradient[-1])]).max(0).tolist()


# ------------------------------------------------------------------ forests

# Trees that are grown by one fit; larger forests are put together from several.
GROVE_TREES = 25
# Rows that the trees of one fit learn from, and those of all fits at a time, counted
# once for every tree. The driver holds a node for every few of them.
GROVE_ROWS = 500_000
ROWS_AT_ONCE = 4_000_000


def grove_trees(rows: int) -> int:
    """Trees of a grove, from the row count alone, as for ``forest_partitions``."""
    return max(1, min(GROVE_TREES, GROVE_ROWS // max(1, rows)))


def forest_partitions(rows: int) -> int:
    """Partitions of a forest's training table, from its row count alone: bootstrap
    samples are drawn by partition and row order, so the same rows give the same
    forest on any cluster. Every partition gathers statistics for every node, which
    only pays for many rows; small tables grow several groves at once instead."""
    return max(1, rows // 50_000)


def forest_rows(df: DataFrame, key: str = "id") -> DataFrame:
    """``df`` checkpointed in an order that depends on its keys alone."""
    done = checkpointed(df)
    return checkpointed(done.repartition(forest_partitions(done.count()), key).sortWithinPartitions(key))


def random_forest(trees: int = 500, mtry: int | str = 13, seed: int = 1, max_depth: int = 20,
                  min_instances: int = 5, max_bins: int = 64, node_memory_mb: int = 64) -> RandomForestClassifier:
    """Bootstrap probability trees; ``mtry`` candidate features per split
    (``'all'`` gives bagged trees).  ``node_memory_mb`` bounds the split
    statistics that every running task holds; nodes beyond it wait for another
    pass over the data."""
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=int(trees), featureSubsetStrategy=str(mtry),
        maxDepth=max_depth, minInstancesPerNode=min_instances, maxBins=max_bins, bootstrap=True,
        subsamplingRate=1.0, impurity="gini", seed=seed, cacheNodeIds=True, maxMemoryInMB=node_memory_mb,
    )


def _joined_forest(groves: Sequence[RandomForestClassificationModel]) -> RandomForestClassificationModel:
    """The trees of all ``groves``, in order, as one forest. They stay on the JVM side."""
    sc, first = SparkContext._active_spark_context, groves[0]
    classes = sc._jvm.org.apache.spark.ml.classification
    trees, begin = sc._gateway.new_array(classes.DecisionTreeClassificationModel, sum(g.getNumTrees for g in groves)), 0
    for grove in groves:
        some = grove._java_obj.trees()
        sc._jvm.java.lang.System.arraycopy(some, 0, trees, begin, len(some))
        begin += len(some)
    forest = classes.RandomForestClassificationModel(first.uid, trees, first.numFeatures, first.numClasses)
    forest.set(forest.numTrees(), begin)
    return first._copyValues(RandomForestClassificationModel(forest), {first.numTrees: begin})


def grow_forest(estimator: RandomForestClassifier, train: DataFrame, use: Callable, params: dict | None = None) -> list:
    """``use(begin, grove)`` of each grove of a forest, in order; ``begin`` is the
    number of trees before it.

    Trees are grown independently, so a forest is grown as groves with seeds of their
    own. As many grow at once as there are cores for their partitions and room for
    their nodes. Only what ``use`` returns is kept: trees grow with the rows that they
    learn from, so more rows make smaller groves, and a grove that is written or has
    voted makes room for the next."""
    trees, seed, rows = estimator.getNumTrees(), estimator.getSeed(), train.count()
    size = grove_trees(rows)
    at_once = max(2, train.sparkSession.sparkContext.defaultParallelism // train.rdd.getNumPartitions())

    def grown(begin: int):
        grove = {estimator.numTrees: min(size, trees - begin), estimator.seed: seed + begin * 1_000_003}
        return use(begin, estimator.fit(train, {**(params or {}), **grove}))

    return side_by_side(grown, range(0, trees, size), min(at_once, ROWS_AT_ONCE // max(1, size * rows)))


def fit_forest(estimator: RandomForestClassifier, train: DataFrame) -> RandomForestClassificationModel:
    """The forest of ``estimator`` as one model, for forests that fit in memory."""
    return _joined_forest(grow_forest(estimator, train, lambda _, grove: grove))


def forest_prefix_scores(model: RandomForestClassificationModel, sizes: Sequence[int], data: DataFrame) -> DataFrame:
    """``data`` with ``yes_<k>`` for each k of ``sizes``, which rise: the YES
    probability by the first k trees of ``model``.

    Trees of a forest are grown independently, so its first k are a forest of k trees
    grown with the same settings, and one large fit serves a whole sweep. The trees
    between two sizes vote as a forest of their own and their votes are added up, so
    every tree scores a row once. These forests are put together on the JVM side:
    wrapping them in Python would copy the parameters of every tree."""
    jvm, sc = model._java_obj, SparkContext._active_spark_context
    trees, classes = jvm.trees(), sc._jvm.org.apache.spark.ml.classification
    votes, begin, columns = F.lit(0.0), 0, data.columns
    for size in sizes:
        some = sc._gateway.new_array(classes.DecisionTreeClassificationModel, size - begin)
        sc._jvm.java.lang.System.arraycopy(trees, begin, some, 0, size - begin)
        part = classes.RandomForestClassificationModel(jvm.uid(), some, jvm.numFeatures(), jvm.numClasses())
        part.setProbabilityCol("").setPredictionCol("")
        data = DataFrame(part.transform(data._jdf), data.sparkSession)
        data = data.withColumn(f"_votes_{size}", vector_to_array("rawPrediction")[1]).drop("rawPrediction")
        begin = size
    added = []
    for size in sizes:
        votes = votes + F.col(f"_votes_{size}")
        added.append((votes / size).alias(f"yes_{size}"))
    return data.select(*columns, *added)


class Ballot:
    """Rows that the groves of a forest vote on one after another. The votes go to
    files, so no more of the forest is in memory than the groves at work."""

    def __init__(self, data: DataFrame, sizes: Sequence[int]):
        self.rows, self.sizes = checkpointed(data.withColumn("_row", F.monotonically_increasing_id())), sorted(sizes)
        self.path = work_path(data.sparkSession, "votes", unique=True)

    def vote(self, begin: int, grove: RandomForestClassificationModel) -> None:
        """Write the votes of a grove with ``begin`` trees before it, apart for the
        trees up to each size."""
        trees = grove.getNumTrees
        ends = [size - begin for size in self.sizes if begin < size < begin + trees] + [trees]
        scored = forest_prefix_scores(grove, ends, self.rows.select("_row", grove.getFeaturesCol()))
        sums = [F.lit(0.0), *[F.col(f"yes_{end}") * end for end in ends]]
        parts = [F.struct(F.lit(begin + end).alias("trees"), (after - before).alias("votes")) for end, before, after in zip(ends, sums, sums[1:])]
        scored.select("_row", F.inline(F.array(*parts))).write.parquet(f"{self.path}/from={begin}")

    def scores(self) -> DataFrame:
        """The rows with ``yes_<k>`` for each size k: the YES probability by the first
        k trees. Votes are added up as decimals, whose sum no order changes."""
        votes = self.rows.sparkSession.read.schema("_row long, trees int, votes double").parquet(self.path)
        total = lambda size: F.sum(F.when(F.col("trees") <= size, F.col("votes").cast("decimal(28,18)"))).cast("double") / size
        return self.rows.join(votes.groupBy("_row").agg(*[total(size).alias(f"yes_{size}") for size in self.sizes]), "_row").drop("_row")


def forest_scores(estimator: RandomForestClassifier, train: DataFrame, sizes: Sequence[int], data: DataFrame, params: dict | None = None) -> DataFrame:
    """``data`` with ``yes_<k>`` for each k of ``sizes``, by a forest that is grown on
    ``train`` for it. Every grove votes as soon as it is grown, and is let go."""
    ballot = Ballot(data, sizes)
    grow_forest(estimator, train, ballot.vote, params)
    return ballot.scores()


def probability_of_yes(model: Model, data: DataFrame, out: str = "probability_yes") -> DataFrame:
    """``model.transform`` with the YES probability as a plain column."""
    scored = model.transform(data)
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1]).drop("rawPrediction", "probability", "prediction")


# ------------------------------------------------------------ neural networks


def neural_network(inputs: int, hidden: int, seed: int = 1, max_iter: int = 100, max_weights: int = 8000) -> MultilayerPerceptronClassifier:
    """One hidden layer of logistic units and a two-class output."""
    weights = (inputs + 1) * hidden + (hidden + 1) * 2
    if weights > max_weights:
        raise ValueError(f"{weights} weights exceed the limit of {max_weights}")
    return MultilayerPerceptronClassifier(
        featuresCol="scaled", labelCol="label", layers=[inputs, hidden, 2], maxIter=max_iter, seed=seed,
        solver="l-bfgs", tol=1e-6,
    )


def standard_scaler() -> StandardScaler:
    return StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)


# ------------------------------------------------------------------- SVMs


def linear_svm(cost: float, rows: int, max_iter: int = 100) -> LinearSVC:
    """Soft-margin linear SVM with cost C: Spark minimises mean hinge loss
    plus ``reg / 2 |w|^2``, which matches ``C`` with ``reg = 1 / (C n)``. Features are
    taken as they are: scale numbers with :func:`scaled_numbers` first."""
    return LinearSVC(featuresCol="features", labelCol="label", regParam=1.0 / (float(cost) * rows),
                     maxIter=max_iter, standardization=False, tol=1e-6)


def scaled_numbers(vectors: DataFrame, encoder: DesignEncoder, train: Column) -> DataFrame:
    """``vectors`` with each numeric feature divided by its standard deviation over
    the ``train`` rows. Indicators stay 0 and 1."""
    deviation = vectors.where(train).select(Summarizer.metrics("std").summary(F.col("features")).alias("s")).first()["s"]["std"]
    factors = [1.0 / sd if numeric and sd > 0 else 1.0 for numeric, sd in zip(encoder.is_numeric(), deviation)]
    scale = ElementwiseProduct(scalingVec=Vectors.dense(factors), inputCol="features", outputCol="_scaled")
    return scale.transform(vectors).drop("features").withColumnRenamed("_scaled", "features")


def svm_margin(model, data: DataFrame, out: str = "margin") -> DataFrame:
    """Signed margin ``w . x + b`` of each row."""
    scored = model.transform(data)
    return scored.withColumn(out, vector_to_array(F.col("rawPrediction"))[1]).drop("rawPrediction", "prediction")


def platt_sigmoid(margins: DataFrame, margin: str = "margin", label: str = "label") -> tuple[float, float]:
    """Fit ``P(YES) = 1 / (1 + exp(A m + B))`` to labelled margins; returns
    ``(A, B)``."""
    data = VectorAssembler(inputCols=[margin], outputCol="features").transform(margins.select(margin, label))
    fit = LogisticRegression(featuresCol="features", labelCol=label, regParam=0.0, standardization=False).fit(data)
    return -float(fit.coefficients[0]), -float(fit.intercept)


def sigmoid_probability(margin: Column, a: float, b: float) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * margin + F.lit(b)))
