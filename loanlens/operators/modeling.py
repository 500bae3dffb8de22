"""Default-model training, tuning, hold-out metrics and scoring with MLlib.

Splits and folds are dealt by a seeded hash of the key and a bucketed
running count per class, so they depend only on the key, the label and the
seed (never on row order, partitioning or cluster size) and keep each class's
share. Models are MLlib ``Pipeline``s (assembler plus classifier), tuned by
cross-validation over an explicit fold column, and saved with the MLlib
writer so later scoring jobs load them.
"""

from __future__ import annotations

import itertools
import random
from dataclasses import dataclass, replace
from multiprocessing.pool import ThreadPool
from statistics import mean, pstdev

import numpy as np
from pyspark import SparkContext, inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier, LogisticRegression, RandomForestClassificationModel)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import clip, finite
from loanlens.operators import ranking
from loanlens.operators.cumulative import attach_row, running_totals
from loanlens.operators.forests import ForestClassifier

FEATURES = ["bureau_score", "dti", "income", "revolving_util", "age_months", "inquiries_6m",
            "delinquencies_24m"]


def complete_labelled(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows with a label and every feature finite and non-null."""
    ok = F.col(label).isNotNull()
    for c in features:
        ok = ok & finite(c).isNotNull()
    return df.filter(ok)


# ---------------------------------------------------------------------------
# Splits and folds.


def _seeded_rank(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    h = F.xxhash64(F.col(key), F.lit(seed))
    ranked = running_totals(df.withColumn("_h", h), [label], ["_h", key], {"_one": F.lit(1)})
    return ranked.withColumnRenamed("_one_cum", "_rank").withColumnRenamed("_one_total", "_class_n")


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` ('train' or 'test'): per class, the rows with the smallest
    seeded hash of the key go to test.

    All classes together give ``round(n * test_share)`` test rows. Each class
    gives its share rounded down, and those with the largest remainders one more.
    """
    r = _seeded_rank(df, key, label, seed)
    share = F.round(F.col("_m") * F.lit(test_share), 9)
    classes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_m")).withColumn("_whole", F.floor(share))
    every = Window.partitionBy()  # one row per class
    order = every.orderBy((share - F.col("_whole")).desc(), label)
    missing = F.bround(F.round(F.sum("_m").over(every) * F.lit(test_share), 9), 0) - F.sum("_whole").over(every)
    quota = classes.select(F.col(label).alias("_class"), (F.col("_whole") + F.when(F.row_number().over(order) <= missing, 1).otherwise(0)).alias("_n_test"))
    with_quota = r.join(F.broadcast(quota), F.col(label).eqNullSafe(F.col("_class")))
    return with_quota.withColumn("fold", F.when(F.col("_rank") <= F.col("_n_test"), "test").otherwise("train")).drop(
        "_h", "_rank", "_class_n", "_class", "_n_test")


def assign_folds(df: DataFrame, key: str, label: str, k: int = 3, seed: int = 42,
                 out_col: str = "cv_fold") -> DataFrame:
    """Deal rows into ``k`` stratified folds by their seeded rank within class."""
    r = _seeded_rank(df, key, label, seed + 1)
    return r.withColumn(out_col, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank", "_class_n")


def balanced_weights(df: DataFrame, label: str, out_col: str = "class_weight") -> DataFrame:
    """Weight ``n / (2 * n_class)`` per row, computed from one small aggregate."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = df.agg(F.count(F.lit(1)).alias("_n"))
    w = attach_row(counts, total).select(label, (F.col("_n") / (F.lit(2.0) * F.col("_nc"))).alias(out_col))
    return df.join(F.broadcast(w), label, "left")


# ---------------------------------------------------------------------------
# Estimators and search spaces.


@dataclass(frozen=True)
class ForestParams:
    num_trees: int
    max_depth: int
    min_leaf: int
    class_weight: str


@dataclass(frozen=True)
class BoostParams:
    rounds: int
    max_depth: int
    learning_rate: float
    subsample: float
    colsample: float


def forest_grid() -> list[ForestParams]:
    """The forest search grid: 36 candidates (an unlimited depth becomes 30)."""
    return [ForestParams(t, d, m, w) for t, d, m, w in itertools.product(
        (200, 400), (5, 10, 30), (1, 2, 4), ("none", "balanced"))]


def boosting_grid() -> list[BoostParams]:
    """The boosting search grid: 162 candidates."""
    return [BoostParams(*c) for c in itertools.product(
        (100, 200), (3, 5, 7), (0.01, 0.05, 0.1), (0.7, 0.8, 1.0), (0.7, 0.8, 1.0))]


def draw(candidates: list, n: int, seed: int = 42) -> list:
    """``n`` distinct candidates drawn without replacement by a seeded draw."""
    return random.Random(seed).sample(candidates, min(n, len(candidates)))


def _subset_strategy(share: float) -> str:
    return "all" if share >= 1.0 else str(share)


def forest(p: ForestParams, seed: int = 42) -> ForestClassifier:
    # an empty weight column means unit weights, so every candidate sets it
    weight = "class_weight" if p.class_weight == "balanced" else ""
    return ForestClassifier(numTrees=p.num_trees, maxDepth=p.max_depth, minInstancesPerNode=p.min_leaf,
                            seed=seed, featuresCol="features", labelCol="label", weightCol=weight)


def boosted(p: BoostParams, seed: int = 42) -> GBTClassifier:
    return GBTClassifier(maxIter=p.rounds, maxDepth=p.max_depth, stepSize=p.learning_rate,
                         subsamplingRate=p.subsample, featureSubsetStrategy=_subset_strategy(p.colsample),
                         lossType="logistic", seed=seed, featuresCol="features", labelCol="label")


def logistic(n_rows: int, c: float = 1.0) -> LogisticRegression:
    """L2 logistic regression minimising ``sum(log-loss) + |w|^2 / (2 C)`` on raw features.

    MLlib minimises the mean loss plus ``regParam / 2 * |w|^2``, so
    ``regParam = 1 / (C * n)`` gives the same optimum; the intercept is not
    penalised and features are not standardised.
    """
    return LogisticRegression(regParam=1.0 / (c * max(n_rows, 1)), elasticNetParam=0.0,
                              standardization=False, maxIter=2000, tol=1e-12,
                              featuresCol="features", labelCol="label")


def pipeline(features: list[str], estimator) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
                            estimator])


def prepare(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def first_trees(model, n: int):
    """The ensemble of the first ``n`` trees of a fitted forest or boosted model.

    Boosting adds trees one by one, so this is the model that ``n`` rounds give; the trees of a forest are
    independent, so it is a forest of that size.
    """
    fitted = model._java_obj
    jvm = SparkContext._active_spark_context._jvm
    trees = list(fitted.trees())[:n]
    kind = jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel if isinstance(model, GBTClassificationModel) else (
        jvm.org.apache.spark.ml.classification.DecisionTreeClassificationModel)
    gateway = SparkContext._gateway
    part = gateway.new_array(kind, len(trees))
    for i, tree in enumerate(trees):
        part[i] = tree
    if isinstance(model, GBTClassificationModel):
        weights = gateway.new_array(gateway.jvm.double, len(trees))
        for i, weight in enumerate(list(fitted.treeWeights())[:n]):
            weights[i] = weight
        return GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
            fitted.uid(), part, weights, fitted.numFeatures(), 2))
    return RandomForestClassificationModel(jvm.org.apache.spark.ml.classification.RandomForestClassificationModel(
        fitted.uid(), part, fitted.numFeatures(), fitted.numClasses()))


def cross_validate(train: DataFrame, features: list[str], make, candidates: list, fold_col: str = "cv_fold",
                   k: int = 3, parallelism: int = 4) -> list[tuple[object, float, float]]:
    """Mean and deviation of fold AUC for each candidate, each fold scored by a
    model fitted on the other folds.

    Candidates that differ only in their number of trees share one fit per fold, of the largest; the others are scored on its
    first trees. Forests that differ only in that and in their depth share one fit too, as a shallower tree is the top of a deeper one.
    A fit that fails is tried once more.
    """
    size = "num_trees" if hasattr(candidates[0], "num_trees") else "rounds"
    groups: dict[object, list] = {}
    for candidate in candidates:
        groups.setdefault(replace(candidate, **{size: 0}), []).append(candidate)
    shared: dict[object, list[list]] = {}
    for alike, group in groups.items():
        shared.setdefault(replace(alike, max_depth=0) if isinstance(alike, ForestParams) else alike, []).append(group)
    rows = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep").transform(train)
    evaluator = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0,
                                              rawPredictionCol="rawPrediction", labelCol="label")

    def fold_scores(task: tuple[list[list], int]) -> list[tuple[object, float]]:
        alike, fold = task
        estimators = [make(max(group, key=lambda c: getattr(c, size))) for group in alike]
        seen, held_out = rows.filter(F.col(fold_col) != fold), rows.filter(F.col(fold_col) == fold)
        if isinstance(estimators[0], ForestClassifier):
            forests = [(c.num_trees, c.max_depth) for group in alike for c in group]
            largest = max(estimators, key=lambda e: e.getNumTrees())
            scored = largest.fit_and_score(seen, held_out, forests)
            return [(c, evaluator.evaluate(scored, {evaluator.rawPredictionCol: f"score_{c.num_trees}_{c.max_depth}"})) for group in alike for c in group]
        found = []
        for group, estimator in zip(alike, estimators):
            try:
                model = estimator.fit(seen)
            except Exception:
                model = estimator.fit(seen)
            found += [(c, evaluator.evaluate(first_trees(model, getattr(c, size)).transform(held_out))) for c in group]
        return found

    with ThreadPool(min(parallelism, k * len(shared))) as pool:
        found = pool.map(inheritable_thread_target(train.sparkSession)(fold_scores), [(s, fold) for s in shared.values() for fold in range(k)], chunksize=1)
    scores = {candidate: [auc for part in found for c, auc in part if c == candidate] for candidate in candidates}
    return [(c, mean(scores[c]), pstdev(scores[c])) for c in candidates]


# ---------------------------------------------------------------------------
# Scoring.


def positive_probability(scored: DataFrame, out_col: str = "pred_proba") -> DataFrame:
    """P(y = 1) from an MLlib output, clipped to [0, 1], choosing the first the
    model offers: a probability vector (second entry, or the only one), a
    margin (sigmoid of the raw prediction), or the predicted label."""
    cols = scored.columns
    if "probability" in cols:
        arr = vector_to_array(F.col("probability"))
        p = F.when(F.size(arr) >= 2, arr[1]).otherwise(arr[0])
        source = "probability"
    elif "rawPrediction" in cols:
        arr = vector_to_array(F.col("rawPrediction"))
        margin = F.when(F.size(arr) >= 2, arr[1]).otherwise(arr[0])
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
        source = "margin"
    else:
        p = F.col("prediction").cast("double")
        source = "label"
    return scored.withColumn(out_col, clip(p, 0.0, 1.0)).withColumn("source", F.lit(source))


def score(model: PipelineModel, df: DataFrame, features: list[str], threshold: float | None = None,
          proba_col: str = "pred_proba", flag_col: str = "pred_flag") -> DataFrame:
    """Append the class-1 probability (null when a feature is missing) and an
    optional ``p >= threshold`` flag; all input columns and rows are kept."""
    complete = F.lit(True)
    for c in features:
        complete = complete & finite(c).isNotNull()
    out = positive_probability(model.transform(df), proba_col).drop("source")
    out = out.withColumn(proba_col, F.when(complete, F.col(proba_col)))
    flag = (F.when(F.col(proba_col) >= threshold, 1).when(F.col(proba_col).isNotNull(), 0)
            if threshold is not None else F.lit(None))
    return out.withColumn(flag_col, flag.cast("int")).drop("features", "rawPrediction", "probability",
                                                          "prediction")


def hold_out_metrics(scored: DataFrame, fold: str, p: str, y: str, threshold: float = 0.5) -> DataFrame:
    """Per fold: n, n_pos, auc, gini, ks, and accuracy and confusion at ``p >= threshold``."""
    rs = ranking.ranking_summary(scored, [fold], p, y).select(fold, "n", "n_pos", "auc", "gini", "ks")
    cm = ranking.confusion_counts(scored, [fold], p, y, threshold, strict=False)
    return rs.join(cm, fold).select(fold, "n", "n_pos", "auc", "gini", "ks", "accuracy", "tp", "fp", "tn", "fn")


def logistic_function(model: PipelineModel):
    """The class-1 probability of a fitted logistic pipeline as a function of a matrix of its features."""
    weights, intercept = model.stages[-1].coefficients.toArray(), float(model.stages[-1].intercept)
    return lambda x: 0.5 + 0.5 * np.tanh((x @ weights + intercept) / 2)


def coefficients(spark, model: PipelineModel, features: list[str]) -> DataFrame:
    """``feature`` and ``coefficient`` of a fitted logistic model, the intercept first."""
    fitted = model.stages[-1]
    rows = [("intercept", float(fitted.intercept)), *zip(features, map(float, fitted.coefficients.toArray()))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def feature_importance(model: PipelineModel, features: list[str], spark, top: int = 20) -> DataFrame:
    """Impurity importances of the fitted trees (sum to 1), largest first, top ``top``."""
    imp = model.stages[-1].featureImportances.toArray().tolist()
    rows = sorted(zip(features, imp), key=lambda t: (-t[1], t[0]))[:top]
    return spark.createDataFrame([(i + 1, f, float(v)) for i, (f, v) in enumerate(rows)],
                                 "rank int, feature string, importance double")


def column_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None)
